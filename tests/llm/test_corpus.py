import random
from itertools import combinations

import numpy as np

import corpus_pipeline
from storeline.llm import maxscore, mixing, sharding, simhash
from storeline.llm.phrase_fingerprints import fingerprint, likeness


def test_fingerprints_tell_shared_halves_from_other_texts(spark, odd_documents):
    draw = random.Random(3)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(300))
    one, other = text(), text()
    near, far, same, nothing = (spark.createDataFrame([(a, b)], "a string, b string").select(likeness(fingerprint("a"), fingerprint("b"))).first()[0]
                                for a, b in ((one, one[:900] + other[:900]), (one, other), (one, one), (None, "")))
    assert same == nothing == 1 and 0 <= far < near < 1
    assert odd_documents.select(fingerprint("text").alias("f")).where("length(f) = 512").count() == odd_documents.count()


def test_search_equals_brute_force_with_ties_and_missing_dimensions(spark, monkeypatch):
    draw = np.random.default_rng(2)
    vectors = [(i, [int(x) for x in draw.integers(-4, 5, 6 if i % 7 else 4)]) for i in range(400)] + [(400, [0] * 6), (401, [])]
    monkeypatch.setattr(maxscore, "SHARD_ROWS", 90)
    monkeypatch.setattr(maxscore, "QUERY_ROWS", 8)
    table = spark.createDataFrame(vectors, "vec_id long, values array<long>")
    found = maxscore.top_k(table, table.where("vec_id % 20 = 0"), 5)
    expected = set()
    for i, query in vectors[::20]:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in vectors if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert maxscore.top_k(table.limit(0), table).count() == 0


def test_close_fingerprints_equal_brute_force(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(150)}
    values |= {v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for v in values}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    expected = {tuple(sorted((signed(a), signed(b)))) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4}
    assert {tuple(r) for r in simhash.close_pairs(table, 4).collect()} == expected


def test_near_duplicates_group_copies_and_texts_without_words(spark, odd_documents):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_documents).collect()}
    assert groups[0] == groups[1] == groups[2] == groups[3] == 0 and groups[11] == groups[12] == 11
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_mix_meets_its_targets_and_repeats_no_text_too_often(spark, odd_documents):
    rows = [(i, "word " * (i % 90), f"s{i % 5}" if i % 11 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, block_words=8).collect()
    assert sorted((r.doc_id, r["size"]) for r in mixed) == [(i, i % 90) for i in range(600)]
    source, taken, target = {i: s for i, _, s in rows}, {}, {}
    for r in mixed:
        words = sum(p.words for p in r.parts)
        assert words <= 3 * r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + words
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    stretches = mixing.mixed_texts(odd_documents)
    assert stretches.columns == odd_documents.columns and all(r.text in texts[r.doc_id] for r in stretches.collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.union(docs)).count() == 1200


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets([100, 10, 0], [1, 5, 2]) == [80.0, 30.0, 0.0]


def test_permutation_hits_every_index_once(spark):
    for size in (1, 2, 7, 1000):
        found = spark.range(size).selectExpr("id", f"{size}L as n", "5L as k").select(mixing.permuted("id", "n", "k"))
        assert sorted(r[0] for r in found.collect()) == list(range(size))


def test_members_of_a_large_group_meet_its_facts_in_many_parts(spark):
    rows = spark.range(3_000).selectExpr("id", "if(id < 2000, 'large', string(id div 2)) as group")
    sizes = rows.groupBy("group").count()
    found = sharding._of_group(rows, sizes)
    assert sorted(map(tuple, found.select("id", "group", "count").collect())) == sorted(map(tuple, rows.join(sizes, "group").select("id", "group", "count").collect()))
    shards = sharding.balanced_shards(rows.select("id"), rows).groupBy("shard").count().collect()
    assert {r["count"] for r in shards} == {375}


def test_shards_are_even_and_keep_groups(spark):
    documents = spark.range(1003)
    links = documents.where("id < 600").selectExpr("id", "cast(id div 4 as string) as group")
    rows = sharding.balanced_shards(documents, links).collect()
    slots, home = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        if r.id < 600:
            home.setdefault(r.id // 4, set()).add(r.shard)
    assert len(rows) == 1003 and {len(s) for s in slots.values()} == {125, 126}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in home.values()) <= 7
    assert sharding.balanced_shards(documents.limit(0), links.limit(0)).count() == 0


def test_repeated_and_null_ids_keep_their_rows(spark, tmp_path):
    rows = [(i % 40 if i % 9 else None, f"text {i % 20}" if i % 5 else None) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == 200 and len({(r.shard, r.slot) for r in found}) == 200
    assert sorted(r["size"] for r in found) == sorted(len(t or "") + 1 for _, t in rows)


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    draw = random.Random(4)
    one, two, three, four, five = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(5))
    rows = [(None, one), (None, two), (7, three), (7, four), (8, four), (None, four), (9, five), (9, five), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, one), (None, two), (7, three), (7, four), (9, five)], key=str)


def test_mixed_texts_keep_rows_with_null_and_repeated_ids_and_any_column_names(spark):
    word = lambda i, n: " ".join([f"w{i}"] * n)
    rows = [(None, word(1, 200), "a", 1, 2, "x"), (7, word(2, 200), "a", 1, 2, "x"), (7, word(3, 150), "a", 1, 2, "x"), *[(9, word(4, 200), "a", 3, 4, "y")] * 3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _words int, _parts int, row string").repartition(2)
    mixed = mixing.mixed_texts(docs).collect()
    taken = {}
    for r in mixed:
        taken[r.text.split()[0]] = taken.get(r.text.split()[0], 0) + len(r.text.split())
        assert (r.doc_id, r._words, r.row) == next((x[0], x[3], x[5]) for x in rows if x[1].startswith(r.text.split()[0] + " "))
    assert taken == {"w1": 200, "w2": 200, "w3": 150, "w4": 600}


def test_the_whole_pipeline_keeps_clean_documents_once(spark, tmp_path):
    """Made-up documents: a few hold rude words, a few are stuck on one word, some are copies."""
    draw = random.Random(11)
    names = "river stone window green letter garden paper winter bread morning table cloud".split()
    text = lambda: " ".join(draw.choice(names) + draw.choice(["", "s", "ly", "ing"]) for _ in range(90))
    clean = {i: text() for i in range(0, 160)}
    toxic = {i: text() + " blockhead nitwit " * 3 for i in range(160, 240)}
    stuck = {i: " ".join([draw.choice(names)] * 90) for i in range(240, 320)}
    copies = {i: clean[i - 320] for i in range(320, 340)}
    texts = clean | toxic | stuck | copies
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i not in stuck), int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    assert not kept & {*toxic, *stuck, *copies} and len(kept) >= 0.95 * len(clean)
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in out)
