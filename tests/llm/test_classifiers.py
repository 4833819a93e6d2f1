import os
import random

import numpy as np
import pyarrow as pa

from storeline.llm import byte_bpe, language_id, quality, toxicity

WORDS = ["river", "stone", "window", "green", "letter", "garden", "paper", "winter", "bread", "morning", "table", "cloud"]


def made_up(spark, label, mark, n=240):
    """Texts made up for the test; those of class 1 hold a few words that no other has, as ``mark`` makes them."""
    draw = random.Random(5)
    rows = []
    for i in range(n):
        words = draw.choices(WORDS, k=draw.randint(20, 60))
        rows.append((i, " ".join(mark(words, draw) if i % 4 == 0 else words), int(i % 4 == 0)))
    return spark.createDataFrame(rows + [(n, None, 0), (n + 1, "", 0), (n + 2, "river", None)], f"doc_id long, text string, {label} int")


def test_toxic_expressions_are_found_in_texts_not_seen(spark, odd_documents):
    def rude(words, draw):
        return words[:5] + draw.choices(["blockhead", "nitwit"], k=2) + words[5:]

    score = toxicity.scorer(spark, toxicity.fit(made_up(spark, "toxic", rude).where("doc_id % 5 != 0")))
    rows = made_up(spark, "toxic", rude).where("doc_id % 5 = 0 and toxic is not null").select("toxic", score("text").alias("s")).collect()
    assert all((r.s >= 0.5) == r.toxic for r in rows)
    assert all(0 <= r.s <= 1 for r in odd_documents.select(score("text").alias("s")).collect())


def test_toxicity_of_one_class_or_no_rows_is_constant(spark, odd_documents):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.fit(empty) == 0.0
    score = toxicity.scorer(spark, 0.0)
    assert {r.s for r in odd_documents.select(score("text").alias("s")).collect()} == {0.0}


def test_quality_learns_repeated_words(spark, odd_documents):
    stuck = lambda words, draw: [words[0]] * len(words)
    learning = made_up(spark, "quality", stuck)
    score = quality.scorer(spark, quality.fit(learning.where("doc_id % 5 != 0")))
    rows = learning.where("doc_id % 5 = 0 and text != '' and quality is not null").select("quality", score("text").alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in rows) >= 0.95 * len(rows)
    scores = odd_documents.select("text", score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.s == 0.5 or (r.text or "").strip()) for r in scores)


def test_languages(spark, odd_documents, tokenizers):
    content = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    rows = [(1, "the house and the garden are green", "en"), (2, "das Haus und der Garten sind grün", "de"), (3, "la maison et le jardin sont verts", "fr")]
    learning = spark.createDataFrame(rows + [(4, "nothing", None)], "doc_id long, text string, lang string")
    model = language_id.fit(learning, content)
    identify = language_id.identifier(spark, model)
    asked = spark.createDataFrame([("the green house", "en"), ("Das grüne Haus", "de"), ("le jardin et la maison", "fr"), ("12 34!", "und"), (None, "und")], "text string, lang string")
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in asked.select("lang", identify("text").alias("found")).collect())
    assert odd_documents.select(identify("text")).count() == odd_documents.count()


def test_likelihood_sums_over_all_segmentations():
    pieces = {b"a": 0.2, b"b": 0.3, b"ab": 0.5}
    tables = []
    for length in (1, 2):
        own = {int([*language_id.hashes(np.frombuffer(p, np.uint8))][length - 1][0]): chance for p, chance in pieces.items() if len(p) == length}
        tables.append((np.array(sorted(own), np.uint64), np.array([[own[h]] for h in sorted(own)])))
    found = np.exp(language_id.likelihoods(language_id.Model(["x"], tables), pa.array(["ab", "abab", "b"])))[:, 0]
    assert np.allclose(found, [0.56, 0.56**2, 0.3])


def test_long_pieces_count_and_long_unlikely_words_keep_a_score(spark, tokenizers):
    content = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    rows = [(1, "international understanding", "en"), (2, "el entendimiento internacional", "es")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), content)
    whole = [*language_id.hashes(np.frombuffer(b" international", np.uint8))][-1][0]
    assert whole in model.pieces[len(" international") - 1][0]
    rare = language_id.Model(model.languages, [(known, table * 1e-9) for known, table in model.pieces])
    assert np.isfinite(language_id.likelihoods(rare, pa.array([" " + "語" * 300]))).all()


def test_words_of_any_length_are_scored_whole(spark, tokenizers):
    content = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    long = "donaudampfschifffahrtsgesellschaftskapitänswitwenrentenauszahlung"
    texts = [(1, f"{long} der Kapitän", "de"), (2, "the captain of the ship company", "en")]
    model = language_id.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"), content)
    chance = {int(h): row for known, table in model.pieces for h, row in zip(known, table)}
    for text in (long, "語" * 20, "the"):
        word = f" {text}".encode()
        forward = [np.ones(len(model.languages)), *(np.zeros(len(model.languages)) for _ in word)]
        for start in range(len(word)):
            for length, hashed in enumerate(language_id.hashes(np.frombuffer(word[start:], np.uint8)), 1):
                known, table = model.pieces[length - 1] if length <= len(model.pieces) else ((), ())
                if hashed[0] in known:
                    forward[start + length] = forward[start + length] + forward[start] * chance[int(hashed[0])]
        words, rows = language_id.spaced_words(pa.array([text]))
        assert words.to_pylist() == [f" {text}"] and rows.tolist() == [0]
        assert np.allclose(language_id.likelihoods(model, words)[0], np.log(forward[-1]))


def test_a_language_with_one_text_among_very_many_is_learnt(spark, tokenizers):
    content = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    most = spark.range(40_000).selectExpr("id as doc_id", "'the green house' as text", "'en' as lang")
    rare = spark.createDataFrame([(50_001, "la maison verte", "fr")], most.schema)
    model = language_id.fit(most.union(rare), content)
    assert model.languages == ["en", "fr"]
    found = rare.select(language_id.identifier(spark, model)("text").alias("found")).first().found
    assert found.lang == "fr" and found.score > 0.5


def test_quality_learns_from_up_to_1500_texts_a_class(spark, monkeypatch):
    documents = spark.range(3_800).selectExpr("id as doc_id", "'river' as text")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    seen = []
    monkeypatch.setattr(quality, "fit", lambda learning: seen.append(learning.count()))
    quality.document_scorer(documents, labels)
    assert seen == [labels.where(toxicity.fold("doc_id", 4) != 2).count()]


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    documents = spark.range(13_000).selectExpr("id as doc_id", "'river' as text")
    labels = documents.selectExpr("doc_id", "cast(doc_id % 13 = 0 as int) as toxic")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda learning: seen.append(learning.count()) or 0.0)
    toxicity.document_scorer(documents, labels)
    assert seen == [labels.where(toxicity.fold("doc_id", 5) != 0).count()]


def test_a_full_model_lists_what_is_seen_most(spark, monkeypatch):
    counts = spark.createDataFrame([("a", 9), ("b", 5), ("c", 2), ("d", 2), ("e", 1)], "word string, n long")
    assert sorted(toxicity._most_seen(counts, counts.n).column("word").to_pylist()) == ["a", "b", "c", "d"]
    monkeypatch.setattr(toxicity, "ENTRIES", 3)
    assert sorted(toxicity._most_seen(counts, counts.n).column("word").to_pylist()) == ["a", "b"]
