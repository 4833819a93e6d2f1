import random
from collections import Counter
from math import log2, sqrt

import numpy as np
import pyarrow as pa

from storeline.llm import distributions

WORDS = "the of and to in house garden river stone winter morning paper window bread letter cloud".split()


def sentence(draw, n):
    return " ".join(draw.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n)).capitalize() + "."


def in_repeated_windows(words):
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_base_counts_equal_a_plain_count(spark, odd_documents):
    draw = random.Random(2)
    extra = [(20 + i, "\n".join(" ".join(draw.choices("ab#", k=draw.randint(0, 6))) for _ in range(9)), "en") for i in range(40)]
    docs = odd_documents.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    check = distributions.checker(spark, distributions.fit(docs))
    for row in docs.select("text", check("text", "lang").alias("found")).collect():
        text, found = row.text or "", row.found
        words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in text).split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), in_repeated_windows(words))
        assert tuple(found)[:5] == expected
        assert found.base_failed == (len(words) < 50 or 2 * expected[4] > len(words))
        assert not (found.kept and found.base_failed)


def test_distance_equals_its_definition():
    counts, shares = np.array([[3, 1, 0], [0, 0, 0], [0, 0, 5]]), np.array([0.5, 0.5, 0])

    def plain(p, q):
        middle = [(a + b) / 2 for a, b in zip(p, q)]
        part = lambda x: sum(a * log2(a / m) for a, m in zip(x, middle) if a)
        return sqrt((part(p) + part(q)) / 2)

    assert np.allclose(distributions.distance(counts, shares), [plain([0.75, 0.25, 0], shares), 0, 1])
    assert distributions.too_far(np.array([0.9, 0.9, 0.3]), np.array([9, 1000, 1000]), (0.3, 1.0), 10).tolist() == [False, True, False]


def test_references_count_all_texts_of_a_language(spark):
    rows = [(1, "The river, the RIVER 12", "en"), (2, "the stone", "en"), (3, None, "en"), (4, "la maison la", "fr"), (5, "x y", None), (6, "", "de")]
    found = distributions.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3), common_words=2)
    assert found["en"].common.to_pylist() == ["the", "river"] and np.allclose(found["en"].words, [3 / 6, 2 / 6, 1 / 6])
    assert found["fr"].common.to_pylist() == ["la", "maison"] and set(found) == {"en", "fr", "de", None}
    classes = Counter("Lu" if c.isupper() else "Ll" if c.islower() else "N" if c.isdigit() else "Z" if c == " " else "P" for c in rows[0][1] + rows[1][1])
    assert np.allclose(found["en"].classes, [classes[c] / classes.total() for c in distributions.CLASSES])


def test_texts_unlike_their_language_go_and_others_stay(spark):
    draw = random.Random(7)
    usual = [(i, " ".join(sentence(draw, draw.randint(6, 14)) for _ in range(20)), "en") for i in range(120)]
    shouted = [(200, usual[0][1].upper() + "!!! " * 60, "en"), (201, " | ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(300)), "en")]
    docs = spark.createDataFrame(usual + shouted, "doc_id long, text string, lang string")
    check = distributions.checker(spark, distributions.fit(docs))
    rows = {r.doc_id: r.found for r in docs.select("doc_id", check("text", "lang").alias("found")).collect()}
    assert all(rows[i].kept for i, _, _ in usual if not rows[i].base_failed) and not rows[200].kept and not rows[201].kept
    unknown = spark.createDataFrame([(1, usual[1][1], "xx")], docs.schema).select(check("text", "lang").alias("found")).first().found
    assert unknown.kept and unknown.class_distance == 0
    empty = docs.limit(0)
    assert distributions.fit(empty) == {} and empty.select(check("text", "lang")).count() == 0


def test_words_are_matched_whatever_the_case():
    assert distributions.word_counts(pa.array(["The river", "", "THE the"]), pa.array(["the"])).tolist() == [[1, 1], [0, 0], [2, 0]]
