import numpy as np
import pytest

from storeline.llm import hard_negatives as mining


def plain(vectors, anchors, positives=5, negatives=3):
    out = set()
    for anchor, own, label in anchors:
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in vectors if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, other in scores if other != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(inside, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    """Many ties, scores of zero and below, a label that holds half of all rows, and vectors of different length."""
    draw = np.random.default_rng(4)
    rows = [(i, [int(x) for x in draw.integers(-3, 4, 5 if i % 9 else 3)], int(draw.choice([0, 0, 0, 1, 2, 3]))) for i in range(500)]
    return rows + [(500, [0] * 5, 0), (501, [], 1), (502, [1, 0, 0, 0, 0], 99)]


def test_negatives_equal_brute_force(spark, vectors, monkeypatch):
    table = spark.createDataFrame(vectors, "vec_id long, values array<long>, label int")
    expected = plain(vectors, [v for v in vectors if v[0] % 10 == 0 or v[0] > 499])
    asked = table.where("vec_id % 10 = 0 or vec_id > 499")
    for shard, block in ((1 << 14, 1 << 10), (70, 9)):
        monkeypatch.setattr(mining, "SHARD_ROWS", shard)
        monkeypatch.setattr(mining, "ANCHOR_ROWS", block)
        found = [tuple(r) for r in mining.hard_negatives(table, asked).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert any(r[4] == 0 for r in expected)


def test_large_numbers_stay_exact(spark):
    rows = [(1, [300_000_001, 1], 0), (2, [100_000_007, 5], 0), (3, [90_000_001, 1], 1), (4, [90_000_001, 0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, values array<long>, label int")
    assert {tuple(r) for r in mining.hard_negatives(table, table.where("vec_id = 1")).collect()} == plain(rows, rows[:1])


def test_repeated_anchors_count_once_and_empty_tables_give_nothing(spark, vectors):
    table = spark.createDataFrame(vectors[:60], "vec_id long, values array<long>, label int").selectExpr("*", "'x' as block", "1 as own_label")
    asked = table.where("vec_id = 20")
    once = sorted(map(tuple, mining.hard_negatives(table, asked).collect()))
    assert once and once == sorted(map(tuple, mining.hard_negatives(table, asked.union(asked)).collect()))
    assert mining.hard_negatives(table, asked.limit(0)).count() == mining.hard_negatives(table.limit(0), asked).count() == 0
