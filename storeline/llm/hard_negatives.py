"""Hard negatives for contrastive training, mined with a secondary sort.

Anchors meet all vectors in blocks.  What can matter of a block's scores is sent
on under the key (anchor, descending score, id), and one shuffle sorts it.  An
iterator then reads each partition from the highest score down: a positive
opens a window of lower scores, and the first negatives that fall into it come
out.  It holds the open windows of one anchor and none of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import ensure_checkpoints

SHARD_ROWS = 16_384
ANCHOR_ROWS = 1_024
AT_A_TIME = 64  # anchors scored together


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _scores(anchors: pa.Table, shard: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place and its exact inner products with the shard's vectors."""
    both = anchors.column("own_values"), shard.column("values")
    width = max(vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for vectors in both)
    asked, rows = (_matrix(vectors, width) for vectors in both)
    # Whole numbers under 2**53 are exact as doubles, and doubles are multiplied much faster.
    if float(np.abs(asked).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width < 2**53:
        asked, rows = asked.astype(float), rows.astype(float)
    for start in range(0, len(asked), AT_A_TIME):
        yield from enumerate((asked[start: start + AT_A_TIME] @ rows.T).astype(np.int64), start)


def _first(score: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` places of ``among`` with the highest scores, ties to the earlier place; all if there are fewer."""
    if len(among) > n:
        among = among[score[among] >= -np.partition(-score[among], n - 1)[n - 1]]
    return among[np.argsort(-score[among], kind="stable")[:n]]


def _in_window(score, positive, low: int, high: int):
    return (low * positive <= 100 * score) & (100 * score <= high * positive)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are clearly less alike.

    Both tables have ``vec_id``, ``values`` (array of long, without nulls) and ``label`` (not null);
    missing dimensions count as 0, and a hundred times a product must fit a long.  An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product.  A negative has another label and a score from ``low`` to ``high`` percent of the
    positive's; the first ``negatives`` of them come back, with ``rank`` from 1.  Ties go
    to the smaller id.  Rows with the anchor's id are neither.  Of anchors with equal ids one counts; other repeated rows each count.

    Each shard sends on only its own first rows of each window, among which the first of all shards are.
    """
    spark = vectors.sparkSession
    ensure_checkpoints(spark)
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("values", "label")).alias("row")).select("vec_id", "row.*")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select("vec_id", "values", "label", part(shards).alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")
    # New names for the columns keep them apart from those of the same table on the other side.
    spread = lambda asked: (asked.withColumns({"shard": every(shards), "block": part(blocks)})
                            .toDF(*(f"own_{c}" for c in asked.columns), "shard", "block").groupBy("shard", "block"))
    pairs = "anchor_id long, score long, vec_id long"

    def table(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
        ids, score, others = zip(*found) if found else ((), (), ())
        lengths = [len(x) for x in others]
        whole = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
        return pa.table([np.repeat(np.array(ids, np.int64), lengths), whole(score), whole(others)], ["anchor_id", "score", "vec_id"])

    def same_label(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, labels, found = shard.column("vec_id").to_numpy(), shard.column("label").to_numpy(), []
        own, label = block.column("own_vec_id").to_pylist(), block.column("own_label").to_pylist()
        for i, score in _scores(block, shard):
            best = _first(score, np.flatnonzero((labels == label[i]) & (ids != own[i])), positives)
            found.append((own[i], score[best], ids[best]))
        return table(found)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    opened = (spread(anchors).cogroup(rows).applyInArrow(same_label, pairs)
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place").checkpoint())
    asked = anchors.join(opened.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows")), "vec_id")

    def other_label(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, labels, found = shard.column("vec_id").to_numpy(), shard.column("label").to_numpy(), []
        own, label, windows = (block.column(f"own_{c}").to_pylist() for c in ("vec_id", "label", "windows"))
        for i, score in _scores(block, shard):
            other = (labels != label[i]) & (ids != own[i])
            firsts = [_first(score, np.flatnonzero(other & _in_window(score, p, low, high)), negatives) for p in set(windows[i])]
            best = np.unique(np.concatenate(firsts))
            found.append((own[i], score[best], ids[best]))
        return table(found)

    def read_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of each window: the positive, its score and how many negatives it has
        for batch in batches:
            out = []
            for anchor_id, score, negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and _in_window(score, window[1], low, high):
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * 6, kinds)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    scored = (opened.withColumn("negative", F.lit(False))
              .unionByName(spread(asked).cogroup(rows).applyInArrow(other_label, pairs).withColumn("negative", F.lit(True))))
    # Of equal scores positives come first, since a window may hold its positive's own score (0).
    return (scored.select("anchor_id", "score", "negative", "vec_id").repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
            .mapInArrow(read_down, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
