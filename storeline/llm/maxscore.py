"""Exact top-k search by inner product with the MaxScore method.

Vectors are sharded; each shard keeps a posting list for every dimension.  The
bound of a query term is the most that its list can add.  Terms are split so that
the non-essential ones can't lift a row over the k-th best score by themselves.
Essential lists are traversed; the others are probed only for rows that can still
compete.  The shards' best rows are merged in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
WINDOW = 2_048  # rows whose postings are traversed at a time
PROBED = 8  # lists that are probed between two checks


def _postings(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row of values for each dimension; a vector without a dimension has 0 there."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((int(lengths.max(initial=0)), len(vectors)), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table[place, row] = vectors.flatten().to_numpy(zero_copy_only=False)
    return table


def search_shard(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one shard, ties to the smaller id; ``ids`` ascend."""
    terms = np.flatnonzero(query[: len(postings)])
    low, high = postings[terms].min(1), postings[terms].max(1)
    weight = query[terms]
    base = np.where(weight > 0, low, high)  # the value that adds least
    bound = np.where(weight > 0, high - low, low - high) * weight
    order = np.argsort(-bound, kind="stable")
    terms, weight = terms[order], weight[order]
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from here on can add
    floor = np.append(np.cumsum((base[order] * weight)[::-1])[::-1], 0)  # what they add at least
    best: list[tuple[int, int]] = []
    for start in range(0, len(ids), WINDOW):
        rows = np.arange(start, min(start + WINDOW, len(ids)))
        least = best[-1][0] if len(best) == k else None
        at = len(terms) if least is None else min(len(terms), int(np.searchsorted(-(floor[0] + rest), -least)))
        score = weight[:at] @ postings[terms[:at], start: start + WINDOW]
        rows, score = rows[other := ids[rows] != query_id], score[other]
        while at < len(terms) and len(rows):
            competes = score + floor[at] + rest[at] > least  # an equal score has a greater id, and so loses
            rows, score = rows[competes], score[competes]
            score = score + weight[at: at + PROBED] @ postings[np.ix_(terms[at: at + PROBED], rows)]
            at += PROBED
        top = np.lexsort((ids[rows], -score))[:k]
        best = sorted([*best, *zip(score[top].tolist(), ids[rows[top]].tolist())], key=lambda x: (-x[0], x[1]))[:k]
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner product, all if there are fewer.

    Both have ``vec_id`` and ``values`` (array of long, without nulls).  A row is no
    answer to the query with its own id.  Ties go to the smaller id.  Missing
    dimensions count as 0.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.

    Queries meet vectors in blocks: each block of queries goes to every shard, so
    a task holds one block and one shard whatever the size of the tables.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select("vec_id", "values", part(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "values", every(shards).alias("shard"), part(blocks).alias("block"))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids, postings, found = shard.column("vec_id").to_numpy(), _postings(shard.column("values")), []
        if len(ids):
            for query_id, query in zip(block.column("vec_id").to_pylist(), block.column("values").to_pylist()):
                found += [(query_id, i, s) for s, i in search_shard(ids, postings, query_id, np.array(query, np.int64), k)]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))], ["query_id", "vec_id", "score"])

    found = (asked.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def similar_embeddings(spark: SparkSession, sf_dir: str, every: int = 50) -> DataFrame:
    """The five nearest rows to every 50th embedding, by inner product in steps of 1/256.

    Vectors that are null or hold a null, NaN or infinite component take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(F.col("embedding").isNotNull())
               .where(F.forall("embedding", finite))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("values")))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0))
