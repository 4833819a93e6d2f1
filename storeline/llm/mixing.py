"""Mixing documents of several sources to target weights.

The words of each source are packed into blocks of fixed length.  Every output
shard draws how many blocks it takes from each source.  A source's block slots,
numbered through all shards, pass through a pseudorandom permutation of its
blocks, and the blocks are joined by index.  Every block is used once before any
is used again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storeline.llm.numbering import numbered, running_sum
from storeline.session import ensure_checkpoints

BLOCK_WORDS = 64
OUTPUT_SHARDS = 64
MOST_REPEATS = 3
RUN_ROWS = 1_000
RUN_SLOTS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share out the sum of ``sizes`` by ``weights``; none gets over ``most`` times its size, the excess goes to the rest."""
    target, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size > 0}
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= target[i]
        open_ -= full or open_
    return target


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many slots of each source go to each shard; shards get equal sums, and all slots are dealt.

    Each shard's counts are a multinomial draw by what is left of each source, so
    that the totals come out as asked.
    """
    draw, left, dealt = np.random.default_rng(seed), slots.astype(np.int64), []
    for shard in range(shards):
        counts, size = np.zeros_like(left), -(-int(left.sum()) // (shards - shard))
        while (short := size - int(counts.sum())) > 0:
            rest = left - counts
            counts += np.minimum(draw.multinomial(short, rest / rest.sum()), rest)
        left = left - counts
        dealt.append(counts)
    return np.array(dealt)


@F.arrow_udf(LongType())
def permuted(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, sends ``index``.

    A four-round Feistel network permutes the least even power of two that holds
    the range; values outside it pass through again.
    """
    value, size, key = (x.to_numpy(zero_copy_only=False).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), value.copy()
    todo = np.arange(len(value))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(1, 5):
            mixed = (right + key[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo]]
    return pa.array(out.astype(np.int64))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), key: str = "doc_id", text: str = "text",
        source: str = "source", block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 17) -> DataFrame:
    """Take as many words in all as ``documents`` have, in shares by source.

    Sources in code point order, null last, have the given weights in turn.
    Returns every document: ``key``, ``size`` (its words), ``source_size``,
    ``target`` and ``parts``, an array of what the mix takes of it: output
    ``shard`` and ``slot``, the ``turn`` of the block (0 for its first use), and
    the ``first`` word and ``words`` of the part.  Null and empty texts have size 0 and an
    empty array.  Rows with equal keys are documents of their own.  The same rows
    give the same mix on every run.  One row for each source reaches the driver.
    """
    spark = documents.sparkSession
    ensure_checkpoints(spark)
    sized = documents.select(key, F.col(source).alias("source"),
                             F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             F.monotonically_increasing_id().alias("row")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in totals]
    target = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = np.array([-(-size // block_words) for size in sizes], np.int64)
    slots = np.array([round(t / max(s, 1) * int(b)) for t, s, b in zip(target, sizes, blocks)], np.int64)
    counts = draw_counts(slots, shards, seed)
    ends = counts.cumsum(0)

    known = spark.createDataFrame([(i, r["source"], sizes[i], target[i]) for i, r in enumerate(totals)],
                                  f"number int, source {sized.schema['source'].dataType.simpleString()}, source_size long, target double")
    runs = max(16, sum(r["rows"] for r in totals) // RUN_ROWS)
    numbered = (sized.join(known, sized.source.eqNullSafe(known.source)).select(key, "row", "size", "number", "source_size", "target")
                .withColumn("run", F.pmod(F.xxhash64(key), F.lit(runs))))
    placed = running_sum(numbered, "number", ["run"], key, "size", "start").drop("run")

    block = F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
    from_ = F.greatest("start", F.col("block") * block_words)
    pieces = placed.withColumn("block", block).withColumn("first", from_ - F.col("start")).withColumn(
        "words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - from_)
    dealt = [(shard, i, int(ends[shard, i] - counts[shard, i]), int(ends[shard, i]), int(blocks[i]))
             for shard in range(shards) for i in range(len(sizes)) if counts[shard, i]]
    turn = F.expr("slot div blocks")
    # Ranges of slots are cut into short runs first: no row ever lists a whole shard's.
    run = F.explode(F.sequence("low", F.col("high") - 1, F.lit(RUN_SLOTS)))
    last = F.least(F.col("run") + RUN_SLOTS, F.col("high")) - 1
    taken = (spark.createDataFrame(dealt, "shard int, number int, low long, high long, blocks long")
             .select("shard", "number", "blocks", "high", run.alias("run")).repartition(shards)
             .select("shard", "number", "blocks", F.explode(F.sequence("run", last)).alias("slot"))
             .select("number", "shard", "slot", turn.cast("int").alias("turn"),
                     permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("number") * 1009 + turn + seed).alias("block")))
    part = F.when(F.col("slot").isNotNull(), F.struct("shard", "slot", "turn", "first", "words"))
    # The slots come from a short table but grow with the corpus; the hint keeps Spark from broadcasting them.
    return (pieces.join(taken.hint("merge"), ["number", "block"], "left")
            .groupBy("row", key, "size", "source_size", "target")
            .agg(F.sort_array(F.collect_list(part)).alias("parts")).drop("row"))


def mixed_texts(documents: DataFrame, text: str = "text", source: str = "source", length: str | None = "n_chars", **how) -> DataFrame:
    """The mixed corpus with the columns of ``documents``: a row for each stretch of a text that the mix takes.

    A document taken whole comes back as it is; one taken twice gives two rows.
    ``length`` names a column that holds the text's length, which follows it.  Every
    row is a document of its own: ids play no part, and may be null or repeat.
    """
    rows = numbered(documents)
    sized = rows.select("row", F.col(f"document.`{text}`").alias("text"), F.col(f"document.`{source}`").alias("source"))
    parts = mix(sized.withColumnRenamed("row", "key"), key="key", **how).where(F.size("parts") > 0).select(F.col("key").alias("row"), F.col("size").alias("words"), "parts")

    @F.arrow_udf("array<string>")
    def stretches(texts: pa.Array, size: pa.Array, taken: pa.Array) -> pa.Array:
        out = []
        for whole, words, used in zip(texts.to_pylist(), size.to_pylist(), taken.to_pylist()):
            runs: list[list[int]] = []
            for turn, first, n in sorted((p["turn"], p["first"], p["words"]) for p in used):
                if runs and runs[-1][0] == turn and runs[-1][2] == first:
                    runs[-1][2] = first + n
                else:
                    runs.append([turn, first, first + n])
            starts = [m.start() for m in re.finditer(WORD, whole)] + [len(whole)]
            starts[0] = 0
            out.append([whole[starts[a]: starts[b]] for _, a, b in runs])
        return pa.array(out, pa.list_(pa.string()))

    taken = rows.join(parts, "row").select("document", F.explode(stretches(f"document.`{text}`", "words", "parts")).alias("stretch"))
    new = {text: F.col("stretch"), **({length: F.length("stretch").cast(documents.schema[length].dataType)} if length in documents.columns else {})}
    return taken.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats included."""
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
