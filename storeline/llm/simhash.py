"""Near-duplicate documents: SimHash fingerprints within a bit distance, and what they connect.

Close fingerprints are found by the generalised pigeonhole principle.  The 64
bits are split into parts, each with a threshold of its own.  If the thresholds
plus one add up to the distance plus one, two close fingerprints are within the
threshold in at least one part.  Parts hold correlated bits, and a part that
would give many candidates gets a low threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.words import bounded_sample, in_slices
from storeline.operators.components import component_labels
from storeline.session import ensure_checkpoints

BITS = 64
FITTING_SAMPLE = 1_000
BLOCK = 1 << 15
PROBE_COST = 10.0  # of sending one probe, against comparing one candidate


def text_fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 for a text without a word."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = sum(np.unpackbits(hashed[i: i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
                 for i in range(0, len(hashed), BLOCK))
    return int.from_bytes(np.packbits(counts * 2 > len(hashed), bitorder="little").tobytes(), "little", signed=True)


_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprinter(shingle_words: int):
    """A column function from a text to its fingerprint as a signed 64-bit number; null counts as empty.

    A to Z are lower-cased and words end at ASCII white space only.  Repeated
    shingles count each time.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield in_slices(lambda part: pa.array((text_fingerprint(x, shingle_words) for x in part.to_pylist()), pa.int64()), batch)

    return fingerprint


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of ``bits`` into ``parts`` groups of near equal size, each of columns that vary together."""
    spread = bits - bits.sum(0) / max(len(bits), 1)
    norm = np.maximum(np.sqrt((spread**2).sum(0)), 1e-9)
    alike = np.abs(spread.T @ spread / np.outer(norm, norm))
    left, groups = set(range(bits.shape[1])), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (sum(alike[b, c] for c in left if c != b), -b))]
        left.discard(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.discard(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The thresholds with sum ``total`` and least cost; costs[part][t + 1] is that of threshold t, from -1 (unused)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = (so_far + c, [*chosen, t])
        best = step
    return best[total]


def plan(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int]]]:
    """Parts as bit masks, each with the flips to probe, for ``rows`` fingerprints that look like ``sample``."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = correlated_parts(bits, parts)
        costs = []
        for group in groups:
            differ = bits[:, group] @ (1 - bits[:, group]).T
            near = np.bincount((differ + differ.T).astype(int)[np.triu_indices(len(sample), 1)], minlength=BITS + 1)
            # No pair of the sample may be this close: then chance alone gives a floor.
            chance = np.array([comb(len(group), d) / 2.0 ** len(group) for d in range(BITS + 1)])
            rate = np.maximum(near / max(near.sum(), 1), chance).cumsum()
            probes = np.cumsum([comb(len(group), d) for d in range(distance + 1)]).astype(float)
            costs.append([0.0, *(PROBE_COST * rows * probes + rate[: distance + 1] * rows**2 / 2)])
        cost, thresholds = allocate(costs, distance - parts + 1)
        if cost < best[0]:
            best = cost, [(group, t) for group, t in zip(groups, thresholds) if t >= 0]
    signed = lambda chosen: int(np.array(sum(1 << b for b in chosen), np.uint64).astype(np.int64))
    return [(signed(group), [signed(flip) for d in range(t + 1) for flip in combinations(group, d)]) for group, t in best[1]]


def close_pairs(prints: DataFrame, distance: int, sample: int = FITTING_SAMPLE) -> DataFrame:
    """All pairs of different values in the long column ``fingerprint`` at most ``distance`` bits apart.

    Returns ``low`` and ``high``, possibly more than once.  Values must not
    repeat.  The split into parts is fitted on about ``sample`` values; it decides
    how fast pairs are found, not which.
    """
    if prints.isEmpty():
        return prints.select(F.col("fingerprint").alias("low"), F.col("fingerprint").alias("high"))
    fitted = np.array([r[0] for r in bounded_sample(prints, "fingerprint", sample).collect()], np.int64).view(np.uint64)
    parts = plan(fitted, prints.count(), distance)
    value = F.col("fingerprint")

    def keys(part: int, mask: int, flips: list[int]):
        masked = value.bitwiseAND(F.lit(mask))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(part).alias("part"), masked.bitwiseXOR(flip).alias("bits")))

    own = F.explode(F.concat(*(keys(i, mask, [0]) for i, (mask, _) in enumerate(parts))))
    near_own = F.explode(F.concat(*(keys(i, mask, flips) for i, (mask, flips) in enumerate(parts))))
    index = prints.select(value.alias("low"), own.alias("at")).select("low", "at.*")
    probes = prints.select(value.alias("high"), near_own.alias("at")).select("high", "at.*")
    near = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance)
    return index.join(probes, (index.part == probes.part) & (index.bits == probes.bits) & near).select("low", "high")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the least key of
    the group, for every row.  Texts without a word have fingerprint 0 and are
    linked like any other.  Rows with equal fingerprints are one node of the
    search, so many copies cost as much as one.
    """
    ensure_checkpoints(documents.sparkSession)
    marked = documents.select(key, fingerprinter(shingle_words)(text).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    first = lambda end, name: prints.select(F.col("fingerprint").alias(end), F.col("first").alias(name))
    links = (close_pairs(prints.select("fingerprint"), distance).distinct()
             .join(first("low", "src"), "low").join(first("high", "dst"), "high").select("src", "dst"))
    groups = (prints.join(component_labels(links).withColumnRenamed("id", "first"), "first", "left")
              .select("fingerprint", F.coalesce("label", "first").alias("component_id")))
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
