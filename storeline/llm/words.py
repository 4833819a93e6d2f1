"""Helpers for functions that get text columns as Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, most: int) -> list[tuple[int, int]]:
    """Where runs of texts of about ``most`` bytes begin and end; ``texts`` has no nulls."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // most, prepend=-1))
    cuts = [*(starts if len(starts) else [0]), len(texts)]
    return [*zip(cuts, cuts[1:])]


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, most: int = SLICE_BYTES) -> pa.Array:
    """Apply ``function`` to runs of texts of about ``most`` bytes; nulls count as empty texts.

    What a task holds beside its input batch then depends on ``most`` and the
    longest text, not on the number of rows that Spark put in the batch.
    """
    texts = pc.fill_null(texts, "")
    done = [function(texts.slice(a, b - a)) for a, b in slices(texts, most)]
    return pa.concat_arrays(done)


def words_of(texts: pa.Array, between: str = r"[^\p{L}]+") -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after another, and the row that each stands in.

    Words are what lies between matches of the RE2 pattern ``between``.
    """
    split = pc.split_pattern_regex(texts, between)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    full = pc.not_equal(words, "")
    return words.filter(full), rows.filter(full).to_numpy(zero_copy_only=False)


def joined_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all words in one array, and where each word starts, with the end added."""
    words = pa.concat_arrays([words.cast(pa.large_binary())])
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int64)[words.offset: words.offset + len(words) + 1]
    if not len(words) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(words) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]: starts[-1]], starts - starts[0]


def share(key: Column) -> Column:
    """A number from 0 up to 1 that depends on ``key`` alone."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(rows: DataFrame, key: str, most: int | dict[int, int], by: str | None = None) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of ``key``.

    With ``by``, ``most`` has the bound for each value of that column; rows with
    other values are left out.  The same rows are picked on every run, and only
    counts reach the driver.
    """
    if by is None:
        return rows.where(share(F.col(key)) < most / max(rows.count(), 1))
    counts = dict(rows.groupBy(by).count().collect())
    rates = (F.when(F.col(by) == value, share(F.col(key)) < n / max(counts.get(value, 0), 1)) for value, n in most.items())
    return rows.where(F.coalesce(*rates))
