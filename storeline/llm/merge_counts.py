"""Token counts of whole documents by byte-pair merging, without making the tokens.

Each pre-token starts as a linked list of byte symbols.  A heap holds its
adjacent pairs by the rank of their merge; the lowest is popped and merged until
none is left.  The count is the number of first symbols less the merges done.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.byte_bpe import PATTERN
from storeline.llm.words import in_slices

MEMO_ENTRIES = 1_000_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeCounter(dict):
    """From a pre-token to its number of tokens, kept once computed."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added) or spec["normalizer"]:
            raise ValueError("only plain added tokens and no normaliser are supported")
        self.find = regex.compile(PATTERN).findall
        # A special token's string inside a text is that one token, and the text is cut there.
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))).split if names else lambda text: [text]
        number: dict[str, int] = {}
        self.first = [number.setdefault(s, len(number)) for s in byte_symbols()]
        self.rank, self.made = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[number.setdefault(a, len(number)) << 32 | number.setdefault(b, len(number))] = rank
            self.made.append(number.setdefault(a + b, len(number)))

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[piece] = count = self.merged_length([self.first[b] for b in piece.encode()])
        return count

    def merged_length(self, symbol: list[int]) -> int:
        """How many symbols are left once no adjacent pair has a merge; ties go to the leftmost pair."""
        n = left = len(symbol)
        rank, made = self.rank, self.made
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i in range(n - 1) if (r := rank.get(symbol[i] << 32 | symbol[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            j = after[i]
            if symbol[i] < 0 or j >= n or rank.get(symbol[i] << 32 | symbol[j]) != r:
                continue  # a merge beside it has changed this pair meanwhile
            symbol[i], symbol[j] = made[r], -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get(symbol[i] << 32 | symbol[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := before[i]) >= 0 and (r := rank.get(symbol[h] << 32 | symbol[i])) is not None:
                heappush(heap, r * n + h)
        return left

    def count(self, text: str) -> int:
        parts = self.special(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.find(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(tokenizer: str) -> MergeCounter:
    return MergeCounter(tokenizer)


def token_counter(spark: SparkSession, tokenizer: str):
    """A column function from a text to its number of tokens under the tokenizer file's content.

    Null counts as empty, which has no tokens.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for batch in texts:
            yield in_slices(lambda part: pa.array(map(counter.count, part.to_pylist()), pa.int64()), batch)

    return count


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        count = token_counter(spark, file.read())
    counted = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
