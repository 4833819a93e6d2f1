"""Byte-level byte-pair encoding of whole documents, and decoding.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
A pattern's match depends only on where it starts and on what follows, so two
scans of one text agree from the first boundary they share.  Neighbouring
chunks are stitched at that boundary, and the pieces between boundaries are
encoded one by one.  Texts of one chunk need no stitching and no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.words import SLICE_BYTES, slices

# The split pattern that belongs to the public byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A match may look this many characters past its end; closer to a cut its end is not certain.
LOOK_AHEAD = 4
MEMO_BYTES = 24 << 20


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class _Encoder(dict):
    """From a pre-token to its ids as little-endian unsigned 32-bit integers, kept once computed."""

    def __init__(self, content: bytes, pattern: str):
        self.size = 0
        self.find = regex.compile(pattern).findall
        self.encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(content),
                                        special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece), "<u4").tobytes()
        self.size += len(piece) + len(ids) + 200  # what Python adds to two short strings and their entry
        if self.size > MEMO_BYTES:
            self.clear()
            self.size = 0
        self[piece] = ids
        return ids

    def pieces(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> list[bytes]:
    """The bytes of every token, by rank."""
    ranks = _ranks(content)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decoded(content: bytes, ids: bytes) -> bytes:
    """The bytes that binary token ids stand for."""
    return b"".join(map(_tokens(content).__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(content: bytes, pattern: str) -> _Encoder:
    return _Encoder(content, pattern)


def boundaries(find, text: str, start: int, last: bool) -> list[int]:
    """Ends of the pre-tokens of a chunk that begins at ``start``, without those that what follows may move."""
    ends = list(accumulate(map(len, find(text)), initial=start))[1:]
    if not last:
        sure = start + len(text) - LOOK_AHEAD
        while ends and ends[-1] > sure:
            ends.pop()
    return ends


def stitch(find, chunks: list[tuple[str, list[int]]], chunk_chars: int) -> list[str]:
    """The pre-tokens of the text whose overlapping chunks, with their boundaries, are given in order."""
    text = "".join(part[:chunk_chars] for part, _ in chunks[:-1]) + chunks[-1][0]
    ends = list(chunks[0][1])
    for number, (part, later) in enumerate(chunks[1:], 1):
        start = number * chunk_chars
        shared = {start, *later}
        meet = len(ends)
        while meet and ends[meet - 1] >= start and ends[meet - 1] not in shared:
            meet -= 1
        if meet and ends[meet - 1] >= start:
            at = ends[meet - 1]
            del ends[meet:]
            ends += [end for end in later if end > at]
        else:  # one pre-token covers the whole overlap: scan on from the last sure boundary
            at = ends[-1] if ends else 0
            ends += boundaries(find, text[at: start + len(part)], at, number == len(chunks) - 1)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def encode(documents: DataFrame, content: bytes, key: str = "doc_id", text: str = "text", pattern: str = PATTERN,
           chunk_chars: int = 1 << 16, overlap: int = 256, round_trip: bool = False) -> DataFrame:
    """Encode every whole text by the ranks in ``content``.

    Returns ``key`` and ``token_ids``, a binary of little-endian unsigned
    32-bit ids, one row for each row of ``documents``.  A null or empty text
    gives no ids.  Strings of special tokens are ordinary text.  Rows with equal
    keys are encoded each on its own; other columns are ignored.  With
    ``round_trip`` a binary ``decoded`` follows: the bytes that the ids stand for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    names = ["key", "token_ids", *(["decoded"] if round_trip else [])]

    def results(keys: pa.Array, ids: list[bytes]) -> list[pa.Array]:
        return [keys, pa.array(ids, pa.binary()), *([pa.array([decoded(shared.value, x) for x in ids], pa.binary())] if round_trip else [])]

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(results(part.column(0), [encoder.pieces(encoder.find(x)) for x in part.column(1).to_pylist()]), names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                whole = batch.column(1)[row].as_py()
                n = -(-len(whole) // chunk_chars)
                parts = [whole[i * chunk_chars: (i + 1) * chunk_chars + overlap] for i in range(n)]
                one = pa.array([row] * n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(one), batch.column(2).take(one), pa.array(range(n), pa.int32()),
                     pa.array([n] * n, pa.int32()), pa.array(parts, pa.string())], ["key", "digest", "chunk", "chunks", "part"])

    @F.arrow_udf("array<long>")
    def chunk_boundaries(parts: pa.Array, chunk: pa.Array, chunks: pa.Array) -> pa.Array:
        find = _encoder(shared.value, pattern).find
        return pa.array([boundaries(find, part, number * chunk_chars, number == n - 1)
                         for part, number, n in zip(parts.to_pylist(), chunk.to_pylist(), chunks.to_pylist())],
                        pa.list_(pa.int64()))

    def encode_long(group: pa.Table) -> pa.Table:
        encoder = _encoder(shared.value, pattern)
        chunks = {r["chunk"]: (r["part"], r["ends"]) for r in group.select(["chunk", "part", "ends"]).to_pylist()}
        ids = encoder.pieces(stitch(encoder.find, [chunks[i] for i in range(len(chunks))], chunk_chars))
        copies = group.num_rows // len(chunks)
        return pa.table(results(group.column("key").combine_chunks()[:1].take(pa.array([0] * copies)), [ids] * copies), names)

    kind = rows.schema["key"].dataType.simpleString()
    long = F.length("text") > chunk_chars
    schema = f"key {kind}, token_ids binary" + ", decoded binary" * round_trip
    in_place = rows.where(~long).mapInArrow(encode_short, schema)
    chunks = (rows.where(long).select("key", "text", F.xxhash64("text").alias("digest"))
              .mapInArrow(cut, f"key {kind}, digest long, chunk int, chunks int, part string")
              .repartition("key", "digest", "chunk")
              .withColumn("ends", chunk_boundaries("part", "chunk", "chunks")))
    stitched = chunks.groupBy("key", "digest").applyInArrow(encode_long, schema)
    return in_place.unionByName(stitched).withColumnRenamed("key", key)


def decoder(spark: SparkSession, content: bytes):
    """A column function from binary token ids to the bytes that they stand for; null gives null."""
    shared = spark.sparkContext.broadcast(content)

    @F.arrow_udf("binary")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ids:
            yield pa.array([None if x is None else decoded(shared.value, x) for x in batch.to_pylist()], pa.binary())

    return decode


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    content = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids: Column = F.col("token_ids")
    return (encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), content, round_trip=True)
            .select("doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                    F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
