"""Aligning the tokens of two tokenizers over whole documents.

Both tokenizers encode a text whole.  Where a token that begins with a space
follows the same byte in both, the text is certain to be cut there: these anchors
split a document into short windows of token ids.  Most windows are words that
come again and again, so a window's alignment is kept by its ids.  Within it,
tokens form a group between two places where tokens of both end.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.byte_bpe import PATTERN
from storeline.llm.merge_counts import byte_symbols
from storeline.session import work_dir

BLOCK_BYTES = 8 << 20  # of text whose links are counted together
MEMO_ENTRIES = 200_000


def byte_level_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file, by id.

    Ids must be in the order of the merges, as ranks are: then the rank encoder
    gives what the file's own library gives.
    """
    model = json.loads(vocabulary)["model"]
    byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
    made = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if made != sorted(made):
        raise ValueError("token ids must follow the order of the merges")
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in model["vocab"].items():
        tokens[i] = bytes(byte[c] for c in token) if set(token) <= byte.keys() else token.encode()
    special = {t["id"] for t in json.loads(vocabulary)["added_tokens"]}
    return [b"" if i in special else token for i, token in enumerate(tokens)]


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


class Window(NamedTuple):
    """What one window adds to a document: its links, as pairs of ids in longs, and its groups."""

    pairs: bytes
    text: str


class Aligner:
    """Aligns texts one by one; windows are kept by their ids."""

    def __init__(self, vocabulary: str, model: bytes):
        first = byte_level_tokens(vocabulary)
        ranks = {token: i for i, token in enumerate(first) if token}
        self.encode_first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_second = pieces.encode
        self.bytes = piece_tokens(pieces)
        tables = first, self.bytes
        self.length = [np.array([*map(len, table)], np.int64) for table in tables]
        self.spaced = [np.array([token.startswith(b" ") for token in table]) for table in tables]
        # How a token is written inside a group and at its end, for ids of the first vocabulary and then of the second.
        self.written = [f"{i}{mark}" for table, end in zip(tables, "|;") for i in range(len(table)) for mark in ("," + end)]
        self.memo: dict[tuple[bytes, bytes], Window] = {}

    def align(self, first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> list[Window]:
        """The groups of windows that lie one after the other, with ``sizes`` tokens of the first kind each."""
        ends = [length[x].cumsum() for length, x in zip(self.length, (first, second))]
        at = np.searchsorted(ends[1], ends[0])
        last = ends[1][at] == ends[0]  # tokens of the first kind that end a group
        after = np.flatnonzero(last) + 1, at[last] + 1
        a, b = (np.diff(x, prepend=0) for x in after)
        links = a * b
        group = np.repeat(np.arange(len(links)), links)
        nth = np.arange(len(group)) - (links.cumsum() - links)[group]
        x, y = (after[0] - a)[group] + nth // b[group], (after[1] - b)[group] + nth % b[group]
        pairs = (first[x].astype(np.int64) << 32 | second[y]).tobytes()
        # Written in order: the tokens of the first kind in a group, then those of the second.
        closing = np.zeros(len(second), np.int64)
        closing[after[1] - 1] = 1
        order = np.argsort(np.append(np.repeat(np.arange(len(a)) * 2, a), np.repeat(np.arange(len(b)) * 2 + 1, b)), kind="stable")
        marks = np.append(first * 2 + last, (second + len(self.length[0])) * 2 + closing)[order]
        written = [*map(self.written.__getitem__, marks.tolist())]
        # A window ends where a group does.
        done = np.searchsorted(after[0], sizes.cumsum()) + 1
        tokens, linked = [0, *(after[0] + after[1])[done - 1].tolist()], [0, *(8 * links.cumsum()[done - 1]).tolist()]
        return [Window(pairs[i:j], "".join(written[k:m])) for i, j, k, m in zip(linked, linked[1:], tokens, tokens[1:])]

    def windows(self, text: str) -> tuple[int, int, list[Window]]:
        """How many tokens of each kind the text has, and its windows in order; none if the tokens don't give the text back."""
        second = self.encode_second(text) if text else []
        if b"".join(map(self.bytes.__getitem__, second)) != b" " + text.encode():
            return 0, 0, []
        ids = np.array(self.encode_first(" " + text), np.int64), np.array(second, np.int64)
        ends = [length[x].cumsum() for length, x in zip(self.length, ids)]
        # A space-marked token after the first, where both tokenizers have one, is an anchor.
        marked = [np.flatnonzero(spaced[x[1:]]) for spaced, x in zip(self.spaced, ids)]
        _, a, b = np.intersect1d(*(end[at] for end, at in zip(ends, marked)), assume_unique=True, return_indices=True)
        cuts = [np.concatenate([[0], at[i] + 1, [len(x)]]) for at, i, x in zip(marked, (a, b), ids)]
        keys = [*zip(*(_parts(x.astype(np.uint16 if len(length) <= 1 << 16 else np.uint32), cut) for x, cut, length in zip(ids, cuts, self.length)))]
        found = [*map(self.memo.get, keys)]
        if None in found:
            new = [n for n, window in enumerate(found) if window is None]
            sizes = [np.diff(cut) for cut in cuts]
            fresh = np.zeros(len(keys), bool)
            fresh[new] = True
            for n, window in zip(new, self.align(*(x[np.repeat(fresh, size)] for x, size in zip(ids, sizes)), sizes[0][new])):
                found[n] = self.memo[keys[n]] = window
        if len(self.memo) > MEMO_ENTRIES:
            self.memo.clear()
        return len(ids[0]), len(ids[1]), found


def _parts(ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    raw, at = ids.tobytes(), (cuts * ids.itemsize).tolist()
    return [raw[i:j] for i, j in zip(at, at[1:])]


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def aligned_texts(documents: DataFrame, vocabulary: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of every document, without what depends on other documents.

    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (SHA-256 of the groups in order), ``pairs`` (the different linked id pairs, the
    first id in the upper half of a long), ``times`` (how many links each has) and ``block``,
    which documents that lie together share.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, size = _aligner(*shared.value), None, 0
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                whole, row = batch.column(1)[i].as_py(), batch.column(2)[i].as_py()
                if block is None or size > BLOCK_BYTES:
                    block, size = row, 0
                size += len(whole)
                n_a, n_b, windows = aligner.windows(whole)
                pairs, times = np.unique(np.frombuffer(b"".join([w.pairs for w in windows]), np.int64), return_counts=True)
                groups = "".join([w.text for w in windows])  # each ends with a semicolon
                digest = hashlib.sha256(groups[:-1].encode()).hexdigest() if windows else ""
                rows.append((n_a, n_b, groups.count(";"), int(times.sum()), digest, pairs, times.astype(np.int32), block))
                if len(rows) == 1_000 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i + 1 - len(rows), len(rows)), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))], names)
                    rows = []

    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()]
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align_all, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  "pairs array<long>, times array<int>, block long").withColumnRenamed("key", key)


def token_links(documents: DataFrame, vocabulary: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every document's tokens and weigh its links by how many documents have them.

    ``vocabulary`` is the content of a byte-level BPE file, ``model`` that of a
    piece model that puts a space in front of a text.  Returns ``key``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in more documents than any other of the first id,
    or in as many), ``count_sum`` and ``groups``.  Texts that are null, empty or not given
    back by their tokens have zeros and no groups.  Rows with equal keys are documents of their own.

    Documents that lie together form a block, whose pairs are looked up once: a pair
    that all documents have meets the counts once for each block.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "alignment")
    aligned_texts(documents, vocabulary, model, key, text).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    held = spark.read.parquet(folder).select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("documents"))
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))  # one row for each id of the vocabulary at most
    weighed = counts.join(best, first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    known = held.select("block", "pair").join(weighed, "pair").select("block", "pair", "documents", "best")

    def weigh(texts: pa.Table, links: pa.Table) -> pa.Table:
        links = links.sort_by("pair")
        pairs, times = (texts.column(c).combine_chunks() for c in ("pairs", "times"))
        ends = np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False))
        at = np.searchsorted(links.column("pair").to_numpy(), pairs.flatten().to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        own = lambda x: np.diff(np.append(0, np.cumsum(x))[np.append(0, ends)])
        return (texts.select([key, "n_a", "n_b", "n_groups", "n_links"])
                .append_column("n_best", pa.array(own(times * links.column("best").to_numpy()[at])))
                .append_column("count_sum", pa.array(own(times * links.column("documents").to_numpy()[at])))
                .append_column("groups", texts.column("groups")))

    kind = aligned.schema[key].dataType.simpleString()
    return (aligned.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(weigh, f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document between a byte-level and a piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_links(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, model).withColumnRenamed("groups", "groups_sha256")
