"""Language of whole texts from unigram piece models summed over all segmentations.

Pieces come from a fixed public vocabulary.  Each language has a probability for
every piece.  A forward pass over a word adds up the probabilities of all ways
to cut it into pieces; a text's likelihood is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.byte_bpe import PATTERN, _ranks, read_ranks
from storeline.llm.toxicity import fold
from storeline.llm.words import in_slices, joined_bytes, slices, words_of

TEXT_BYTES = 4 << 20  # of text at a time
KEPT_NUMBERS = 4 << 20  # likelihoods that a task keeps for words that come again
KEPT_BYTES = 32 << 20  # of those words
LOW_BITS = np.uint64((1 << 18) - 1)
PRIME = np.uint64(1099511628211)


class Model(NamedTuple):
    languages: list[str]
    pieces: list[tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes, [piece, language] probabilities


def hashes(data: np.ndarray) -> Iterator[np.ndarray]:
    """For lengths 1, 2, ... up to that of ``data``: a hash of the bytes of that length that start at each position."""
    data = data.astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(data), np.uint64)
    for length in range(len(data)):
        total = total[: len(data) - length] * PRIME + data[length:]
        yield total


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words of any length with a space before each, and their rows."""
    words, row = words_of(pc.utf8_lower(texts))
    return pc.binary_join_element_wise(" ", words, ""), row


def likelihoods(model: Model, words: pa.Array) -> np.ndarray:
    """Log-likelihood of each word in each language, summed over all segmentations into known pieces.

    Sums are kept as logarithms: a long word of rare pieces is too unlikely for a double.
    """
    data, starts = joined_bytes(words)
    lengths = np.diff(starts)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - starts[word]
    left = lengths[word] - place
    longest = int(lengths.max(initial=0))
    found = []  # by length: for each piece in a word where it begins, its row, and where those with each end begin
    for length, ((known, table), hashed) in enumerate(zip(model.pieces[:longest], hashes(data)), 1):
        # Few places begin a piece; the hash's low bits rule out most of the others before the search.
        possible = np.zeros(int(LOW_BITS) + 1, bool)
        possible[known & LOW_BITS] = True
        inside = np.flatnonzero((left[: len(hashed)] >= length) & possible[hashed & LOW_BITS])
        at = np.searchsorted(known, hashed[inside])
        same = (at < len(known)) & (np.append(known, PRIME)[at] == hashed[inside])
        begin, piece = inside[same], at[same]
        order = np.argsort(place[begin], kind="stable")
        begin = begin[order]
        cuts = np.searchsorted(place[begin] + length, np.arange(longest + 2))
        found.append((begin + word[begin], piece[order], cuts, np.log(table)))
    # Each word has one more place than bytes, for the empty beginning.
    forward = np.full((len(data) + len(words), len(model.languages)), -np.inf)
    forward[starts[:-1] + np.arange(len(words))] = 0
    for end in range(1, longest + 1):
        for length, (begin, piece, cuts, table) in enumerate(found[:end], 1):
            if cuts[end] < cuts[end + 1]:
                here = begin[cuts[end]: cuts[end + 1]]
                whole = forward[here] + table[piece[cuts[end]: cuts[end + 1]]]
                forward[here + length] = np.logaddexp(forward[here + length], whole)
    return forward[starts[1:] + np.arange(len(words))]


class _Scores:
    """Likelihoods of words, kept for those that come again."""

    def __init__(self, model: Model):
        self.model = model
        self.words, self.table = None, np.empty((0, len(model.languages)))

    def of(self, words: pa.Array) -> np.ndarray:
        """The likelihoods of ``words``, which must not repeat."""
        if self.words is None or self.table.size > KEPT_NUMBERS or self.words.nbytes > KEPT_BYTES:
            self.words, self.table = words, likelihoods(self.model, words)
            return self.table
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        self.words = pa.concat_arrays([self.words, new])
        self.table = np.concatenate([self.table, likelihoods(self.model, new)])
        return self.table[pc.index_in(words, value_set=self.words).to_numpy(zero_copy_only=False)]


def fit(learning: DataFrame, content: bytes, text: str = "text", language: str = "lang") -> Model:
    """Piece probabilities of every language in all texts of ``learning``.

    ``content`` is the public rank file.  Rows with no language are ignored.
    Pieces that no text uses are left out, but for single bytes, which let every
    word be cut.
    """
    texts = learning.where(F.col(language).isNotNull()).select(text, language)
    shared = learning.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(shared.value)
        encode = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        size[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            whole = pc.fill_null(batch.column(0), "")
            for a, b in slices(whole, TEXT_BYTES):
                words, row = spaced_words(whole.slice(a, b - a))
                coded, names = words.dictionary_encode(), batch.column(1).slice(a, b - a).dictionary_encode()
                code, name = (x.indices.to_numpy(zero_copy_only=False) for x in (coded, names))
                # No piece reaches over a space, so each different word is cut once, whatever stands beside it.
                ids = np.array(encode("".join(coded.dictionary.to_pylist())), np.int64)
                _, starts = joined_bytes(coded.dictionary)
                word = np.searchsorted(starts, np.cumsum(size[ids]), side="left") - 1
                for i, one in enumerate(names.dictionary):
                    times = np.bincount(code[name[row] == i], minlength=len(coded.dictionary))
                    n = np.bincount(ids, times[word], len(size)).astype(np.int64)
                    used = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([pa.array([one.as_py()] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                                                     ["language", "piece", "n"])

    counted = texts.mapInArrow(count, "language string, piece long, n long").groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted.column("language").to_pylist()))
    table = np.zeros((len(_ranks(content)), len(languages)))
    np.add.at(table, (counted.column("piece").to_numpy(), [languages.index(x) for x in counted.column("language").to_pylist()]),
              counted.column("n").to_numpy())
    by_length: list[dict[int, int]] = [{} for _ in range(max(map(len, _ranks(content))))]
    for token, rank in _ranks(content).items():
        if len(token) == 1 or table[rank].any():
            *_, found = (h[0] for _, h in zip(token, hashes(np.frombuffer(token, np.uint8))))
            by_length[len(token) - 1][int(found)] = rank
    kept = [rank for found in by_length for rank in found.values()]
    table = (table + 0.1) / (table[kept] + 0.1).sum(0)
    pieces = []
    for found in by_length:
        known = np.array(sorted(found), np.uint64)
        pieces.append((known, table[[found[int(h)] for h in known]]))
    return Model(languages, pieces)


def identifier(spark: SparkSession, model: Model):
    """A column function from a text to its ``lang`` and ``score``, the language's posterior probability.

    A null text, or one without a letter, has lang ``und`` and score 0.  Ties go
    to the language that comes first by code point.
    """
    shared = spark.sparkContext.broadcast(model)

    def one(scores: _Scores, part: pa.Array) -> pa.Array:
        model = scores.model
        words, row = spaced_words(part)
        names, score = np.full(len(part), len(model.languages)), np.zeros(len(part))
        if len(words) and model.languages:
            coded = words.dictionary_encode()
            word = scores.of(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
            text = np.array([np.bincount(row, x, len(part)) for x in word.T]).T
            seen = np.bincount(row, minlength=len(part)) > 0
            posterior = np.exp(text - text.max(1, keepdims=True))
            names[seen] = text.argmax(1)[seen]
            score[seen] = (1 / posterior.sum(1))[seen]
        return pa.StructArray.from_arrays([pa.array([*model.languages, "und"], pa.string()).take(pa.array(names)), pa.array(score)],
                                          ["lang", "score"])

    @F.arrow_udf("lang string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _Scores(shared.value)
        for batch in texts:
            yield in_slices(partial(one, scores), batch, TEXT_BYTES)

    return identify


def language_predictions(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out third."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = fold("doc_id", 3) == 1
    content = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    identify = identifier(spark, fit(documents.where(~held), content))
    found = documents.select("doc_id", held.alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
