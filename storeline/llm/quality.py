"""Text quality from learned subword embeddings.

A text is the mean of the vectors of its words, of their character n-grams and
of its word pairs, all found by hashing.  A softmax over that mean gives the
class.  Vectors and classes are learnt together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.toxicity import fold, learning_rows
from storeline.llm.words import in_slices, joined_bytes, words_of

BUCKETS = 1 << 16
REPEAT = BUCKETS  # the row of a word pair whose words are the same, whichever they are
SIZE = 8
NGRAMS = (2, 3, 4)
EPOCHS = 8
RATE = 0.3
TRAINING_TEXTS = 1_500  # of each class
SPACE = r"[\t-\r ]+"


class Model(NamedTuple):
    vectors: np.ndarray
    classes: np.ndarray


def _bucket(value: np.ndarray) -> np.ndarray:
    return ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) % BUCKETS


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the features of each word, where each word's begin, and a hash of each word."""
    data, starts = joined_bytes(pc.binary_join_element_wise("<", words, ">", ""))
    data = data.astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    place = np.arange(len(data)) - starts[:-1][word]
    power = np.cumprod(np.r_[np.uint64(1), np.full(int(place.max(initial=0)), 1099511628211, np.uint64)])
    whole = np.add.reduceat(data * power[place], starts[:-1]) if len(words) else data
    owner, feature = [np.arange(len(words))], [_bucket(whole)]
    for n in NGRAMS:
        if len(data) >= n:
            total = data[: len(data) - n + 1].copy()
            for i in range(1, n):
                total = total * np.uint64(1000003) + data[i: len(data) - n + 1 + i]
            inside = word[: len(total)] == word[n - 1:]
            owner.append(word[: len(total)][inside])
            feature.append(_bucket(total[inside] + np.uint64(n)))
    owner, feature = np.concatenate(owner), np.concatenate(feature)
    order = np.argsort(owner, kind="stable")
    return feature[order], np.searchsorted(owner[order], np.arange(len(words) + 1)), whole


def pair_features(whole: np.ndarray, code: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each word the row of its pair with the word before it in the text; -1 for first words."""
    pair = _bucket(whole[np.roll(code, 1)] * np.uint64(31) + whole[code])
    pair[np.roll(code, 1) == code] = REPEAT
    pair[np.flatnonzero(np.diff(row, prepend=-1))] = -1
    return pair


def sparse_texts(part: pa.Array) -> list[bytes | None]:
    """Each text's features as 32-bit rows and then their shares as 32-bit floats; None without a word."""
    words, row = words_of(part, SPACE)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    feature, starts, whole = word_features(coded.dictionary)
    pair = pair_features(whole, code, row) if len(code) else code
    cuts, out = np.searchsorted(row, np.arange(len(part) + 1)), []
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            out.append(None)
            continue
        weight = np.zeros(BUCKETS + 1, np.float32)
        used, n = np.unique(code[a:b], return_counts=True)
        for w, times in zip(used, n):
            own = feature[starts[w]: starts[w + 1]]
            np.add.at(weight, own, times / len(own))
        np.add.at(weight, pair[a + 1: b], 1)
        rows = np.flatnonzero(weight)
        out.append(rows.astype(np.int32).tobytes() + (weight[rows] / np.float32(2 * (b - a))).tobytes())
    return out


def fit(learning: DataFrame, text: str = "text", label: str = "quality", seed: int = 1) -> Model:
    """Train on all rows of ``learning``, which the caller bounds; classes weigh the same.

    Rows without a label or without a word are ignored.  With no row left, every
    text scores one half.
    """
    @F.arrow_udf("binary")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield in_slices(lambda part: pa.array(sparse_texts(part), pa.binary()), batch)

    rows = learning.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"), features(text).alias("x")).toArrow()
    order = pc.sort_indices(rows.column("doc_id")).to_numpy()
    order = order[pc.is_valid(rows.column("x")).to_numpy()[order]]
    y = rows.column("y").to_numpy()[order]
    found = (rows.column("x")[int(i)].as_buffer() for i in order)  # views, so that the driver holds the features once
    texts = [(np.frombuffer(x, np.int32, x.size // 8), np.frombuffer(x, np.float32, -1, x.size // 2)) for x in found]
    draw = np.random.default_rng(seed)
    vectors, classes = draw.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS + 1, SIZE)).astype(np.float32), np.zeros((2, SIZE), np.float32)
    weight = len(y) / (2 * np.maximum(np.bincount(y, minlength=2), 1))
    steps = EPOCHS * len(y)
    for step, i in enumerate(np.concatenate([draw.permutation(len(y)) for _ in range(EPOCHS)]) if len(y) else ()):
        used, share = texts[i]
        mean = share @ vectors[used]
        chance = np.exp(classes @ mean)
        slope = chance / chance.sum()
        slope[y[i]] -= 1
        slope *= RATE * weight[y[i]] * (1 - step / steps)
        back = slope @ classes
        classes -= np.outer(slope, mean)
        vectors[used] -= (share / (share @ share))[:, None] * back  # moves the mean as far for long texts as for short ones
    return Model(vectors, classes)


def scorer(spark: SparkSession, model: Model):
    """A column function from a text to the probability of class 1.

    A text without a word, null included, has the mean vector 0 and so scores one half.
    """
    shared = spark.sparkContext.broadcast(model)

    def one(part: pa.Array) -> pa.Array:
        vectors, classes = shared.value
        side = vectors @ (classes[1] - classes[0])  # the softmax of two classes needs only this product
        words, row = words_of(part, SPACE)
        total = np.zeros(len(part))
        if len(words):
            coded = words.dictionary_encode()
            code = coded.indices.to_numpy(zero_copy_only=False)
            feature, starts, whole = word_features(coded.dictionary)
            word = np.add.reduceat(side[feature], starts[:-1]) / np.diff(starts)
            pair = pair_features(whole, code, row)
            total = np.bincount(row, word[code] + np.where(pair >= 0, side[pair], 0), len(part))
            total /= 2 * np.maximum(np.bincount(row, minlength=len(part)), 1)
        return pa.array(1 / (1 + np.exp(-total)))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield in_slices(one, batch)

    return score


def document_scorer(documents: DataFrame, labels: DataFrame):
    """The scorer learnt from the labelled documents outside the held-out quarter."""
    return scorer(documents.sparkSession, fit(learning_rows(documents, labels, "quality", 4, 2, {0: TRAINING_TEXTS, 1: TRAINING_TEXTS})))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = document_scorer(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
