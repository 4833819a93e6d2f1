"""Toxicity of whole texts from two class-conditional Kneser-Ney bigram models.

One model is counted on toxic texts, the other on ordinary ones.  Both
back off from bigrams to how many different words precede a word in their
class, from there to the same count for all words with its stem, and then to the
count over both classes.  So an expression rare in one class isn't taken as
evidence by itself, and a form not seen before counts as the forms that share its
stem.  A text's score compares its two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.words import bounded_sample, in_slices, share, words_of

DISCOUNT = 0.75
STEM = 5  # letters at a word's beginning that stand for its stem
STRONG = (2.5, 3.5)  # log-likelihood ratios from which a word counts as a toxic expression
ENTRIES = 1_000_000  # of words, stems and bigrams each that a model lists; all texts count, and the backoff stands for the rest


class Model(NamedTuple):
    """Probabilities by word, by context, and for each kept bigram; what is outside the vocabulary has the last number."""

    words: pa.Array
    lower: np.ndarray  # [class, word] probability without context; for words outside the vocabulary, times that of the stem
    stems: pa.Array
    stem: np.ndarray  # [class, stem] probability
    weight: np.ndarray  # [class, context] of the lower order
    pairs: np.ndarray  # sorted context * len + word
    extra: np.ndarray  # [class, pair] discounted share
    calibration: np.ndarray


def _counts(labelled: DataFrame, text: str, label: str) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Word, stem and bigram counts by class; those seen least, once in all or more in large corpora, are left to the backoff."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    pairs = (labelled.select(F.col(label).cast("int").alias("toxic"), words.alias("words"))
             .select("toxic", F.inline(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"),
                                                    F.col("words").alias("word"))))
             .where(F.col("word").isNotNull()).groupBy("before", "word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("plain")).persist())
    single = (pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"),
                                        F.count_if(F.col("toxic") > 0).alias("toxic_before"),
                                        F.count_if(F.col("plain") > 0).alias("plain_before")).persist())
    stem = (single.groupBy(F.left("word", F.lit(STEM)).alias("stem"))
            .agg(F.sum("toxic_before").alias("toxic_before"), F.sum("plain_before").alias("plain_before")).persist())
    found = (_most_seen(single, F.expr("toxic + plain")), _most_seen(stem, F.expr("toxic_before + plain_before")),
             _most_seen(pairs.where("before != ''"), F.expr("toxic + plain")))
    for counts in (stem, single, pairs):
        counts.unpersist()
    return found


def _most_seen(counts: DataFrame, times: Column) -> pa.Table:
    """The rows seen more than once; where these are over ENTRIES, those seen more often than the least number that leaves no more."""
    sizes = counts.where(times > 1).groupBy(times.alias("times")).count().toArrow()  # one row for each number of times
    seen, rows = (sizes.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(-seen)
    over = order[np.cumsum(rows[order]) > ENTRIES]
    return counts.where(times > int(seen[over[0]] if len(over) else 1)).toArrow()


def _lower(before: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Discounted shares of ``before`` in each class, and what that frees by ``backoff``; the last entry is for the unknown."""
    own = np.maximum(np.c_[before, [0, 0]] - DISCOUNT, 0) / (before.sum(1, keepdims=True) + 1)
    return own + (1 - own.sum(1, keepdims=True)) * backoff


def _tables(single: pa.Table, stem: pa.Table, double: pa.Table) -> Model:
    words, number = single.column("word").combine_chunks(), single.num_rows
    column = lambda table, *names: np.array([table.column(n).to_numpy() for n in names], float)
    before = column(single, "toxic_before", "plain_before")
    seen = column(single, "toxic", "plain")
    stems, by_stem = stem.column("stem").combine_chunks(), column(stem, "toxic_before", "plain_before")
    pooled = np.append(by_stem.sum(0), 1.0)
    of_stem = _lower(by_stem, pooled / pooled.sum())
    # The share of a word among those with its stem is the same in both classes.
    at = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, 0, STEM), value_set=stems), len(stems)).to_numpy()
    lower = _lower(before, np.c_[of_stem[:, at] * before.sum(0) / np.maximum(pooled[at], 1), [1, 1]])
    index = lambda name: pc.fill_null(pc.index_in(double.column(name), value_set=words), number).to_numpy().astype(np.int64)
    context, word = index("before"), index("word")
    known = (context < number) & (word < number)
    context, word = context[known], word[known]
    extra = np.maximum(column(double, "toxic", "plain")[:, known] - DISCOUNT, 0) / np.maximum(seen[:, context], 1)
    used = np.array([np.bincount(context, row, number + 1) for row in extra])
    pairs = context * (number + 1) + word
    order = np.argsort(pairs)
    # Every executor keeps a copy on disk, so half the width saves much.
    lower, of_stem, weight, extra = (x.astype(np.float32) for x in (lower, of_stem, np.maximum(1 - used, 1e-6), extra[:, order]))
    return Model(words, lower, stems, of_stem, weight, pairs[order], extra, np.zeros(0))


def ratios(model: Model, texts: pa.Array) -> np.ndarray:
    """For each text the mean log-likelihood ratio per word, and the means of what single words have above each of STRONG.

    A word that only repeats the one before it adds nothing above STRONG.
    """
    words, row = words_of(pc.utf8_lower(texts))
    number = len(model.words)
    word = pc.fill_null(pc.index_in(words, value_set=model.words), number).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.append(number, word[:-1])
    before[np.flatnonzero(np.diff(row, prepend=-1))] = number
    chance = model.weight[:, before] * model.lower[:, word]
    new = np.flatnonzero(word == number)
    stem = pc.index_in(pc.utf8_slice_codeunits(words.take(pa.array(new)), 0, STEM), value_set=model.stems)
    chance[:, new] *= model.stem[:, pc.fill_null(stem, len(model.stems)).to_numpy(zero_copy_only=False)]
    if len(model.pairs):
        at = np.minimum(np.searchsorted(model.pairs, before * (number + 1) + word), len(model.pairs) - 1)
        chance += np.where(model.pairs[at] == before * (number + 1) + word, model.extra[:, at], 0)
    ratio = np.log(chance[0]) - np.log(chance[1])
    n = np.maximum(np.bincount(row, minlength=len(texts)), 1)
    strong = np.where(word == before, 0, ratio)
    means = [np.bincount(row, x, len(texts)) / n for x in (ratio, *(np.maximum(strong - least, 0) for least in STRONG))]
    return np.array(means).T.reshape(len(texts), len(means))


def _calibrate(held: DataFrame) -> np.ndarray:
    """Weights and intercept of a logistic regression of ``y`` on ``x``, lightly regularised; default ones without rows."""
    held = held.select("y", array_to_vector("x").alias("x")).persist()
    rows = held.count()
    if not rows:
        return np.array([1.0, 50.0, 50.0, -3.0])
    found = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-3 / rows, standardization=False, family="binomial").fit(
        held.coalesce(4 + rows // 100_000))  # each step is a job over a few numbers a row
    held.unpersist()
    return np.append(found.coefficients.toArray(), found.intercept)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model | float:
    """Count both models on ``labelled`` texts and fit the score on others that they haven't seen.

    Spark counts all of ``labelled``, however large.  Rows without a label are ignored.  If a class has no rows, the share of toxic
    rows (0 without any) is returned in place of a model.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    seen = share(F.concat(F.lit("fold"), F.col(key).cast("string"))) < 0.7
    counts = {int(r[0]): r[1] for r in labelled.where(seen).groupBy(label).count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0))
    model = _tables(*_counts(labelled.where(seen), text, label))
    measure = _column(labelled.sparkSession, model)
    held = labelled.where(~seen).select(F.col(label).cast("double").alias("y"), measure(text).alias("x"))
    return model._replace(calibration=_calibrate(held))


def _column(spark: SparkSession, model: Model):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield in_slices(lambda part: pa.array(list(ratios(shared.value, part)), pa.list_(pa.float64())), batch)

    return measure


def scorer(spark: SparkSession, model: Model | float):
    """A column function from a text to its toxicity from 0 to 1; null counts as an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value

        def one(part: pa.Array) -> pa.Array:
            if isinstance(model, float):
                return pa.array(np.full(len(part), model))
            *weights, intercept = model.calibration
            return pa.array(1 / (1 + np.exp(-np.clip(ratios(model, part) @ weights + intercept, -30, 30))))

        for batch in texts:
            yield in_slices(one, batch)

    return score


def learning_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, held: int, most: dict[int, int] | None = None) -> DataFrame:
    """Labelled documents outside the held-out fold: ``doc_id``, ``text`` and the label.

    The fold is crc32 of the id's digits modulo ``folds``.  With ``most``, no more than
    about so many rows of each label value are used.
    """
    labels = labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != held)).select("doc_id", label)
    if most is not None:
        labels = bounded_sample(labels, "doc_id", most, label)
    # An id and a label are far less than a text, so that the texts stay where they are.
    return documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_scorer(documents: DataFrame, labels: DataFrame):
    """The scorer learnt from all labelled documents outside the held-out fifth."""
    return scorer(documents.sparkSession, fit(learning_rows(documents, labels, "toxic", 5, 0)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = document_scorer(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
