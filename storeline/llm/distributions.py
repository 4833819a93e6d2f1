"""Quality rules that compare how a text's characters and common words are spread with its language.

Every language has two references, counted over all its documents: the shares of
character classes, and those of its most common words.  A text passes if the
Jensen-Shannon distances between its own histograms and the references are
small.  A histogram of few observations is far from any reference by chance, so
each rule has a least length under which it does not judge.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.llm.words import slices, words_of

COMMON_WORDS = 24
COUNTED_BYTES = 4 << 20  # of text whose words are counted at a time
# A text passes up to the first number, plus the second over the root of its length for what chance adds.
CLASS_LIMIT = (0.15, 1.5)
WORD_LIMIT = (0.12, 2.2)
LEAST_CHARS = 200
LEAST_WORDS = 100
LEAST_BASE_WORDS = 50

# First letters of Unicode's general categories, letters told apart by case; the last class takes the rest.
CLASSES = ("Lu", "Ll", "L", "M", "N", "P", "S", "Z", "C")
WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


class Reference(NamedTuple):
    common: pa.Array  # words
    words: np.ndarray  # shares of the common words, and of all others together
    classes: np.ndarray  # shares of the character classes


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point; tabs and line ends are white space."""
    kinds = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    place = {kind: next(i for i, name in enumerate(CLASSES) if kind.startswith(name)) for kind in set(kinds)}
    table = np.array([place[kind] for kind in kinds], np.uint8)
    table[list(WHITE)] = CLASSES.index("Z")
    return table


def class_counts(texts: pa.Array) -> np.ndarray:
    """How many characters of each class every text has."""
    table = class_table()
    rows = [np.bincount(table[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=len(CLASSES)) for text in texts.to_pylist()]
    return np.array(rows, np.int64).reshape(len(texts), len(CLASSES))


def word_counts(texts: pa.Array, common: pa.Array) -> np.ndarray:
    """How often every text has each of the ``common`` words, whatever the case, and any other word."""
    words, row = words_of(pc.utf8_lower(texts))
    which = pc.fill_null(pc.index_in(words, value_set=common), len(common)).to_numpy(zero_copy_only=False)
    bins = len(common) + 1
    return np.bincount(row.astype(np.int64) * bins + which, minlength=len(texts) * bins).reshape(len(texts), bins)


def distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``counts`` to ``shares``; 0 for a row without counts."""
    total = counts.sum(1, keepdims=True)
    own = counts / np.maximum(total, 1)
    middle = (own + shares) / 2
    relative = lambda p: np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((relative(own) + relative(np.broadcast_to(shares, own.shape))) / 2, 0, 1)), 0)


def too_far(distances: np.ndarray, length: np.ndarray, limit: tuple[float, float], least: int) -> np.ndarray:
    """Which histograms of ``length`` observations lie beyond ``limit``; those of under ``least`` never do."""
    return (length >= least) & (distances > limit[0] + limit[1] / np.sqrt(np.maximum(length, 1)))


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    _, pair = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, window, times = np.unique(pair * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[window] > 1)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[again + shift] = True
    return int(inside.sum())


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, and words in repeated windows of three.

    Only ASCII white space separates words.
    """
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(data) - len(data.translate(None, WHITE))), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def fit(documents: DataFrame, text: str = "text", language: str = "lang", common_words: int = COMMON_WORDS) -> dict[str | None, Reference]:
    """The references of every language, over all of its texts; rows without a language are one language more.

    Tasks count words for runs of texts before these counts are added up, and only
    a fixed number of rows for each language reaches the driver.
    """
    rows = documents.select(F.col(language).cast("string").alias("language"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), COUNTED_BYTES):
                names, texts = (column.slice(a, b - a) for column in batch.columns)
                for name, own in by_language(names):
                    part = texts.take(own)
                    words = words_of(pc.utf8_lower(part))[0].value_counts()
                    # The class after the last one stands for the number of words.
                    classes = np.append(class_counts(part).sum(0), pc.sum(words.field(1)).as_py() or 0)
                    item = pa.concat_arrays([words.field(0).cast(pa.string()), pa.nulls(len(classes), pa.string())])
                    kind = pa.array([*[-1] * len(words), *range(len(classes))], pa.int32())
                    n = pa.concat_arrays([words.field(1).cast(pa.int64()), pa.array(classes, pa.int64())])
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), item, kind, n], ["language", "word", "class", "n"])

    counted = (rows.mapInArrow(count, "language string, word string, class int, n long")
               .groupBy("language", "word", "class").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("language", F.col("word").isNull()).orderBy(F.desc("n"), "word", "class")
    most = max(common_words, len(CLASSES) + 1)
    found = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).drop("rank")
    kinds: dict[str | None, tuple[dict[str, int], np.ndarray]] = {}
    for r in found.orderBy(F.desc("n"), "word").collect():
        common, classes = kinds.setdefault(r["language"], ({}, np.zeros(len(CLASSES) + 1)))
        if r["word"] is None:
            classes[r["class"]] = r["n"]
        elif len(common) < common_words:
            common[r["word"]] = r["n"]
    references = {}
    for name, (common, [*classes, words]) in kinds.items():
        shares, classes = np.array([*common.values(), words - sum(common.values())], float), np.array(classes)
        references[name] = Reference(pa.array(common, pa.string()), shares / max(shares.sum(), 1), classes / max(classes.sum(), 1))
    return references


def by_language(names: pa.Array) -> Iterator[tuple[str | None, pa.Array]]:
    """Each value of ``names``, null included, with the rows that have it."""
    coded = names.dictionary_encode(null_encoding="encode")
    code = coded.indices.to_numpy(zero_copy_only=False)
    for i, name in enumerate(coded.dictionary.to_pylist()):
        yield name, pa.array(np.flatnonzero(code == i))


def checker(spark: SparkSession, references: dict[str | None, Reference]):
    """A column function from a text and its language to its base counts and verdict.

    The result has ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated windows), the distances ``class_distance`` and ``word_distance``, and ``kept``.  A
    null text counts as empty, which fails.  A language without a reference sets no
    rule of this kind.
    """
    shared = spark.sparkContext.broadcast(references)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]

    def judge(texts: pa.Array, languages: pa.Array) -> pa.Array:
        base = np.array([base_counts(text) for text in texts.to_pylist()], np.int64).reshape(len(texts), 5)
        far = np.zeros((len(texts), 2))
        ruled_out = np.zeros(len(texts), bool)
        for name, own in by_language(languages):
            if reference := shared.value.get(name):
                part, at = texts.take(own), own.to_numpy()
                classes, words = class_counts(part), word_counts(part, reference.common)
                far[at, 0], far[at, 1] = distance(classes, reference.classes), distance(words, reference.words)
                ruled_out[at] = (too_far(far[at, 0], classes.sum(1), CLASS_LIMIT, LEAST_CHARS)
                                 | too_far(far[at, 1], words.sum(1), WORD_LIMIT, LEAST_WORDS))
        failed = (base[:, 0] < LEAST_BASE_WORDS) | (100 * base[:, 4] > 50 * base[:, 0])
        return pa.StructArray.from_arrays([*map(pa.array, base.T.copy()), pa.array(failed), *map(pa.array, far.T.copy()), pa.array(~failed & ~ruled_out)], names)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
                 "class_distance double, word_distance double, kept boolean")
    def check(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, languages in columns:
            texts = pc.fill_null(texts, "")
            yield pa.concat_arrays([judge(texts.slice(a, b - a), languages.slice(a, b - a)) for a, b in slices(texts, 1 << 20)])

    return lambda text, language: check(F.col(text), F.col(language).cast("string"))


def distribution_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts of every document, and whether its text looks like others of its language."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    check = checker(spark, fit(documents))
    return documents.select("doc_id", check("text", "lang").alias("found")).select("doc_id", "found.*")
