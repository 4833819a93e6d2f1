"""Prepare the documents table for training a language model, stage by stage.

Each stage is a function of (spark, docs, sf_dir), where docs holds what the stage
before has kept.  All but the last return the columns of docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import byte_bpe, mixing, quality, simhash, toxicity
from storeline.llm.numbering import numbered
from storeline.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is under one half."""
    score = toxicity.document_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality is at least 0.7."""
    score = quality.document_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") >= 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Rows are told apart by a number of their own, so ids may repeat or be null.  A
    document without an id stays only if none of its group has one.
    """
    rows = numbered(docs)
    own = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "row")
    found = simhash.near_duplicates(rows.select(own.alias("own"), "document.text"), key="own")
    kept = found.where("own = component_id").select("own.row")
    return rows.join(kept, "row").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from the sources in the shares that training wants."""
    return mixing.mixed_texts(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder before the next stage."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
