"""Readers for the landed feed tables and the parsed line and record views.

``feed_lines`` holds one row per landed line of a JSON Lines file; loader
retries land the same (feed_file, line_no) more than once, always with equal
columns.  The views here parse each body once, then remove retry copies after
projecting only the columns a job needs, so the de-duplicating shuffle carries
small derived values instead of raw bodies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from storeline.functions.json_text import file_brand, parse_columns, parse_line, without_bom

LINE_KEY = ("feed_file", "line_no")
RECORD_KEY = ("feed_file", "line_no", "element")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing JSON is the CPU-heavy step and runs at scan parallelism.  A large
    table has far more splits than cores and is left alone (no shuffle); a
    small table stored as one row group is spread round-robin so every core
    parses a share.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced(read_table(spark, data_dir, "feed_lines"))


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced(read_table(spark, data_dir, "feed_documents"))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def dedup(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Remove copies of rows that are equal on ``key`` and therefore in every column.

    Uses a plain ``distinct`` (hash aggregate with map-side combine) when every
    column can be grouped on, else ``dropDuplicates`` on the key.
    """
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates(list(key))
    return df.distinct()


def _has_map(t) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def with_brand(lines: DataFrame) -> DataFrame:
    return lines.withColumn("brand", file_brand(F.col("feed_file")))


def parsed_lines(lines: DataFrame, text_col: str = "body", lean: bool = False) -> DataFrame:
    """Lines with ``brand``, ``status`` and ``records`` (copies not yet removed).

    ``lean`` records hold only the common fields (see :func:`raw_records`); the
    status is the same either way.
    """
    staged = with_brand(lines)
    return staged.select(*staged.columns, parse_columns(F.col(text_col), lean=lean))


def line_status(lines: DataFrame) -> DataFrame:
    """One row per distinct line: feed_file, line_no, brand, received_at, load_batch, status, records (count)."""
    p = parsed_lines(lines, lean=True)
    return dedup(
        p.select("feed_file", "line_no", "brand", "received_at", "load_batch", "status",
                 F.size("records").cast("bigint").alias("records")),
        LINE_KEY,
    )


def raw_records(lines: DataFrame, brands: Iterable[str] | None = None, branded_only: bool = True,
                lean: bool = False) -> DataFrame:
    """Records of the lines, one row per (copy of a) line and element, with the record ``rec``.

    ``rec`` is the map of every field, or with ``lean`` the struct of the
    common fields (absent and JSON null alike NULL; cheaper to parse).
    Copies are still present; callers project what they need and call
    :func:`records` (or :func:`dedup`) to remove them.
    """
    df = with_brand(lines)
    if brands is not None:
        df = df.where(F.col("brand").isin(list(brands)))
    elif branded_only:
        df = df.where(F.col("brand").isNotNull())
    recs = parse_line(F.col("body"), lean=lean)["records"]
    return with_objects(df.select(
        "feed_file", "line_no", "brand", "received_at", "load_batch",
        F.inline(recs),
    ))


def with_objects(recs: DataFrame) -> DataFrame:
    """Add the record's ``address`` and ``geo`` objects and its ``services``; NULL where the JSON value has another type."""
    typed = F.col("parts" if "parts" in recs.columns else "rec")
    return recs.withColumns({"address": typed["address"], "geo": typed["geoCoordinates"], "services": typed["handoverServices"]})


def records(lines: DataFrame, columns: dict[str, Column] | None = None,
            brands: Iterable[str] | None = None, branded_only: bool = True,
            keep: Iterable[str] = ("brand",), lean: bool = False, copies: bool = False) -> DataFrame:
    """De-duplicated records with the requested derived columns.

    ``columns`` maps output names to expressions over ``rec`` (and the line
    columns); they are computed before copies are removed so the shuffle only
    carries them.  ``lean`` parses only the common fields (see
    :func:`raw_records`); use it when absent and JSON null mean the same.  With
    ``copies`` the records of retried lines stay, which saves a shuffle.
    """
    raw = raw_records(lines, brands=brands, branded_only=branded_only, lean=lean)
    cols = [F.col(c) for c in RECORD_KEY] + [F.col(c) for c in keep]
    cols += [expr.alias(name) for name, expr in (columns or {}).items()]
    return raw.select(*cols) if copies else dedup(raw.select(*cols), RECORD_KEY)


def document_records(documents: DataFrame, brands: Iterable[str] | None = None) -> DataFrame:
    """Records of whole-file JSON documents; ``line_no`` is NULL, element is the array position."""
    df = with_brand(documents)
    if brands is not None:
        df = df.where(F.col("brand").isin(list(brands)))
    else:
        df = df.where(F.col("brand").isNotNull())
    recs = parse_line(F.col("content"))["records"]
    return with_objects(df.select(
        "feed_file", F.lit(None).cast("bigint").alias("line_no"), "brand", "received_at", "load_batch",
        F.inline(recs),
    ))


def document_status(documents: DataFrame) -> DataFrame:
    """One row per document: feed_file, brand, status, records."""
    p = parsed_lines(documents, text_col="content", lean=True)
    return p.select("feed_file", "brand", "received_at", "load_batch", "status",
                    F.size("records").cast("bigint").alias("records"))


def raw_typed_records(lines: DataFrame, branded_only: bool = True) -> DataFrame:
    """Like :func:`raw_records`, plus ``vrec``: the record as ``map<string,variant>``.

    The VARIANT view tells strings from numbers, booleans and nested values;
    the text view keeps numbers exactly as written.  Used by the few jobs that
    need JSON types.
    """
    df = with_brand(lines)
    if branded_only:
        df = df.where(F.col("brand").isNotNull())
    body = without_bom(F.col("body"))
    recs = parse_line(F.col("body"))["records"]
    first = F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1)
    as_object = F.from_json(body, "map<string,variant>")
    as_array = F.from_json(body, "array<variant>")
    typed = F.transform(recs, lambda r: F.struct(
        r["element"].alias("element"), r["rec"].alias("rec"), r["parts"].alias("parts"),
        F.when(first == "{", as_object)
        .otherwise(F.get(as_array, r["element"]).try_cast("map<string,variant>")).alias("vrec")))
    return df.select("feed_file", "line_no", "brand", "received_at", "load_batch", F.inline(typed))
