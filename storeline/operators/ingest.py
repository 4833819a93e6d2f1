"""Ingest operators: scanning feeds, tagging brands, normalising drifting fields.

All operators take the landed ``feed_lines`` (and ``feed_documents``) frames
and return record-level DataFrames keyed by (feed_file, line_no, element).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.config import BRANDS
from storeline.functions import fields as fx
from storeline.functions.json_text import RECORD
from storeline.operators.report import observe
from storeline.session import ensure_checkpoints
from storeline.sources.brands import clean_brands, warn_missing_brands
from storeline.sources.folder import folder_text, numbered, report_unread_files
from storeline.sources.feeds import (
    LINE_KEY,
    RECORD_KEY,
    balanced,
    dedup,
    document_records,
    document_status,
    line_status,
    parsed_lines,
    raw_typed_records,
    records,
    with_brand,
)

log = logging.getLogger(__name__)

# Columns of the extracted record table, in order.
EXTRACT_COLUMNS = (
    "feed_file", "line_no", "element", "brand", "place_id", "address", "geo",
    "handover_services", "selling_partners", "temporary_closures", "last_modified",
)


class NoRecordsError(RuntimeError):
    """No requested brand yielded a record."""


def extracted_columns(rec=None) -> dict:
    """The derived columns of the record table, computed from the record map."""
    rec = F.col("rec") if rec is None else rec
    return {
        "place_id": fx.field(rec, "placeId"),
        "address": F.col("address"),
        "geo": F.col("geo"),
        "handover_services": F.col("services"),
        "selling_partners": fx.selling_partners(rec, F.col("parts")),
        "temporary_closures": fx.temporary_closures(rec),
        "last_modified": fx.field(rec, "lastModified"),
    }


def json_scan(lines: DataFrame) -> DataFrame:
    """One row per record (sorted top-level field names) and per bad, non-blank line (raw text)."""
    p = parsed_lines(lines).where(~F.col("status").isin("null", "blank"))
    good = F.transform("records", lambda r: F.struct(
        r["element"].alias("element"),
        F.array_sort(F.map_keys(r["rec"])).alias("fields"),
        F.lit(None).cast("string").alias("corrupt")))
    bad = F.array(F.struct(F.lit(0).alias("element"), F.lit(None).cast("array<string>").alias("fields"),
                           F.col("body").alias("corrupt")))
    rows = F.when(F.col("status") == RECORD, good).otherwise(bad)
    return dedup(p.select("feed_file", "line_no", F.inline(rows)), RECORD_KEY)


def brand_file_scan(lines: DataFrame, brands=None) -> DataFrame:
    """Files of the requested brands with their distinct line counts and landing time."""
    wanted = clean_brands(brands)
    warn_missing_brands(lines, wanted)
    tagged = with_brand(lines.select("feed_file", "line_no", "received_at")).where(F.col("brand").isin(wanted))
    return (tagged.groupBy("feed_file", "brand")
            .agg(F.count_distinct("line_no").alias("lines"), F.max("received_at").alias("received_at"))
            .select("feed_file", "brand", "lines", "received_at"))


def select_brands(lines: DataFrame, brands) -> DataFrame:
    """Lines (copies removed) of the files of the requested brands, bad lines included."""
    wanted = clean_brands(brands)
    tagged = with_brand(lines.select("feed_file", "line_no", "body")).where(F.col("brand").isin(wanted))
    return dedup(tagged.select("feed_file", "line_no", "brand", "body"), LINE_KEY)


def extract_brand_feeds(lines: DataFrame, brands=None, check: bool = True) -> DataFrame:
    """The record table of the requested brands' line feeds.

    Validates the argument before reading and fails when nothing yields a
    record (a probe that ends at the first one, before small tables are spread over all cores).  Totals per brand are reported, and brands
    without records warned about, from metrics observed during the caller's
    own action, so no extra pass over the feeds is made.
    """
    wanted = clean_brands(brands)
    if check:
        _require_records(lines, wanted)
    # Copies are removed from the lines as they came, which are much smaller than parsed records.
    own = with_brand(balanced(lines)).where(F.col("brand").isin(wanted)).select(*LINE_KEY, "received_at", "load_batch", "body")
    return _extracted(dedup(own, LINE_KEY), wanted)


def _require_records(lines: DataFrame, wanted: list[str]) -> None:
    if records(lines, brands=wanted, lean=True, copies=True).isEmpty():
        raise NoRecordsError(f"no records for brands {wanted}")


def _extracted(lines: DataFrame, wanted: list[str]) -> DataFrame:
    """The record table of lines without copies."""
    out = records(lines, extracted_columns(), brands=wanted, copies=True).select(*EXTRACT_COLUMNS)

    def warn_empty(values: dict) -> None:
        for b in wanted:
            if not values.get(f"records_{b}"):
                log.warning("brand %s has no feed files with records; skipped", b)

    per_brand = {f"records_{b}": F.count_if(F.col("brand") == b) for b in wanted}
    return observe(out, "extract_brand_feeds", on_result=warn_empty, records=F.count(F.lit(1)), **per_brand)


def tolerant_ingest(lines: DataFrame, brands=None) -> DataFrame:
    """Per file of the requested brands: records, bad lines and whether it loaded.

    A file without records is skipped and logged; the run fails only when no
    file loads.
    """
    wanted = clean_brands(brands)
    status = line_status(lines.where(F.col("feed_file").isNotNull())).where(F.col("brand").isin(wanted))
    per_file = (status.groupBy("feed_file", "brand")
                .agg(F.sum("records").cast("bigint").alias("records"),
                     F.count_if(F.col("status") != RECORD).cast("bigint").alias("bad_lines"))
                .withColumn("status", F.when(F.col("records") > 0, F.lit("loaded")).otherwise(F.lit("skipped"))))
    ensure_checkpoints(lines.sparkSession)
    per_file = per_file.checkpoint()
    for r in per_file.where("status = 'skipped'").toLocalIterator():  # one partition at a time
        log.warning("feed file %s gave no records from %d bad lines and was skipped", r["feed_file"], r["bad_lines"])
    if per_file.where("status = 'loaded'").isEmpty():
        raise NoRecordsError(f"every file of brands {wanted} was skipped")
    return per_file


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file that gives no record, with the reason and raw body."""
    p = parsed_lines(lines, lean=True).where(F.col("status") != RECORD)
    return dedup(p.select("feed_file", "line_no", "brand", F.col("status").alias("reason"), "body"), LINE_KEY)


def ingest_document_feeds(documents: DataFrame, brands=None) -> DataFrame:
    """Record table of the requested brands' pretty-printed documents; bad documents are reported."""
    wanted = clean_brands(brands)
    docs = documents.where(F.col("feed_file").rlike(r"\.json$"))
    bad = document_status(docs).where(F.col("brand").isin(wanted) & (F.col("status") != RECORD))
    for r in bad.groupBy("status").agg(F.count("*").alias("documents"), F.min("feed_file").alias("one")).collect():
        log.warning("%d documents gave no records (%s), such as %s", r["documents"], r["status"], r["one"])
    raw = document_records(docs, brands=wanted)
    cols = extracted_columns()
    return raw.select("feed_file", "element", "brand", *[e.alias(n) for n, e in cols.items()])


def ingest_feed_folder(spark: SparkSession, folder: str, brands=None) -> DataFrame:
    """Record table of the requested brands' JSON Lines files directly in ``folder``.

    ``line_no`` counts the text lines of a file from 1.  Files that can't be read
    and brands without files are reported and skipped; with no record at all the
    job fails.
    """
    wanted = clean_brands(brands)
    try:
        text = folder_text(spark, folder, wanted)
    except FileNotFoundError as error:
        raise NoRecordsError(str(error)) from error
    report_unread_files(spark, folder, wanted)
    _require_records(text, wanted)  # before lines are numbered, which reads every file
    return _extracted(numbered(text), wanted)


def ingest_all_feeds(lines: DataFrame, documents: DataFrame, brands=None) -> DataFrame:
    """Records of line feeds and document feeds together; document rows have NULL line_no."""
    wanted = clean_brands(brands)
    from_lines = extract_brand_feeds(lines, wanted, check=False)
    from_docs = ingest_document_feeds(documents, wanted).withColumn("line_no", F.lit(None).cast("bigint"))
    return from_lines.unionByName(from_docs.select(*EXTRACT_COLUMNS))


def filter_by_brand(lines: DataFrame, brand: str) -> DataFrame:
    """Records of one brand's files; the brand comes from the file name."""
    cols = {"place_id": fx.field(F.col("rec"), "placeId"), "last_modified": fx.field(F.col("rec"), "lastModified")}
    out = records(lines, cols, brands=[brand], keep=(), lean=True)
    return out.select("feed_file", "line_no", "element", "place_id", "last_modified")


def union_brands(lines: DataFrame) -> DataFrame:
    """Long form of the by-name union: one row per record and field used by any record.

    The field vocabulary is the distinct top-level field names over all records
    (gathered by one aggregate); a record lacking a
    field gets NULL.  Values are the field's JSON text, numbers as written.
    """
    # Copies are removed from the lines as they came, which are much smaller than parsed records.
    own = dedup(with_brand(lines).where(F.col("brand").isNotNull()).select(*LINE_KEY, "received_at", "load_batch", "body"), LINE_KEY)
    text = F.transform_values("rec", lambda name, value: F.when(
        F.schema_of_variant(F.try_element_at("vrec", name)) == "STRING", F.to_json(F.try_element_at("vrec", name))).otherwise(value))
    # Persisted: the field-name pass and the long output share one parse.
    typed = raw_typed_records(own).select(*RECORD_KEY, text.alias("texts")).persist(StorageLevel.MEMORY_AND_DISK)
    names = (typed.select(F.explode(F.map_keys("texts")).alias("field"))
             .where(F.col("field") != "brand").distinct().collect())
    vocab = sorted(r["field"] for r in names)
    fields_col = F.array(*[F.lit(n) for n in vocab]) if vocab else F.array().cast("array<string>")
    out = typed.select(*RECORD_KEY, "texts", F.explode(fields_col).alias("field"))
    return out.select(*RECORD_KEY, "field", F.try_element_at("texts", F.col("field")).alias("value"))


def normalize_selling_partners(lines: DataFrame) -> DataFrame:
    return records(lines, {"selling_partners": fx.selling_partners(F.col("rec"), F.col("parts"))})


def normalize_temporary_closures(lines: DataFrame) -> DataFrame:
    return records(lines, {"temporary_closures": fx.temporary_closures(F.col("rec"))})


__all__ = [
    "BRANDS", "EXTRACT_COLUMNS", "NoRecordsError", "brand_file_scan", "extract_brand_feeds", "extracted_columns",
    "filter_by_brand", "ingest_all_feeds", "ingest_document_feeds", "ingest_feed_folder", "json_scan", "normalize_selling_partners",
    "normalize_temporary_closures", "quarantine_bad_lines", "select_brands", "tolerant_ingest", "union_brands",
]
