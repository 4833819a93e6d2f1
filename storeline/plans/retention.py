"""Removing raw addresses from the sensitive tier once their retention has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import fields as fx
from storeline.plans.tiers import TierPaths, read_tier, write_tier
from storeline.session import ensure_checkpoints
from storeline.sources.feeds import RECORD_KEY, records


def purge_expired_addresses(lines: DataFrame, paths: TierPaths, keep_from: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """Set ``address`` to NULL in the sensitive tier for records older than ``keep_from``.

    A record's time is its version time, or its line's ``received_at`` without one.
    Only brands that still hold an expired address are rewritten, each as a whole,
    so a second run writes nothing.  The public tier isn't touched.  Returns every
    record of the tier with ``address`` and ``expired``.

    The new rows are written to the checkpoint folder before the tier's files are
    replaced.  If a run is stopped while it replaces them, publish the brand again.
    """
    spark = lines.sparkSession
    ensure_checkpoints(spark)
    version = fx.version_time(fx.field(F.col("rec"), "lastModified"))
    limit = F.lit(keep_from).cast("timestamp")
    times = records(lines, {"expired": F.coalesce(version, F.col("received_at")) < limit}, keep=(), lean=True).checkpoint()

    tier = read_tier(spark, paths.sensitive)
    expired = times.where("expired").select(*RECORD_KEY, "expired")
    marked = tier.join(expired, list(RECORD_KEY), "left")
    due = [r["brand"] for r in marked.where("expired and address is not null").select("brand").distinct().collect()]
    if due:
        kept = marked.where(F.col("brand").isin(due)).withColumn("address", F.when(F.col("expired").isNull(), F.col("address")))
        write_tier(kept.select(tier.columns).checkpoint(), paths.sensitive)
    return (read_tier(spark, paths.sensitive).join(expired, list(RECORD_KEY), "left")
            .select(*RECORD_KEY, "brand", "address", F.coalesce("expired", F.lit(False)).alias("expired")))
