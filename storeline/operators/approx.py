"""Estimates with bounded error: sketches instead of exact distinct counts and sorts.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
mergeable quantile summary) run as partial aggregates, so their memory per
group is fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import fields as fx
from storeline.operators.places import intervals_of
from storeline.sources.feeds import records

# Relative standard deviation of the distinct-count sketch (five deviations stay within 5%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_places_by_brand(lines: DataFrame) -> DataFrame:
    recs = records(lines, {"place_id": fx.field(F.col("rec"), "placeId")}, lean=True, copies=True).where(F.col("place_id").isNotNull())
    return recs.groupBy("brand").agg(
        F.approx_count_distinct("place_id", DISTINCT_RSD).cast("double").alias("places_estimate"))


def distinct_postal_by_province(lines: DataFrame) -> DataFrame:
    code = fx.postal_code(F.col("address"))
    recs = records(lines, {"postal": fx.postal_int(code)}, keep=(), lean=True, copies=True)
    recs = recs.withColumn("province", fx.province_of(F.col("postal"))).where(F.col("province").isNotNull())
    return recs.groupBy("province").agg(
        F.approx_count_distinct("postal", DISTINCT_RSD).cast("double").alias("postal_estimate"))


def heavy_partners(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Partners with at least ``share`` of all partner mentions (repeats in a record count once).

    Mentions are counted with a partial (map-side combined) aggregate, so the
    shuffle carries one row per partner per task; the total is a single number.
    """
    recs = records(lines, {"partners": fx.partner_set(fx.selling_partners(F.col("rec"), F.col("parts")))}, keep=())
    counts = recs.select(F.explode("partners").alias("partner")).groupBy("partner").agg(
        F.count(F.lit(1)).alias("mentions")).cache()
    total = counts.agg(F.sum("mentions")).first()[0] or 0
    return (counts.where(F.col("mentions") >= F.lit(share * total))
            .select("partner", F.col("mentions").cast("double").alias("mentions_estimate")))


def closure_length_quantiles(lines: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile closure length in days per brand, over every record."""
    recs = records(lines, {"closures": fx.temporary_closures(F.col("rec"), lean=True)}, lean=True)
    days = intervals_of(recs.select("feed_file", "line_no", "element", "brand", "closures")).where("valid")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (days.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("brand", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
