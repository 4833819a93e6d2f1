"""Distinct places of the last weeks, from one stored summary for each brand and arrival day.

A summary is a sketch of the day's place keys.  Sketches of several days merge
into one of all their places, so any period is answered without the feeds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions import fields as fx
from storeline.operators.places import place_records

SKETCH_BITS = 14  # 16,384 registers: a standard error of about 1 %
SCHEMA = "brand string, places binary, day date"


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries under ``folder``; none if nothing has been stored there."""
    try:
        return spark.read.schema(SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def add_daily_summaries(lines: DataFrame, folder: str) -> None:
    """Store the summaries of the arrival days (UTC) that ``folder`` lacks; stored ones are never rewritten.

    Call it once a day has ended: lines that land later on a stored day are not looked at again.
    """
    day = fx.utc_date(F.col("received_at"))
    stored = stored_summaries(lines.sparkSession, folder).select("day").distinct()
    new = lines.withColumn("day", day).join(stored, "day", "left_anti")
    summaries = (place_records(new, copies=True).groupBy("brand", day.alias("day"))
                 .agg(F.hll_sketch_agg("place_id", F.lit(SKETCH_BITS)).alias("places")))
    summaries.repartition("day").write.mode("append").partitionBy("day").parquet(folder)


def active_places(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct places of every brand in the ``days`` days up to each day, from its first summary to its last."""
    span = summaries.groupBy("brand").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("brand", F.explode(F.sequence("first", "last")).alias("day"))
    counted = (summaries.select("brand", "places", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
               .groupBy("brand", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("places")).cast("double").alias("active_places")))
    return calendar.join(counted, ["brand", "day"], "left").fillna(0.0, ["active_places"])
