"""Sending delivery issues to the teams that answer for the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Brand, date and number of a feed file's name, whatever became of the file.
FILE_NAME = r"\A([A-Za-z]+)[-_]([0-9]{8})-(?:doc)?([0-9]+)\.json(?:\.tmp)?\z"


def route_issues(issues: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every issue (``feed_file``, ``status``) with the assignment that covers its file; NULL columns where none does.

    Of several assignments the one with the latest ``valid_from`` counts, then the greatest id.

    Number ranges are joined by equality.  A range no longer than a power of two touches
    at most two blocks of that size, so it is filed under these, and a file looks
    in the block of each size that holds its number.
    """
    part = lambda i: F.regexp_extract("feed_file", FILE_NAME, i)
    files = issues.select("feed_file", F.lower(part(1)).alias("name_brand"), F.try_to_date(part(2), "yyyyMMdd").alias("day"),
                          part(3).try_cast("long").alias("number")).where("day is not null and number is not null")
    low = F.greatest("first_number", F.lit(0))
    size = F.length(F.bin(F.col("last_number") - low))
    ranges = (assignments.where("first_number <= last_number and last_number >= 0")
              .withColumn("name_brand", F.lower(F.regexp_replace("brand", r"(?U)^\s+|\s+$", ""))).withColumn("size", size)
              .withColumn("block", F.explode(F.array_distinct(F.array(F.expr("shiftright(greatest(first_number, 0L), size)"),
                                                                      F.expr("shiftright(last_number, size)"))))).drop("brand"))
    looked_up = files.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(63)))).withColumn("block", F.expr("shiftright(number, size)"))
    covers = (F.col("number").between(F.col("first_number"), F.col("last_number"))
              & (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("day"))))
    best = F.max_by(F.struct("assignment_id", "region", "team", "contact"), F.struct("valid_from", "assignment_id")).alias("best")
    covered = looked_up.join(ranges, ["name_brand", "size", "block"]).where(covers).groupBy("feed_file").agg(best)
    return issues.join(covered, "feed_file", "left").select("feed_file", "status", "best.*")


def write_lists(routed: DataFrame, folder: str) -> DataFrame:
    """Write one list of issues for each team, those without a team apart, and return them all as written."""
    spark = routed.sparkSession
    named = routed.persist()
    try:
        (named.where("team is not null").withColumn("list", F.col("team")).repartition("list")
         .write.partitionBy("list").parquet(f"{folder}/teams"))
        named.where("team is null").write.parquet(f"{folder}/unassigned")
    finally:
        named.unpersist()
    read = lambda name: spark.read.schema(routed.schema).parquet(f"{folder}/{name}").select(routed.columns)
    return read("teams").unionByName(read("unassigned"))
