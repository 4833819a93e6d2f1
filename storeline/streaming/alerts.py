"""Alerts raised while feeds stream in, from the last arrival of each brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.json_text import file_brand
from storeline.plans import commitlog
from storeline.streaming.feeds import _run, _upsert_sink

HOUR = 3_600_000_000  # microseconds
NO_BRAND = ""  # arrivals of files without a brand only move the clock


def start_silence_alerts(stream: DataFrame, out_root: str, checkpoint: str, limit_hours: float = 48, available_now: bool = True) -> StreamingQuery:
    """An alert for each brand that has sent nothing for ``limit_hours``: ``brand``, ``silent_since``, ``resumed_at``.

    The alert is raised with a NULL ``resumed_at`` by the first trigger after the
    limit, and written again once the brand sends something.  Time is that of the arrivals, whatever their
    brand, and the stream gives them in order.  Each trigger stores the last arrival
    of every brand beside the alerts, one row for each, and the next goes on from there.
    """
    limit, last_arrivals, upsert = int(limit_hours * HOUR), f"{out_root}/last_arrivals", _upsert_sink(out_root)
    of_brand = Window.partitionBy("brand")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.distinct().withColumn("stored", F.lit(False))
        # A trigger that runs again after a stop goes on from the one before it.
        parts = {int(part): attempt for part, attempt in commitlog.committed_parts(spark, last_arrivals).items() if int(part) < batch_id}
        if parts:
            last = commitlog.read_table(spark, last_arrivals, attempts=[parts[max(parts)]])
            arrivals = arrivals.unionByName(last.select("brand", "at", F.lit(True).alias("stored")))
        arrivals = arrivals.persist()
        try:
            clock, earlier = arrivals.agg(F.max("at"), F.max(F.when(F.col("stored"), F.col("at")))).first()
            known = F.max(F.when(F.col("stored"), F.col("at"))).over(of_brand)
            gaps = (arrivals.withColumn("known", known).where("known IS NULL OR at >= known")
                    .withColumn("resumed", F.lead("at").over(of_brand.orderBy("at"))))
            silent = F.coalesce("resumed", F.lit(clock)) - F.col("at") > limit
            raised = F.col("resumed").isNull() & F.col("stored") & (F.lit(earlier) - F.col("at") > limit)
            upsert(gaps.where((F.col("brand") != NO_BRAND) & silent & ~F.coalesce(raised, F.lit(False)))
                   .select("brand", F.timestamp_micros("at").alias("silent_since"), F.timestamp_micros("resumed").alias("resumed_at")), batch_id)
            commitlog.write_part(arrivals.groupBy("brand").agg(F.max("at").alias("at")), last_arrivals, str(batch_id), batch_id)
        finally:
            arrivals.unpersist()

    arrivals = stream.select(F.coalesce(file_brand(F.col("feed_file")), F.lit(NO_BRAND)).alias("brand"), F.unix_micros("received_at").alias("at"))
    return _run(arrivals, sink, checkpoint, "append", available_now)
