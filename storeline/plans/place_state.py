"""The current-state table of places, into which each run merges the load batches that are new.

Every merge writes a new snapshot of the table and commits it together with the
batches that it adds, so a run that stops leaves the last snapshot in force, and a
run without new batches changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.places import latest_versions, location_columns, place_records, state_columns
from storeline.plans import commitlog


def merge_place_state(lines: DataFrame, target: str) -> DataFrame:
    """Merge the batches of ``lines`` that the table under ``target`` lacks, and return the table.

    Only the new batches are parsed.  One row for each batch reaches the driver.
    """
    spark, root, payload = lines.sparkSession, f"{target}/places", list(location_columns())
    log = commitlog.commits(spark, root)
    merged = [] if log is None else log.select("part", "attempt", "seq").collect()
    last = max(merged, key=lambda r: r["seq"], default=None)
    snapshot = last and last["attempt"]
    batch = F.coalesce(F.col("load_batch").cast("string"), F.lit("none"))
    pending = sorted({r[0] for r in lines.select(batch).distinct().collect()} - {r["part"] for r in merged})
    if pending or not snapshot:
        state = latest_versions(place_records(lines.where(batch.isin(pending)), location_columns()), payload)
        if snapshot:
            state = latest_versions(state.unionByName(spark.read.parquet(snapshot)), payload)
        snapshot = f"{root}/data/attempt={uuid.uuid4().hex}"
        state.write.parquet(snapshot)
        commitlog.commit_together(spark, root, pending, snapshot, None, last["seq"] + 1 if last else 0)
    return state_columns(spark.read.parquet(snapshot))
