"""Row numbers, and running sums over tables of any size without a window that takes one group whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import work_dir


def numbered(documents: DataFrame) -> DataFrame:
    """Each row as a struct ``document``, with a number ``row`` of its own.

    The result is a table written to the shared folder, so numbers stay the same however
    often it is read.  Ids may then be null or repeat, and columns may have any name.
    """
    folder = work_dir(documents.sparkSession, "numbered")
    documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def running_sum(rows: DataFrame, group: str, order: list[str], key: str, weight: str, into: str) -> DataFrame:
    """Add the sum of ``weight`` over the rows of the same ``group`` that come before, by ``order`` and then ``key``.

    Rows are summed within each value of ``order`` first; the sums of these runs
    are few, and their running total is added to the position within the run.
    Keep runs small by giving ``order`` enough values.  ``rows`` is read twice.
    """
    run = Window.partitionBy(group, *order)
    totals = (rows.groupBy(group, *order).agg(F.sum(weight).alias("_total"))
              .withColumn("_before", F.sum("_total").over(Window.partitionBy(group).orderBy(*order)) - F.col("_total")))
    inside = F.sum(weight).over(run.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)) - F.col(weight)
    return (rows.withColumn("_inside", inside).join(totals.drop("_total"), [group, *order])
            .withColumn(into, (F.col("_before") + F.col("_inside")).cast("long")).drop("_before", "_inside"))
