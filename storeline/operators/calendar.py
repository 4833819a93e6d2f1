"""Opening days of places: weekly hours and temporary closures put on a calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions import fields as fx
from storeline.operators.places import closure_covers, current_places

ALWAYS = "24/7"


def weekly_hours(text: Column) -> Column:
    """An opening-hours array as ``struct<day,opens,closes>`` elements; NULL for anything but an array."""
    part = lambda e, name: F.try_variant_get(e, f"$.{name}", "string").alias(name)
    return F.transform(F.when(F.startswith(text, F.lit("[")), F.from_json(text, "array<variant>")),
                       lambda e: F.struct(part(e, "day"), part(e, "opens"), part(e, "closes")))


def opening_calendar(lines: DataFrame, first_day: str = "2026-11-16", days: int = 14) -> DataFrame:
    """For each current place and day: open, closed, temporarily closed or unknown, and the hours when open.

    A valid temporary closure comes before the weekly hours.  If several entries
    name one weekday, the earliest opening and latest closing count.
    """
    rec = F.col("rec")
    hours = fx.field(rec, "placeSearchOpeningHours")
    places = current_places(lines, {"closures": fx.temporary_closures(rec, lean=True), "always": hours == ALWAYS,
                                    "week": weekly_hours(hours)}, lean=False)
    first = F.lit(first_day).cast("date")
    dated = places.select("brand", "place_id", "closures", "always", "week",
                          F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"))
    weekday = F.upper(F.date_format("day", "EEE"))
    dated = dated.withColumn("today", F.filter("week", lambda e: e["day"] == weekday))
    status = (F.when(F.exists("closures", lambda c: closure_covers(c, F.col("day"))), "temporarily_closed")
              .when(F.col("always") | (F.size("today") > 0), "open")
              .when(F.col("week").isNotNull(), "closed").otherwise("unknown"))
    at = lambda always, own: F.when(F.col("status") == "open", F.when(F.col("always"), always).otherwise(own))
    return dated.withColumn("status", status).select(
        "brand", "place_id", "day", "status",
        at("00:00", F.array_min(F.transform("today", lambda e: e["opens"]))).alias("opens"),
        at("24:00", F.array_max(F.transform("today", lambda e: e["closes"]))).alias("closes"))
