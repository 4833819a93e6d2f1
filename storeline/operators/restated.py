"""Reports that late records proved wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import fields as fx
from storeline.operators.places import PLACE_KEY, VERSION_ORDER, place_records

# Mondays, 00:00 UTC.
FIRST_REPORT, LAST_REPORT = "2026-09-07T00:00:00Z", "2026-11-30T00:00:00Z"


def weekly(first: str = FIRST_REPORT, last: str = LAST_REPORT) -> list[str]:
    """Report times a week apart, as UTC texts."""
    from datetime import datetime, timedelta

    at, end = (datetime.fromisoformat(t.replace("Z", "+00:00")) for t in (first, last))
    return [(at + timedelta(weeks=i)).strftime("%Y-%m-%dT%H:%M:%SZ") for i in range((end - at).days // 7 + 1)]


def restated_places(lines: DataFrame, report_times: list[str] | None = None) -> DataFrame:
    """Places that a report got wrong, or missed, because records arrived after it.

    For each report time, what was known then is compared with what all records
    of that time say now, by province and services.  A record counts from the first report after its
    version time, and as known from the first one after its arrival too.  Each
    place keeps its latest record for each of these firsts, however many it has.
    """
    times = F.array(*(F.lit(t).cast("timestamp") for t in sorted(report_times or weekly())))
    recs = place_records(lines, {"province": fx.province(fx.postal_code(F.col("address"))),
                                 "services": F.array_sort(fx.service_keys(F.col("services")))}, copies=True).where("version_time is not null")
    after = lambda at: F.size(F.filter(times, lambda t: t <= at))  # the place of the first report after a time
    entries = F.array(F.struct(F.lit(False).alias("arrived"), after(F.col("version_time")).alias("since")),
                      F.struct(F.lit(True).alias("arrived"), after(F.greatest("version_time", "received_at")).alias("since")))
    latest = F.max(F.struct(*VERSION_ORDER, "province", "services")).alias("latest")
    firsts = (recs.select("*", F.inline(entries)).where(F.col("since") < F.size(times))
              .groupBy(*PLACE_KEY, "arrived", "since").agg(latest))
    places = firsts.groupBy(*PLACE_KEY).agg(F.collect_list(F.struct("arrived", "since", "latest")).alias("firsts"))
    each = places.select(*PLACE_KEY, "firsts", F.posexplode(times).alias("report", "report_time"))
    newest = lambda arrived: F.array_max(F.transform(
        F.filter("firsts", lambda x: (x["arrived"] == arrived) & (x["since"] <= F.col("report"))), lambda x: x["latest"]))
    both = each.select("report_time", *PLACE_KEY, newest(F.lit(False)).alias("now"), newest(F.lit(True)).alias("then")).where("now is not null")
    return both.where("then is null or not (then.province <=> now.province) or then.services != now.services").select(
        "report_time", *PLACE_KEY, F.col("then").isNotNull().alias("known"), F.col("then.province").alias("reported_province"),
        F.col("now.province").alias("province"), F.col("then.services").alias("reported_services"), F.col("now.services").alias("services"))
