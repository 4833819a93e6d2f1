"""What all records of a place say together: a best record, likely new keys, partners by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.config import COUNTRY_BOX
from storeline.functions import fields as fx
from storeline.operators.places import PLACE_KEY, VERSION_ORDER, location_columns, place_records, sequenced
from storeline.sources.feeds import RECORD_KEY, raw_typed_records, with_objects


def place_master_record(lines: DataFrame, documents: DataFrame, box=COUNTRY_BOX) -> DataFrame:
    """One record per place; each item comes from the newest record of either feed that has it.

    Postal code and province go together, as do the coordinates.
    """
    landed = ["feed_file", "line_no", "received_at", "load_batch", "body"]
    whole = documents.withColumn("line_no", F.lit(None).cast("long")).withColumnRenamed("content", "body")
    rec = F.col("rec")
    name = F.try_element_at(F.col("vrec"), F.lit("name"))
    partners = fx.field(rec, "sellingPartners")
    services = F.col("services")
    columns = {
        "place_id": fx.field(rec, "placeId"), "version_time": fx.version_time(fx.field(rec, "lastModified")),
        "name": F.when((F.schema_of_variant(name) == "STRING") & ~rec["name"].rlike(r"(?U)^\s*$"), rec["name"]),
        "services": F.when(services.isNotNull(), F.array_sort(fx.service_keys(services))),
        "partners": F.when(partners.isNotNull(), F.array_sort(fx.partner_set(fx.selling_partners(rec, F.col("parts"))))),
        **location_columns(),
    }
    typed = with_objects(raw_typed_records(lines.select(landed).unionByName(whole.select(landed))))
    recs = (typed.select(*RECORD_KEY, "brand", "received_at", *(c.alias(n) for n, c in columns.items()))
            .where(F.col("place_id").isNotNull()).distinct())

    def newest(has: Column, *names: str) -> Column:
        return F.max(F.when(has, F.struct(*VERSION_ORDER, *names))).alias(names[0])

    best = recs.groupBy(*PLACE_KEY).agg(
        newest(F.col("name").isNotNull(), "name"), newest(F.col("province").isNotNull(), "province", "postal_code"),
        newest(fx.in_box(F.col("lat"), F.col("lon"), box), "lat", "lon"),
        newest(F.col("services").isNotNull(), "services"), newest(F.col("partners").isNotNull(), "partners"),
        F.max("version_time").alias("last_version"), F.count("*").alias("records"))
    return best.select(*PLACE_KEY, "name.name", "province.postal_code", "province.province", "lat.lat", "lat.lon",
                       "services.services", "partners.partners", "last_version", "records")


def place_merge_suggestions(lines: DataFrame) -> DataFrame:
    """Pairs of places of one brand at one address where one's records end before the other's begin.

    ``lines`` may join the tables of an old and a new system.
    """
    recs = place_records(lines, fx.address_key(F.col("address")))
    latest = F.max(F.struct(*VERSION_ORDER, "postal", "street", "house")).alias("latest")
    places = (recs.groupBy(*PLACE_KEY).agg(latest, F.min("version_time").alias("first"))
              .where("first is not null and latest.postal is not null and latest.street != '' and latest.house != ''")
              .select(*PLACE_KEY, "first", F.col("latest.version_time").alias("last"), "latest.postal", "latest.street", "latest.house"))
    site = ["brand", "postal", "street", "house"]
    old = places.select(*site, F.col("place_id").alias("old_place_id"), F.col("last").alias("old_last"))
    new = places.select(*site, F.col("place_id").alias("new_place_id"), F.col("first").alias("new_first"))
    return old.join(new, site).where("old_last < new_first").select("brand", "old_place_id", "new_place_id", "old_last", "new_first")


def partner_churn_by_month(lines: DataFrame) -> DataFrame:
    """Partners that a brand has at only one of a month's start and end, with the places that list them there.

    A version counts from the first month start after it until the one after its
    successor.  Only these two changes are kept for each version, so the work
    doesn't grow with the months that a version lasts.
    """
    versions = sequenced(lines, {"partners": fx.partner_set(fx.selling_partners(F.col("rec"), F.col("parts")))}, [], lean=False)
    month_after = lambda ts: F.add_months(F.trunc(fx.utc_date(F.col(ts)), "month"), 1)
    spans = versions.select("brand", "partners", month_after("version_time").alias("start"), month_after("next_version_time").alias("end"))
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    changes = (spans.where("end is null or end > start").select("brand", F.explode("partners").alias("partner"), steps.alias("steps"))
               .select("brand", "partner", F.inline("steps")).where("at is not null")
               .groupBy("brand", "partner", "at").agg(F.sum("step").alias("step")))
    now = F.sum("step").over(Window.partitionBy("brand", "partner").orderBy("at"))  # one row for each month
    counted = changes.withColumn("now", now).withColumn("before", F.col("now") - F.col("step"))
    return counted.where("(now = 0) != (before = 0)").select(
        "brand", F.add_months("at", -1).alias("month"), "partner", F.when(F.col("now") > 0, "gained").otherwise("lost").alias("change"),
        F.greatest("now", "before").alias("places"))
