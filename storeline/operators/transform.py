"""Transform operators: postal code, province, coordinates, services, masking.

The central operator is :func:`transform_locations`, which turns the record
table into the location table; the rest expose its individual steps as
record-level views and small reports.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.config import ROLE_PARENT, ROLE_PATTERNS, UNKNOWN_PROVINCE, UNWANTED_FIELDS
from storeline.functions import fields as fx
from storeline.operators.report import observe
from storeline.sources.feeds import RECORD_KEY, records

TRANSFORM_COLUMNS = (
    "feed_file", "line_no", "element", "brand", "place_id", "postal_code", "province", "lat", "lon",
    "has_handover_services", "service_flags", "masked",
)


# --- service vocabulary ------------------------------------------------------

def discover_services(extracted: DataFrame) -> list[str]:
    """Sorted distinct service keys of the table (one aggregate)."""
    keys = extracted.select(F.explode(fx.service_keys(F.col("handover_services"))).alias("k")).distinct().collect()
    return sorted(r["k"] for r in keys)


def service_flags(services_col, vocabulary: list[str]):
    """Map of every vocabulary key to 1 when the row's services hold it, else 0."""
    if not vocabulary:
        return F.create_map().cast("map<string,int>")
    keys = fx.service_keys(services_col)
    vocab = F.array(*[F.lit(k) for k in vocabulary])
    flags = F.transform(vocab, lambda k: F.array_contains(keys, k).cast("int"))
    return F.map_from_arrays(vocab, flags)


# --- the location table ------------------------------------------------------

def locate(extracted: DataFrame) -> DataFrame:
    """Add postal_code, province, lat and lon to rows holding ``address`` and ``geo`` maps."""
    addr, geo = F.col("address"), F.col("geo")
    return (extracted
            .withColumn("postal_code", fx.postal_code(addr))
            .withColumn("province", fx.province(F.col("postal_code")))
            .withColumn("lat", fx.coordinate(fx.lat_entry(geo)["value"]))
            .withColumn("lon", fx.coordinate(fx.lon_entry(geo)["value"])))


def transform_locations(extracted: DataFrame, services: list[str] | None = None, report: bool = True) -> DataFrame:
    """Derive the location columns for every extracted record, keeping the row count.

    ``services`` fixes the service vocabulary; by default it is discovered from
    the input.  ``has_handover_services`` is a table-wide constant: 1 when the
    vocabulary is non-empty.
    """
    vocab = discover_services(extracted) if services is None else sorted(set(services))
    out = locate(extracted).select(
        *[F.col(c) for c in ("feed_file", "line_no", "element", "brand", "place_id", "postal_code", "province", "lat", "lon")],
        F.lit(1 if vocab else 0).alias("has_handover_services"),
        service_flags(F.col("handover_services"), vocab).alias("service_flags"),
        fx.masked_fields(F.col("address")).alias("masked"),
    )
    if not report:
        return out
    return observe(
        out, "transform_locations",
        records=F.count(F.lit(1)),
        missing_postal=F.count_if(F.col("postal_code").isNull()),
        unknown_province=F.count_if(F.col("province").isNull()),
        missing_coordinates=F.count_if(F.col("lat").isNull() | F.col("lon").isNull()),
    )


def distinct_names(names: list[str], taken: list[str]) -> list[str]:
    """``names``, numbered where one differs from an earlier or taken name in case at most.

    Column names that differ only in case are one column to Spark's writers.
    """
    used, out = {t.lower() for t in taken}, []
    for name in names:
        new, n = name, 1
        while new.lower() in used:
            n += 1
            new = f"{name}_{n}"
        used.add(new.lower())
        out.append(new)
    return out


def wide_locations(located: DataFrame, vocabulary: list[str], masked_names: list[str]) -> DataFrame:
    """Wide form: one int column ``has_<key>`` per service key (sorted) and one column per masked field.

    A name that is taken already gets a number: ``street`` beside ``Street`` becomes ``street_2``.
    """
    keys = sorted(vocabulary)
    names = distinct_names([*(f"has_{k}" for k in keys), *masked_names], located.columns)
    values = [*(F.col("service_flags").getItem(k) for k in keys), *(F.col("masked").getItem(n) for n in masked_names)]
    return located.select(*located.columns, *(value.alias(name) for value, name in zip(values, names)))


def masked_field_names(located: DataFrame) -> list[str]:
    """Distinct names of the masked address fields (one aggregate)."""
    names = located.select(F.explode(F.map_keys("masked")).alias("n")).distinct().collect()
    return sorted(r["n"] for r in names)


# --- step views --------------------------------------------------------------

def services_present_flag(lines: DataFrame, brands=None) -> DataFrame:
    """Per record, the table-wide flag telling whether any record names a service."""
    keys = {"keys": fx.service_keys(F.col("services"))}
    # A probe that ends at the first service decides the constant; copies needn't be removed for it.
    present = not records(lines, keys, brands=brands, keep=(), lean=True, copies=True).where(F.size("keys") > 0).isEmpty()
    return records(lines, brands=brands, keep=(), lean=True).select(*RECORD_KEY, F.lit(1 if present else 0).alias("has_handover_services"))


def one_hot_services(lines: DataFrame) -> DataFrame:
    """Long form of the indicators: one row per record and service key found anywhere."""
    # Persisted: the vocabulary pass and the long output share one parse.
    recs = records(lines, {"handover_services": F.col("services")}, keep=(), lean=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    vocab = discover_services(recs)
    if not vocab:
        return recs.select(*RECORD_KEY, F.lit(None).cast("string").alias("service"),
                           F.lit(None).cast("int").alias("flag")).where(F.lit(False))
    flags = service_flags(F.col("handover_services"), vocab)
    return recs.select(*RECORD_KEY, F.explode(flags).alias("service", "flag"))


def mask_address(lines: DataFrame) -> DataFrame:
    """One row per record with an address object and each of its house or street fields, masked."""
    recs = records(lines, {"address": F.col("address")}, keep=(), lean=True)
    entries = fx.role_entries(F.col("address"), "house", "street")
    return (recs.where(F.col("address").isNotNull())
            .select(*RECORD_KEY, F.explode(entries).alias("e"))
            .select(*RECORD_KEY, F.col("e.key").alias("field"), fx.mask_value(F.col("e.value")).alias("masked")))


def extract_postal_code(lines: DataFrame) -> DataFrame:
    entry = fx.postal_entry(F.col("address"))
    return records(lines, {"postal_field": entry["key"], "postal_code": entry["value"]}, lean=True)


def map_province(lines: DataFrame) -> DataFrame:
    """Every distinct postal code text with its province and how many records carry it."""
    recs = records(lines, {"postal_code": fx.postal_code(F.col("address"))}, keep=(), lean=True)
    return (recs.where(F.col("postal_code").isNotNull()).groupBy("postal_code")
            .agg(F.count(F.lit(1)).alias("records"))
            .select("postal_code", fx.province(F.col("postal_code")).alias("province"), "records"))


def extract_coordinates(lines: DataFrame) -> DataFrame:
    geo = F.col("geo")
    lat, lon = fx.lat_entry(geo), fx.lon_entry(geo)
    return records(lines, {
        "lat_field": lat["key"], "lon_field": lon["key"],
        "lat": fx.coordinate(lat["value"]), "lon": fx.coordinate(lon["value"]),
    }, lean=True)


def service_vocabulary(lines: DataFrame) -> DataFrame:
    """Each service key with the raw spellings that give it and the records holding it."""
    recs = records(lines, {"services": F.col("services")}, keep=(), lean=True)
    elems = recs.select(*RECORD_KEY, F.explode("services").alias("raw")).withColumn("service", fx.service_key(F.col("raw")))
    elems = elems.where(F.col("service").isNotNull())
    return (elems.groupBy("service")
            .agg(F.array_sort(F.collect_set("raw")).alias("spellings"),
                 F.count_distinct(*RECORD_KEY).alias("records")))


def service_distribution(lines: DataFrame) -> DataFrame:
    """Records per brand and service key; a key repeated within a record counts once."""
    recs = records(lines, {"keys": fx.service_keys(F.col("services"))}, lean=True)
    return (recs.select("brand", F.explode("keys").alias("service"))
            .groupBy("brand", "service").agg(F.count(F.lit(1)).alias("records")))


def project_fields_by_pattern(lines: DataFrame) -> DataFrame:
    """Which fields of address and geoCoordinates each brand uses for each role."""
    rec = F.col("rec")
    recs = records(lines, {
        "address_fields": F.map_keys(F.col("address")),
        "geo_fields": F.map_keys(F.col("geo")),
    }, lean=True)
    parts = []
    for role, parent in ROLE_PARENT.items():
        col = "address_fields" if parent == "address" else "geo_fields"
        names = F.filter(F.col(col), _role_filter(role))
        parts.append(recs.select("brand", F.lit(role).alias("role"), F.explode(names).alias("field")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("brand", "role", "field").agg(F.count(F.lit(1)).alias("records"))


def _role_filter(role: str):
    def test(name):
        return fx.role_test(name, role)
    return test


def tag_brand(lines: DataFrame) -> DataFrame:
    """Every record with the brand of its file; a ``brand`` field inside the record never counts."""
    return records(lines, {"record_brand": F.col("rec").getItem("brand")})


def drop_unwanted_fields(rec, names=UNWANTED_FIELDS):
    """The record map without the unwanted top-level fields."""
    unwanted = F.array(*[F.lit(n) for n in names])
    return F.map_filter(rec, lambda k, v: ~F.array_contains(unwanted, k))


def drop_unwanted_columns(lines: DataFrame) -> DataFrame:
    """Per record, the top-level field names left once the unwanted fields are dropped."""
    recs = records(lines, {"fields": F.array_sort(F.map_keys(drop_unwanted_fields(F.col("rec"))))})
    return recs.select(*RECORD_KEY, "brand", "fields")


def province_label():
    return F.coalesce(F.col("province"), F.lit(UNKNOWN_PROVINCE))


__all__ = [
    "ROLE_PATTERNS", "TRANSFORM_COLUMNS", "discover_services", "drop_unwanted_columns", "extract_coordinates",
    "extract_postal_code", "locate", "map_province", "mask_address", "masked_field_names", "one_hot_services",
    "project_fields_by_pattern", "province_label", "service_distribution", "service_flags", "service_vocabulary",
    "services_present_flag", "tag_brand", "transform_locations", "wide_locations",
]
