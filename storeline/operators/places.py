"""Place-level operators: current state, version history, closures, partners.

A place is identified by (brand, place_id text).  Its latest version is the
record with the greatest version time (NULL lowest), then received_at,
feed_file, line_no and element.  The latest version is found with a single
``max`` over an ordered struct per place: a hash-partitioned aggregate with
map-side partial aggregation, so even a place holding a large share of all
records is reduced before the shuffle.  Version histories are numbered with
:mod:`storeline.operators.sequence`, which never sorts one place on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.config import UNKNOWN_PROVINCE
from storeline.functions import fields as fx
from storeline.functions.json_text import file_brand
from storeline.operators.sequence import sequence_versions
from storeline.sources.feeds import records

PLACE_KEY = ("brand", "place_id")
VERSION_ORDER = ("version_time", "received_at", "feed_file", "line_no", "element")


def place_records(lines: DataFrame, columns: dict[str, Column] | None = None, lean: bool = True, copies: bool = False) -> DataFrame:
    """Records that have a place key, with version_time and the requested columns.

    Most place jobs read the common fields only, so records are parsed lean.  With
    ``copies`` those of retried lines stay, for jobs whose result they can't change.
    """
    rec = F.col("rec")
    cols = {"place_id": fx.field(rec, "placeId"), "version_time": fx.version_time(fx.field(rec, "lastModified"))}
    cols.update(columns or {})
    return records(lines, cols, keep=("brand", "received_at"), lean=lean, copies=copies).where(F.col("place_id").isNotNull())


def latest_versions(recs: DataFrame, payload: list[str]) -> DataFrame:
    """One row per place: its latest record's order fields and ``payload`` columns, plus ``versions``.

    ``recs`` may hold rows that this function gave before; their ``versions`` add up.
    """
    versions = F.sum("versions") if "versions" in recs.columns else F.count(F.lit(1))
    latest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in payload])).alias("latest")
    agg = recs.groupBy(*PLACE_KEY).agg(latest, versions.alias("versions"))
    return agg.select(*PLACE_KEY, *[F.col("latest")[c].alias(c) for c in (*VERSION_ORDER, *payload)], "versions")


def current_places(lines: DataFrame, columns: dict[str, Column], lean: bool = True) -> DataFrame:
    """Latest version of every place key with the requested derived columns."""
    return latest_versions(place_records(lines, columns, lean, copies=True), list(columns)).drop("versions")


def location_columns() -> dict[str, Column]:
    rec = F.col("rec")
    addr, geo = F.col("address"), F.col("geo")
    code = fx.postal_code(addr)
    return {
        "postal_code": code,
        "province": fx.province(code),
        "lat": fx.coordinate(fx.lat_entry(geo)["value"]),
        "lon": fx.coordinate(fx.lon_entry(geo)["value"]),
    }


def state_columns(latest: DataFrame) -> DataFrame:
    """The columns of the current-state table, from latest versions with location columns."""
    return latest.select(
        "brand", "place_id", "version_time",
        F.col("feed_file").alias("source_file"), F.col("line_no").alias("source_line"),
        F.col("element").alias("source_element"),
        "postal_code", "province", "lat", "lon", "versions",
    )


def sequenced(lines: DataFrame, columns: dict[str, Column], carry: list[str], lean: bool = True) -> DataFrame:
    """Versioned records of every place in version order, with neighbour values (skew-safe)."""
    recs = place_records(lines, columns, lean).where(F.col("version_time").isNotNull())
    recs = recs.select(*PLACE_KEY, *VERSION_ORDER, *columns)
    return sequence_versions(recs, list(PLACE_KEY), list(VERSION_ORDER), carry)


def place_version_history(lines: DataFrame) -> DataFrame:
    """Every versioned record of a place, in version order, with its validity interval."""
    seq = sequenced(lines, {}, [])
    return seq.select(
        *PLACE_KEY, "seq", "feed_file", "line_no", "element",
        F.col("version_time").alias("valid_from"),
        F.col("next_version_time").alias("valid_to"),
        F.col("is_last").alias("is_current"),
    )


def place_change_events(lines: DataFrame) -> DataFrame:
    """Services and partners each place gained or lost between consecutive versions."""
    rec = F.col("rec")
    seq = sequenced(lines, {
        "services": fx.service_keys(F.col("services")),
        "partners": fx.partner_set(fx.selling_partners(rec, F.col("parts"))),
    }, ["services", "partners"], lean=False).where(F.col("seq") > 1)
    parts = []
    for kind, cur, prev in (("service", "services", "prev_services"), ("partner", "partners", "prev_partners")):
        for change, a, b in (("added", cur, prev), ("removed", prev, cur)):
            parts.append(seq.select(*PLACE_KEY, "seq", "version_time", F.lit(kind).alias("kind"),
                                    F.explode(F.array_except(a, b)).alias("item"), F.lit(change).alias("change")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def place_moves(lines: DataFrame) -> DataFrame:
    """Consecutive versions of a place whose postal code or coordinates changed, with the distance moved."""
    from storeline.operators.geo import haversine_m

    cols = location_columns()
    seq = sequenced(lines, {k: cols[k] for k in ("postal_code", "lat", "lon")}, ["postal_code", "lat", "lon"])
    seq = seq.where(F.col("seq") > 1).select(
        *PLACE_KEY, "seq", "version_time",
        F.col("prev_postal_code").alias("old_postal"), F.col("postal_code").alias("new_postal"),
        F.col("prev_lat").alias("old_lat"), F.col("prev_lon").alias("old_lon"),
        F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"))
    changed = seq.where(~F.col("old_postal").eqNullSafe(F.col("new_postal"))
                        | ~F.col("old_lat").eqNullSafe(F.col("new_lat"))
                        | ~F.col("old_lon").eqNullSafe(F.col("new_lon")))
    moved = haversine_m(F.col("old_lat"), F.col("old_lon"), F.col("new_lat"), F.col("new_lon"))
    return changed.select(*PLACE_KEY, "seq", "version_time", "old_postal", "new_postal",
                          "old_lat", "old_lon", "new_lat", "new_lon", F.round(moved, 1).alias("moved_m"))


def first_seen_places_by_day(lines: DataFrame) -> DataFrame:
    recs = place_records(lines).where(F.col("version_time").isNotNull())
    first = recs.groupBy(*PLACE_KEY).agg(F.min("version_time").alias("first_seen"))
    return (first.groupBy("brand", fx.utc_date(F.col("first_seen")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_places")))


def stale_places(lines: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Places whose newest version is more than ``max_age_days`` older than their brand's newest feed."""
    ref = (lines.select(file_brand(F.col("feed_file")).alias("brand"), "received_at")
           .where(F.col("brand").isNotNull())
           .groupBy("brand").agg(fx.utc_date(F.max("received_at")).alias("ref_day")))
    cur = current_places(lines, {})
    days = F.datediff(F.col("ref_day"), fx.utc_date(F.col("version_time")))
    # At most one row per brand: a broadcast of a fixed, tiny table.
    return (cur.where(F.col("version_time").isNotNull()).join(F.broadcast(ref), "brand")
            .select("brand", "place_id", F.col("version_time").alias("last_version"), days.alias("days_behind"))
            .where(F.col("days_behind") > max_age_days))


# --- partners ----------------------------------------------------------------

def _partner_places(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    cols = {"partners": fx.partner_set(fx.selling_partners(F.col("rec"), F.col("parts")))}
    cols.update(extra or {})
    cur = current_places(lines, cols, lean=False)
    return cur.select("brand", "place_id", *(extra or {}).keys(), F.explode("partners").alias("partner"))


def partner_distribution(lines: DataFrame) -> DataFrame:
    return _partner_places(lines).groupBy("brand", "partner").agg(F.count(F.lit(1)).alias("places"))


def partner_province_coverage(lines: DataFrame) -> DataFrame:
    rec = F.col("rec")
    pp = _partner_places(lines, {"province": fx.province(fx.postal_code(F.col("address")))})
    return (pp.groupBy("partner", F.coalesce("province", F.lit(UNKNOWN_PROVINCE)).alias("province"))
            .agg(F.count(F.lit(1)).alias("places"), F.count_distinct("brand").alias("brands")))


# --- closures ----------------------------------------------------------------

def closure_intervals(lines: DataFrame) -> DataFrame:
    """Temporary closures of each place's current record as dated intervals."""
    cur = current_places(lines, {"closures": fx.temporary_closures(F.col("rec"), lean=True)})
    return intervals_of(cur.select("brand", "place_id", "closures"))


def intervals_of(df: DataFrame) -> DataFrame:
    """Explode a ``closures`` array into dated intervals with validity and length."""
    ex = df.select(*[c for c in df.columns if c != "closures"], F.posexplode("closures").alias("position", "c"))
    from_date = fx.date_text(F.col("c.from"))
    till_date = F.when(F.col("c.till").isNull(), from_date).otherwise(fx.date_text(F.col("c.till")))
    ex = ex.withColumn("from_date", from_date).withColumn("till_date", till_date)
    valid = F.coalesce(F.col("from_date").isNotNull() & F.col("till_date").isNotNull()
                       & (F.col("till_date") >= F.col("from_date")), F.lit(False))
    return ex.select(*[c for c in df.columns if c != "closures"], F.col("position").cast("int").alias("position"),
                     "from_date", "till_date", valid.alias("valid"),
                     F.when(valid, F.datediff("till_date", "from_date") + 1).cast("int").alias("days"))


def closure_covers(closure: Column, day: Column) -> Column:
    """Whether a closure is a valid interval that holds the day."""
    first = fx.date_text(closure["from"])
    last = F.when(closure["till"].isNull(), first).otherwise(fx.date_text(closure["till"]))
    return F.coalesce((first <= day) & (last >= day), F.lit(False))


def closed_locations_by_day(lines: DataFrame) -> DataFrame:
    iv = closure_intervals(lines).where("valid")
    days = iv.select("brand", "place_id", F.explode(F.sequence("from_date", "till_date")).alias("day")).distinct()
    return days.groupBy("brand", "day").agg(F.count(F.lit(1)).alias("closed_places"))


def open_status_on_date(lines: DataFrame, day: dt.date | str = "2026-11-15") -> DataFrame:
    d = F.lit(str(day)).cast("date")
    rec = F.col("rec")
    cur = current_places(lines, {
        "closures": fx.temporary_closures(rec, lean=True),
        "province": fx.province(fx.postal_code(F.col("address"))),
    })

    return cur.select("brand", "place_id", "province",
                      F.coalesce(F.exists("closures", lambda c: closure_covers(c, d)), F.lit(False)).alias("closed"))


# --- province and postal views -----------------------------------------------

def province_service_matrix(lines: DataFrame) -> DataFrame:
    from storeline.operators.transform import service_flags

    rec = F.col("rec")
    cur = current_places(lines, {
        "keys": fx.service_keys(F.col("services")),
        "province": fx.province(fx.postal_code(F.col("address"))),
    }).select("province", "keys").cache()
    vocab = sorted(r["k"] for r in cur.select(F.explode("keys").alias("k")).distinct().collect())
    flags = cur.select(F.coalesce("province", F.lit(UNKNOWN_PROVINCE)).alias("province"),
                       F.explode(service_flags(F.col("keys"), vocab)).alias("service", "flag"))
    # service_flags expects raw services; keys are already normalised, so normalising again is a no-op.
    return (flags.groupBy("province", "service")
            .agg(F.count(F.lit(1)).alias("places"), F.sum("flag").cast("bigint").alias("offering"))
            .withColumn("share", F.col("offering") / F.col("places")))


def _current_postal(lines: DataFrame) -> DataFrame:
    rec = F.col("rec")
    code = fx.postal_code(F.col("address"))
    cur = current_places(lines, {"postal": fx.postal_int(code), "province": fx.province(code)})
    return cur.where(F.col("province").isNotNull())


def top_postal_codes_per_province(lines: DataFrame, top: int = 3) -> DataFrame:
    counts = _current_postal(lines).groupBy("province", "postal").agg(F.count(F.lit(1)).alias("places"))
    w = Window.partitionBy("province").orderBy(F.col("places").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def brand_overlap_by_postal(lines: DataFrame) -> DataFrame:
    cur = _current_postal(lines)
    return (cur.groupBy("postal").agg(
        F.array_sort(F.collect_set("brand")).alias("brands"),
        F.count(F.lit(1)).alias("places"),
        F.first("province").alias("province"))
        .where(F.size("brands") >= 2)
        .select("postal", "province", "brands", "places"))


def geo_grid_density(lines: DataFrame, box=None, cell: float = 0.1) -> DataFrame:
    from storeline.config import COUNTRY_BOX

    box = box or COUNTRY_BOX
    cur = current_places(lines, {k: v for k, v in location_columns().items() if k in ("lat", "lon")})
    inside = cur.where(fx.in_box(F.col("lat"), F.col("lon"), box))
    scale = round(1 / cell)
    return (inside.groupBy("brand",
                           (F.floor(F.col("lat") * scale) / scale).alias("cell_lat"),
                           (F.floor(F.col("lon") * scale) / scale).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("places")))
