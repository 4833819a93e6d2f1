"""Linking places that got a new key in a migration to the key they had before.

Places that kept their key show how well two records of one site agree, and how
often other sites agree by chance.  These shares weigh the evidence for the places with
a new key (naive Bayes).
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.config import COUNTRY_BOX
from storeline.functions import fields as fx
from storeline.operators.geo import haversine_m
from storeline.operators.places import PLACE_KEY, VERSION_ORDER, place_records

NEAR_METRES = 150
CELL = 0.002  # degrees: a cell and its neighbours hold all that is near
FIELDS = ("postal", "street", "house", "name", "position")
# Counted as if seen before: one site agrees nine times in ten, different ones once.
PRIOR_PAIRS = 10


def described_places(lines: DataFrame) -> DataFrame:
    """Every place with the newest known value of what tells its site."""
    lat, lon = (fx.coordinate(entry(F.col("geo"))["value"]) for entry in (fx.lat_entry, fx.lon_entry))
    at = F.when(fx.in_box(lat, lon, COUNTRY_BOX), F.struct(lat.alias("lat"), lon.alias("lon")))
    name = F.lower(F.trim(F.regexp_replace(F.col("rec").getItem("name"), r"(?U)\s+", " ")))
    described = {**fx.address_key(F.col("address")), "name": F.when(name != "", name), "position": at}
    recs = place_records(lines, described, lean=False, copies=True)
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*VERSION_ORDER, c)))[c].alias(c)
    return recs.groupBy(*PLACE_KEY).agg(*map(newest, FIELDS))


def _blocks(lat: Column, lon: Column, around: int) -> Column:
    """What two records of one site may share: street and house, name and postal code, or a small cell."""
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-around, around + 1) for j in range(-around, around + 1)))
    cell = lambda step: F.concat_ws("|", F.lit("cell"), F.floor(lat / CELL) + step["i"], F.floor(lon / CELL) + step["j"])
    address = F.array(F.concat(F.lit("address|"), "street", F.lit("|"), "house"), F.concat(F.lit("name|"), "name", F.lit("|"), F.col("postal").cast("string")))
    return F.filter(F.concat(address, F.when(lat.isNotNull(), F.transform(steps, cell)).otherwise(F.array().cast("array<string>"))), lambda b: b.isNotNull())


def link_migrated_places(lines: DataFrame, migrated: DataFrame, least: float = 0.5) -> DataFrame:
    """For each place found in ``migrated`` only, the place of ``lines`` that is most likely the same site.

    Returns ``brand``, ``place_id``, ``old_place_id`` and ``probability``; places without a link of at least ``least``
    have no row.  Pairs are compared only within a brand and where they share an address, a name and postal code, or a position.
    """
    old, new = described_places(lines), described_places(migrated)
    known = old.select(*PLACE_KEY, F.lit(True).alias("known"))
    new = new.join(known, list(PLACE_KEY), "left")
    position = F.col("position.lat"), F.col("position.lon")
    left = new.select("brand", F.struct("place_id", "known", *FIELDS).alias("new"), F.explode(_blocks(*position, 1)).alias("block"))
    right = old.select("brand", F.struct("place_id", *FIELDS).alias("old"), F.explode(_blocks(*position, 0)).alias("block"))
    a, b = F.col("new"), F.col("old")
    same = {f: a[f] == b[f] for f in FIELDS[:-1]}
    same["position"] = haversine_m(*(x["position"][c] for x in (a, b) for c in ("lat", "lon"))) < NEAR_METRES
    pairs = (left.join(right, ["brand", "block"])
             .select("brand", a["place_id"].alias("place_id"), b["place_id"].alias("old_place_id"), a["known"].alias("known"),
                     *(F.when(same[f], "same").when(~same[f], "other").otherwise("missing").alias(f) for f in FIELDS)).distinct())

    # At most three levels for each field, whatever the number of pairs.
    is_same = F.col("place_id") == F.col("old_place_id")
    seen = pairs.where("known").groupBy(is_same.alias("site"), *FIELDS).count().collect()
    total = {site: PRIOR_PAIRS + sum(r["count"] for r in seen if r["site"] == site) for site in (True, False)}
    odds = F.lit(log(total[True] / total[False]))
    for f in FIELDS:
        share = {}
        for site in (True, False):
            n = {"same": 9 if site else 1, "other": 1 if site else 9, "missing": 1}
            for r in seen:
                n[r[f]] += r["count"] if r["site"] == site else 0
            share[site] = {level: x / sum(n.values()) for level, x in n.items()}
        weight = {level: log(share[True][level] / share[False][level]) for level in share[True]}
        odds += F.when(F.col(f) == "same", weight["same"]).when(F.col(f) == "other", weight["other"]).otherwise(weight["missing"])
    best = F.max(F.struct((1 / (1 + F.exp(-odds))).alias("probability"), "old_place_id")).alias("best")
    return (pairs.where("known is null").groupBy(*PLACE_KEY).agg(best).where(F.col("best.probability") >= least)
            .select(*PLACE_KEY, "best.old_place_id", "best.probability"))
