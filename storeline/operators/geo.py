"""Geographic operators over current locations: duplicates, clusters, provinces, anomalies.

Sites within a radius are linked through a grid whose cells are so small that all
points of a cell are close: they form a star around the least id.  Only points of
different cells nearby are compared, and each pair of cells gives one link at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.config import COUNTRY_BOX, EARTH_RADIUS_M, MASK_TOKEN, PROVINCES
from storeline.functions import fields as fx
from storeline.operators.components import component_labels
from storeline.operators.places import current_places, location_columns
from storeline.session import ensure_checkpoints
from storeline.sources.feeds import RECORD_KEY, records

def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cross_brand_duplicate_places(lines: DataFrame, radius_m: float = 25.0, box=COUNTRY_BOX) -> DataFrame:
    """Cluster place keys that describe the same site: equal address key, or within ``radius_m``."""
    geo = F.col("geo")
    cur = current_places(lines, {
        **fx.address_key(F.col("address")),
        "lat": fx.coordinate(fx.lat_entry(geo)["value"]),
        "lon": fx.coordinate(fx.lon_entry(geo)["value"]),
    }).select(F.concat_ws("|", "brand", "place_id").alias("id"), "postal", "street", "house", "lat", "lon").cache()

    # Equal address keys: link every member to the least id of its key (a star, not all pairs).
    keyed = cur.where(F.col("postal").isNotNull() & (F.col("street") != "") & (F.col("house") != ""))
    addr_edges = (keyed.groupBy("postal", "street", "house").agg(F.min("id").alias("hub"))
                  .join(keyed, ["postal", "street", "house"]).select(F.col("id").alias("src"), F.col("hub").alias("dst")))

    # Identical coordinates: the same star trick, then one representative per coordinate.
    located = cur.where(fx.in_box(F.col("lat"), F.col("lon"), box))
    reps = located.groupBy("lat", "lon").agg(F.min("id").alias("rep"))
    same_edges = located.join(reps, ["lat", "lon"]).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    near_edges = _near_pairs(reps.select(F.col("rep").alias("id"), "lat", "lon"), radius_m, box)

    edges = addr_edges.unionByName(same_edges).unionByName(near_edges)
    comp = (cur.select("id").join(component_labels(edges), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    out = comp.join(sizes, "label")
    return out.select(
        F.substring_index("id", "|", 1).alias("brand"),
        F.expr("substr(id, instr(id, '|') + 1)").alias("place_id"),
        F.col("label").alias("cluster_id"), "size")


def _near_pairs(points: DataFrame, radius_m: float, box: tuple[float, float, float, float]) -> DataFrame:
    """Links that connect the distinct points (``id``, ``lat``, ``lon``) of ``box`` as those within ``radius_m`` do."""
    degree_m = math.radians(EARTH_RADIUS_M)
    narrow, wide = sorted(math.cos(math.radians(lat)) for lat in box[:2])  # of a degree of longitude, within the box
    side = 0.7 * radius_m / degree_m  # the diagonal of a cell is just under the radius
    reach_lat, reach_lon = 2, math.ceil(wide / narrow / 0.7)
    cells = points.select("id", "lat", "lon", F.floor(F.col("lat") / side).alias("ci"), F.floor(F.col("lon") * wide / side).alias("cj"))
    hubs = cells.groupBy("ci", "cj").agg(F.min("id").alias("hub"))
    cells = cells.join(hubs, ["ci", "cj"])
    ahead = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di in range(reach_lat + 1)
                      for dj in range(-reach_lon, reach_lon + 1) if (di, dj) > (0, 0)])
    probes = (cells.select(F.col("hub").alias("hub2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "ci", "cj", F.inline(ahead))
              .select("hub2", "lat2", "lon2", (F.col("ci") + F.col("di")).alias("ci"), (F.col("cj") + F.col("dj")).alias("cj")))
    close = haversine_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= radius_m
    across = cells.join(probes, ["ci", "cj"]).where(close).select(F.col("hub").alias("src"), F.col("hub2").alias("dst")).distinct()
    return cells.select(F.col("id").alias("src"), F.col("hub").alias("dst")).unionByName(across)


# --- clustering --------------------------------------------------------------

def _current_points(lines: DataFrame, box=COUNTRY_BOX) -> DataFrame:
    loc = location_columns()
    cur = current_places(lines, loc)
    return cur.where(fx.in_box(F.col("lat"), F.col("lon"), box))


def location_density_clusters(lines: DataFrame, k: int = 24, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Partition current locations into ``k`` service areas with k-means on projected coordinates.

    Coordinates are projected to kilometres (longitude scaled by the cosine of
    the country's mid latitude) so clusters are compact on the ground.
    Returns each place with its area, the area centre and the distance to it.
    The points are checkpointed: the rounds of k-means and the result read them
    again without parsing the feeds.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoints(lines.sparkSession)
    kx = 111.32 * math.cos(math.radians(50.5))
    pts = _current_points(lines).select("brand", "place_id", "lat", "lon").checkpoint().select(
        "brand", "place_id", "lat", "lon",
        (F.col("lat") * 111.32).alias("y_km"), (F.col("lon") * kx).alias("x_km"))
    feats = VectorAssembler(inputCols=["x_km", "y_km"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="area").fit(feats)
    centers = model.clusterCenters()
    table = F.array(*[F.struct(F.lit(float(c[1] / 111.32)).alias("lat"), F.lit(float(c[0] / kx)).alias("lon"))
                      for c in centers])
    out = model.transform(feats).withColumn("center", F.get(table, F.col("area")))
    return out.select(
        "brand", "place_id", F.col("area").cast("int").alias("area"), "lat", "lon",
        F.col("center.lat").alias("center_lat"), F.col("center.lon").alias("center_lon"),
        (haversine_m(F.col("lat"), F.col("lon"), F.col("center.lat"), F.col("center.lon")) / 1000).alias("distance_km"))


def province_from_coordinates(lines: DataFrame, seed: int = 11, holdout: float = 0.0,
                              num_trees: int = 60, max_depth: int = 14) -> DataFrame:
    """Predict the province of current locations whose postal code does not map.

    A random forest on (lat, lon) is trained on the current locations whose
    province is known.  ``holdout`` hides that share of labelled places from
    training and returns them as well, for measuring accuracy.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    pts = _current_points(lines).select("brand", "place_id", "lat", "lon", "province").cache()
    labels = F.array(*[F.lit(p) for p in PROVINCES])
    idx = F.array_position(labels, F.col("province")) - 1
    assembler = VectorAssembler(inputCols=["lat", "lon"], outputCol="features")
    labelled = pts.where(F.col("province").isNotNull()).withColumn("label", idx.cast("double"))
    if holdout > 0:
        labelled = labelled.withColumn("_u", F.rand(seed))
        train = labelled.where(F.col("_u") >= holdout)
        hidden = labelled.where(F.col("_u") < holdout).drop("label")
    else:
        train, hidden = labelled, None
    model = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                   featuresCol="features", labelCol="label").fit(assembler.transform(train))
    target = pts.where(F.col("province").isNull())
    if hidden is not None:
        target = target.withColumn("actual", F.lit(None).cast("string")).unionByName(
            hidden.select("brand", "place_id", "lat", "lon", "province", F.col("province").alias("actual")))
    pred = model.transform(assembler.transform(target))
    from pyspark.ml.functions import vector_to_array

    probs = vector_to_array(F.col("probability"))
    out = pred.select("brand", "place_id",
                      F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
                      F.array_max(probs).alias("confidence"),
                      *(["actual"] if hidden is not None else []))
    return out


def coordinate_anomaly_scores(lines: DataFrame, box=COUNTRY_BOX) -> DataFrame:
    """Score how implausible each current location's coordinates are.

    Two signals: the distance to the median point of its postal area (over all
    current locations of that postal code), relative to the area's typical
    spread, and how far the place moved from the median of its own earlier
    versions.  Coordinates outside the country, swapped or zero score highest.
    """
    rec = F.col("rec")
    geo = F.col("geo")
    code = fx.postal_code(F.col("address"))
    cols = {"postal": fx.postal_int(code),
            "lat": fx.coordinate(fx.lat_entry(geo)["value"]),
            "lon": fx.coordinate(fx.lon_entry(geo)["value"])}
    cur = current_places(lines, cols)
    inside = F.coalesce(fx.in_box(F.col("lat"), F.col("lon"), box), F.lit(False))
    area = (cur.where(inside & F.col("postal").isNotNull()).groupBy("postal")
            .agg(F.percentile_approx("lat", 0.5, 1000).alias("area_lat"),
                 F.percentile_approx("lon", 0.5, 1000).alias("area_lon"),
                 F.count(F.lit(1)).alias("area_places")))
    with_area = cur.join(area, "postal", "left").withColumn(
        "area_km", haversine_m(F.col("lat"), F.col("lon"), F.col("area_lat"), F.col("area_lon")) / 1000)
    spread = with_area.where(inside).groupBy("postal").agg(
        F.percentile_approx("area_km", 0.5, 1000).alias("area_spread_km"))
    # History: median position of the place's earlier versions.
    hist = (records(lines, {"place_id": fx.field(rec, "placeId"),
                            "lat": cols["lat"], "lon": cols["lon"]}, lean=True)
            .where(F.col("place_id").isNotNull() & fx.in_box(F.col("lat"), F.col("lon"), box))
            .groupBy("brand", "place_id")
            .agg(F.percentile_approx("lat", 0.5, 1000).alias("hist_lat"),
                 F.percentile_approx("lon", 0.5, 1000).alias("hist_lon")))
    scored = (with_area.join(spread, "postal", "left").join(hist, ["brand", "place_id"], "left")
              .withColumn("moved_km", haversine_m(F.col("lat"), F.col("lon"), F.col("hist_lat"), F.col("hist_lon")) / 1000))
    rel = F.col("area_km") / (F.coalesce(F.col("area_spread_km"), F.lit(1.0)) + F.lit(0.5))
    base = F.coalesce(F.least(rel / 10, F.lit(1.0)), F.lit(0.0)) * 0.7 + \
        F.coalesce(F.least(F.col("moved_km") / 5, F.lit(1.0)), F.lit(0.0)) * 0.3
    lat, lon = F.col("lat"), F.col("lon")
    reason = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
              .when((lat == 0) & (lon == 0), F.lit("zero"))
              .when(fx.in_box(lon, lat, box), F.lit("swapped"))
              .when(~inside, F.lit("outside"))
              .when(rel > 10, F.lit("far_from_area"))
              .when(F.col("moved_km") > 5, F.lit("moved"))
              .otherwise(F.lit("plausible")))
    score = F.when(reason.isin("missing", "zero", "swapped", "outside"), F.lit(1.0)).otherwise(base)
    return scored.select("brand", "place_id", "postal", "lat", "lon",
                         F.round("area_km", 3).alias("area_km"), F.round("moved_km", 3).alias("moved_km"),
                         F.round(score, 4).alias("score"), reason.alias("reason"))


# --- masking audit -----------------------------------------------------------

def masking_audit(lines: DataFrame, public: DataFrame) -> DataFrame:
    """Per brand: house/street values checked, shown masked, and public rows leaking a raw value."""
    addr = F.col("address")
    checked = records(lines, {"checked": F.filter(
        fx.role_entries(addr, "house", "street"), lambda e: e["value"].isNotNull() & (e["value"] != ""))},
        lean=True)
    text_cols = [f.name for f in public.schema.fields if f.dataType.simpleString() == "string" and f.name != "brand"]
    texts = F.concat(
        F.array(*[F.col(c) for c in text_cols]) if text_cols else F.array().cast("array<string>"),
        F.coalesce(F.map_values("masked"), F.array().cast("array<string>")),
        F.coalesce(F.map_keys("service_flags"), F.array().cast("array<string>")),
        F.array(F.col("brand")),
    )
    pub = public.select(*RECORD_KEY, "masked", texts.alias("texts"))
    joined = checked.join(pub, list(RECORD_KEY), "left")
    masked_n = F.size(F.filter("checked", lambda e: F.coalesce(F.try_element_at(F.col("masked"), e["key"]) == F.lit(MASK_TOKEN), F.lit(False))))
    leak = F.exists("checked", lambda e: (e["value"] != F.lit(MASK_TOKEN)) & F.coalesce(F.array_contains("texts", e["value"]), F.lit(False)))
    return joined.groupBy("brand").agg(
        F.sum(F.size("checked")).cast("bigint").alias("checked"),
        F.sum(masked_n).cast("bigint").alias("masked"),
        F.count_if(leak).cast("bigint").alias("leaks"))
