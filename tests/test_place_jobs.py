"""Jobs over all versions of places, compared with a record-by-record model."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
from brute import Model, as_text, closures, first_role, partner_set, partners, postal_int, province, service_keys, version_time

from storeline import jobs

DAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]


def versions(records):
    """Place key to its records in version order, each as (version time, record)."""
    found = defaultdict(list)
    for r in records:
        place = as_text(r["rec"].get("placeId"))
        if place is not None:
            at = version_time(as_text(r["rec"].get("lastModified")))
            found[r["brand"], place].append(((at is not None, at or dt.datetime.min, r["received_at"], r["key"]), at, r["rec"]))
    return {k: [x[1:] for x in sorted(v, key=lambda x: x[0])] for k, v in found.items()}


def inside(lat, lon):
    return lat is not None and lon is not None and 49.45 <= lat <= 51.55 and 2.5 <= lon <= 6.45


def test_nearest_place_per_brand(spark, data_dir, model):
    points = {k: model.latlon(v[0]["rec"]) for k, v in model.latest().items()}
    points = {k: p for k, p in points.items() if inside(*p)}

    def metres(a, b):
        (p, x), (q, y) = ([math.radians(v) for v in c] for c in (a, b))
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2))

    brands = {b for b, _ in points}
    got = {(r.brand, r.place_id, r.other_brand): r for r in jobs.nearest_place_per_brand(spark, data_dir).collect()}
    assert set(got) == {(b, i, o) for b, i in points for o in brands - {b}}
    for (brand, place, other), row in got.items():
        least = min(metres(points[brand, place], p) for (b, _), p in points.items() if b == other)
        assert abs(row.distance_m - least) < 1e-3
        assert abs(metres(points[brand, place], points[other, row.nearest_place_id]) - least) < 1e-3


def test_opening_calendar(spark, data_dir, model):
    want = {}
    for (brand, place), (record, _) in model.latest().items():
        rec = record["rec"]
        hours = rec.get("placeSearchOpeningHours")
        spans = [(c[0], c[1] if c[1] is not None else c[0]) for c in closures(rec) or [] if c is not None and c[0]]
        for n in range(14):
            day = dt.date(2026, 11, 16) + dt.timedelta(n)
            today = [h for h in hours if isinstance(h, dict) and h.get("day") == DAYS[day.weekday()]] if isinstance(hours, list) else []
            if any(len(a) == len(b) == 10 and a <= str(day) <= b for a, b in spans):
                row = ("temporarily_closed", None, None)
            elif hours == "24/7":
                row = ("open", "00:00", "24:00")
            elif today:
                row = ("open", min(h["opens"] for h in today), max(h["closes"] for h in today))
            else:
                row = ("closed" if isinstance(hours, list) else "unknown", None, None)
            want[brand, place, day] = row
    rows = jobs.opening_calendar(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {(r.brand, r.place_id, r.day): (r.status, r.opens, r.closes) for r in rows} == want


def test_partner_churn_by_month(spark, data_dir, model):
    history = {k: [(at, partner_set(partners(rec))) for at, rec in v if at] for k, v in versions(model.records).items()}
    times = [at for v in history.values() for at, _ in v]
    month, want, before = min(times).replace(day=1, hour=0, minute=0, second=0, microsecond=0), {}, {}
    while month <= max(times):
        after = (month + dt.timedelta(32)).replace(day=1)
        now = defaultdict(int)
        for (brand, _), v in history.items():
            for partner in ([names for at, names in v if at < after] or [set()])[-1]:
                now[brand, partner] += 1
        for key in now.keys() | before.keys():
            if (key in now) != (key in before):
                want[key[0], month.date(), key[1]] = ("gained", now[key]) if key in now else ("lost", before[key])
        month, before = after, dict(now)
    rows = jobs.partner_churn_by_month(spark, data_dir).collect()
    assert {(r.brand, r.month, r.partner): (r.change, r.places) for r in rows} == want and len(rows) == len(want)


def test_place_master_record(spark, data_dir, model):
    from brute import brand_of, line_records

    documents = [{"key": (d["feed_file"], -1, i), "brand": brand_of(d["feed_file"]), "received_at": d["received_at"], "rec": rec}
                 for d in pq.read_table(f"{data_dir}/feed_documents.parquet").to_pylist() if brand_of(d["feed_file"])
                 for i, rec in line_records(d["content"])[1]]
    want = {}
    for key, found in versions(model.records + documents).items():
        newest = [rec for _, rec in reversed(found)]
        first = lambda values, has: next((v for v in values if has(v)), None)
        name = first((r.get("name") for r in newest), lambda v: type(v) is str and v.strip())
        code = first((Model.postal(r) for r in newest), province)
        point = first((Model.latlon(r) for r in newest), lambda p: inside(*p)) or (None, None)
        services = first((r.get("handoverServices") for r in newest), lambda v: isinstance(v, list))
        sold = first((r for r in newest if r.get("sellingPartners") is not None), bool)
        want[key] = (name, code, province(code), *point, None if services is None else sorted(service_keys(services)),
                     None if sold is None else sorted(partner_set(partners(sold))), max((at for at, _ in found if at), default=None), len(found))
    rows = jobs.place_master_record(spark, data_dir).collect()
    assert {(r.brand, r.place_id): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_place_merge_suggestions(spark, data_dir, model):
    from brute import brand_of, line_records

    moved = {(r["feed_file"], r["line_no"]): r for r in pq.read_table(f"{data_dir}/migrated_lines.parquet").to_pylist()}
    records = {r["key"]: r for r in model.records}
    records |= {(*k, i): {"key": (*k, i), "brand": brand_of(k[0]), "received_at": r["received_at"], "rec": rec}
                for k, r in moved.items() if brand_of(k[0]) for i, rec in line_records(r["body"])[1]}
    sites = defaultdict(list)
    for (brand, place), found in versions(records.values()).items():
        address, times = found[-1][1].get("address"), [at for at, _ in found if at]
        street, house = (" ".join((as_text(first_role(address, role)[1]) or "").lower().split()) for role in ("street", "house"))
        code = postal_int(as_text(first_role(address, "postal")[1]))
        if times and code is not None and street and house:
            sites[brand, code, street, house].append((place, min(times), max(times)))
    want = {(site[0], a, b, last, first) for site, found in sites.items() for a, _, last in found for b, first, _ in found if last < first}
    rows = [tuple(r) for r in jobs.place_merge_suggestions(spark, data_dir).collect()]
    assert set(rows) == want and len(rows) == len(want)
