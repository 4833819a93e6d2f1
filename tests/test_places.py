"""Place-level jobs (latest version, history, closures, partners) against the brute-force model."""

import datetime as dt
import math
from collections import Counter, defaultdict

from brute import (
    as_text, closures, partner_set, partners, postal_int, province, service_keys, version_time,
)

from storeline import jobs


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_latest_place_state(spark, data_dir, model):
    got = {(r["brand"], r["place_id"]): r for r in rows(jobs.latest_place_state(spark, data_dir))}
    want = model.latest()
    assert set(got) == set(want)
    for pk, (rec, n) in want.items():
        g = got[pk]
        assert (g["source_file"], g["source_line"], g["source_element"]) == rec["key"], pk
        assert g["versions"] == n
        assert g["postal_code"] == model.postal(rec["rec"])
        assert g["province"] == province(model.postal(rec["rec"]))
        assert (g["lat"], g["lon"]) == model.latlon(rec["rec"])
        assert naive(g["version_time"]) == version_time(as_text(rec["rec"].get("lastModified")))


def _versions(model):
    per = defaultdict(list)
    for r in model.records:
        pid = as_text(r["rec"].get("placeId"))
        vt = version_time(as_text(r["rec"].get("lastModified")))
        if pid is None or vt is None:
            continue
        per[(r["brand"], pid)].append(((vt, r["received_at"], r["key"]), r))
    for v in per.values():
        v.sort(key=lambda x: x[0])
    return per


def test_place_version_history(spark, data_dir, model):
    got = {(r["brand"], r["place_id"], r["seq"]): r for r in rows(jobs.place_version_history(spark, data_dir))}
    per = _versions(model)
    assert len(got) == sum(len(v) for v in per.values())
    for pk, vs in per.items():
        for i, (order, r) in enumerate(vs, start=1):
            g = got[(*pk, i)]
            assert (g["feed_file"], g["line_no"], g["element"]) == r["key"]
            assert naive(g["valid_from"]) == order[0]
            nxt = vs[i][0][0] if i < len(vs) else None
            assert naive(g["valid_to"]) == nxt
            assert g["is_current"] == (i == len(vs))


def test_place_change_events(spark, data_dir, model):
    got = {(r["brand"], r["place_id"], r["seq"], r["kind"], r["item"]): r["change"]
           for r in rows(jobs.place_change_events(spark, data_dir))}
    want = {}
    for pk, vs in _versions(model).items():
        for i in range(1, len(vs)):
            prev, cur = vs[i - 1][1]["rec"], vs[i][1]["rec"]
            for kind, f in (("service", lambda r: service_keys(r.get("handoverServices"))),
                            ("partner", lambda r: partner_set(partners(r)))):
                a, b = f(prev), f(cur)
                for item in b - a:
                    want[(*pk, i + 1, kind, item)] = "added"
                for item in a - b:
                    want[(*pk, i + 1, kind, item)] = "removed"
    assert got == want


def test_first_seen(spark, data_dir, model):
    first = {}
    for pk, vs in _versions(model).items():
        first[pk] = vs[0][0][0] if vs else None
    mins = {}
    for pk, vs in _versions(model).items():
        mins[pk] = min(o[0] for o, _ in vs)
    want = Counter((pk[0], t.date()) for pk, t in mins.items())
    got = {(r["brand"], r["day"]): r["new_places"] for r in rows(jobs.first_seen_places_by_day(spark, data_dir))}
    assert got == dict(want)


def test_partner_distribution(spark, data_dir, model):
    want = Counter()
    for (brand, _), (rec, _) in model.latest().items():
        for p in partner_set(partners(rec["rec"])):
            want[(brand, p)] += 1
    got = {(r["brand"], r["partner"]): r["places"] for r in rows(jobs.partner_distribution(spark, data_dir))}
    assert got == dict(want)


def _intervals(model):
    out = {}
    for (brand, pid), (rec, _) in model.latest().items():
        cl = closures(rec["rec"]) or []
        for pos, c in enumerate(cl):
            def d(t):
                try:
                    return dt.date.fromisoformat(t) if t and len(t) == 10 and t[4] == "-" and t[7] == "-" else None
                except ValueError:
                    return None
            f = d(c[0]) if c else None
            till = f if (c is None or c[1] is None) else d(c[1])
            valid = f is not None and till is not None and till >= f
            out[(brand, pid, pos)] = (f, till, valid, (till - f).days + 1 if valid else None)
    return out


def test_closure_intervals_and_days(spark, data_dir, model):
    got = {(r["brand"], r["place_id"], r["position"]): (r["from_date"], r["till_date"], r["valid"], r["days"])
           for r in rows(jobs.closure_intervals(spark, data_dir))}
    want = _intervals(model)
    assert got == want
    days = defaultdict(set)
    for (brand, pid, _), (f, t, valid, _) in want.items():
        if valid:
            for k in range((t - f).days + 1):
                days[(brand, f + dt.timedelta(days=k))].add(pid)
    got_days = {(r["brand"], r["day"]): r["closed_places"] for r in rows(jobs.closed_locations_by_day(spark, data_dir))}
    assert got_days == {k: len(v) for k, v in days.items()}
    day = dt.date(2026, 11, 15)
    status = {(r["brand"], r["place_id"]): r["closed"] for r in rows(jobs.open_status_on_date(spark, data_dir))}
    assert set(status) == set(model.latest())
    for (brand, pid), closed in status.items():
        want_closed = any(v[2] and v[0] <= day <= v[1] for k, v in want.items() if k[:2] == (brand, pid))
        assert closed == want_closed


def test_postal_views(spark, data_dir, model):
    per = defaultdict(set)
    brands = defaultdict(set)
    for (brand, pid), (rec, _) in model.latest().items():
        code = model.postal(rec["rec"])
        if province(code) is None:
            continue
        per[(province(code), postal_int(code))].add((brand, pid))
        brands[postal_int(code)].add(brand)
    got = {(r["province"], r["postal"]): (r["places"], r["rank"]) for r in rows(jobs.top_postal_codes_per_province(spark, data_dir))}
    for (prov, code), (places, rank) in got.items():
        assert places == len(per[(prov, code)])
        assert rank == 1 + sum(1 for (p2, _), v in per.items() if p2 == prov and len(v) > places)
        assert rank <= 3
    overlap = {r["postal"]: r for r in rows(jobs.brand_overlap_by_postal(spark, data_dir))}
    assert set(overlap) == {c for c, b in brands.items() if len(b) >= 2}
    for c, r in overlap.items():
        assert r["brands"] == sorted(brands[c])


def test_geo_grid(spark, data_dir, model):
    want = Counter()
    for (brand, _), (rec, _) in model.latest().items():
        lat, lon = model.latlon(rec["rec"])
        if lat is None or lon is None or not (49.45 <= lat <= 51.55 and 2.50 <= lon <= 6.45):
            continue
        want[(brand, math.floor(lat * 10) / 10, math.floor(lon * 10) / 10)] += 1
    got = {(r["brand"], r["cell_lat"], r["cell_lon"]): r["places"] for r in rows(jobs.geo_grid_density(spark, data_dir))}
    assert got == dict(want)


def test_place_moves(spark, data_dir, model):
    got = {(r["brand"], r["place_id"], r["seq"]): r for r in rows(jobs.place_moves(spark, data_dir))}
    want = {}
    for pk, vs in _versions(model).items():
        for i in range(1, len(vs)):
            a, b = vs[i - 1][1]["rec"], vs[i][1]["rec"]
            if (model.postal(a), *model.latlon(a)) != (model.postal(b), *model.latlon(b)):
                want[(*pk, i + 1)] = (model.postal(a), model.postal(b))
    assert {k: (v["old_postal"], v["new_postal"]) for k, v in got.items()} == want


def test_days_do_not_depend_on_session_time_zone(spark, data_dir):
    def run():
        return (sorted(map(str, jobs.daily_feed_volume(spark, data_dir).collect())),
                sorted(map(str, jobs.first_seen_places_by_day(spark, data_dir).collect())),
                sorted(map(str, jobs.stale_places(spark, data_dir).select("brand", "place_id", "days_behind").collect())))
    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
