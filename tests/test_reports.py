"""Feed reports against the brute-force model."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from brute import as_text, brand_of, postal_int, province, service_keys, version_time

from storeline import jobs
from storeline.sources.brands import BrandArgumentError, clean_brands


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_feed_quality_report(spark, data_dir, model):
    got = {r["brand"]: r for r in rows(jobs.feed_quality_report(spark, data_dir))}
    want = defaultdict(Counter)
    files = defaultdict(set)
    for (f, _), st in model.status.items():
        b = brand_of(f)
        if b is None:
            continue
        files[b].add(f)
        want[b]["lines"] += 1
        want[b]["bad_lines"] += st != "record"
    for r in model.records:
        c = want[r["brand"]]
        rec = r["rec"]
        code = model.postal(rec)
        lat, lon = model.latlon(rec)
        c["records"] += 1
        c["no_place_id"] += as_text(rec.get("placeId")) is None
        c["missing_postal"] += code is None
        c["unmapped_postal"] += code is not None and province(code) is None
        c["missing_coordinates"] += lat is None or lon is None
        c["no_services"] += not service_keys(rec.get("handoverServices"))
    assert set(got) == set(want)
    for b, c in want.items():
        assert got[b]["files"] == len(files[b])
        for k, v in c.items():
            assert got[b][k] == v, (b, k)


def test_postal_code_issues(spark, data_dir, model):
    want = Counter()
    for r in model.records:
        code = model.postal(r["rec"])
        if province(code) is None:
            want[(r["brand"], code)] += 1
    got = {(r["brand"], r["postal_code"]): (r["records"], r["issue"]) for r in rows(jobs.postal_code_issues(spark, data_dir))}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (_, code), (_, issue) in got.items():
        expect = ("missing" if code is None else "empty" if code.strip(" ") == "" else
                  "not_integer" if postal_int(code) is None else "out_of_range")
        assert issue == expect, code


def test_coordinate_outliers(spark, data_dir, model):
    got = {(r["feed_file"], r["line_no"], r["element"]): r["issue"] for r in rows(jobs.coordinate_outliers(spark, data_dir))}

    def inb(a, o):
        return 49.45 <= a <= 51.55 and 2.50 <= o <= 6.45

    want = {}
    for r in model.records:
        lat, lon = model.latlon(r["rec"])
        if lat is not None and lon is not None and inb(lat, lon):
            continue
        want[r["key"]] = ("missing" if lat is None or lon is None else "zero" if lat == 0 and lon == 0 else
                          "swapped" if inb(lon, lat) else "outside")
    assert got == want


def test_line_level_reports(spark, data_dir, model):
    raw = model.rows
    per_rows = Counter(r["feed_file"] for r in raw)
    per_lines = Counter(f for f, _ in model.lines)
    rep = defaultdict(int)
    seen = defaultdict(set)
    for (f, n), r in sorted(model.lines.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        if r["body"] is None:
            continue
        if r["body"] in seen[f]:
            rep[f] += 1
        seen[f].add(r["body"])
    got = {r["feed_file"]: r for r in rows(jobs.duplicate_line_report(spark, data_dir))}
    want = {f for f in per_lines if per_rows[f] > per_lines[f] or rep[f] > 0}
    assert set(got) == want
    for f in want:
        assert (got[f]["rows"], got[f]["lines"], got[f]["retry_copies"], got[f]["repeated_bodies"]) == \
            (per_rows[f], per_lines[f], per_rows[f] - per_lines[f], rep[f])
    vol = {(r["brand"], r["day"]): r for r in rows(jobs.daily_feed_volume(spark, data_dir))}
    want_vol = defaultdict(lambda: {"files": set(), "lines": 0, "bad_lines": 0, "records": 0})
    recs_per_line = Counter((r["key"][0], r["key"][1]) for r in model.records)
    for (f, n), r in model.lines.items():
        b = brand_of(f)
        if b is None:
            continue
        w = want_vol[(b, r["received_at"].astimezone(dt.timezone.utc).date())]
        w["files"].add(f)
        w["lines"] += 1
        w["bad_lines"] += model.status[(f, n)] != "record"
        w["records"] += recs_per_line[(f, n)]
    assert set(vol) == set(want_vol)
    for k, w in want_vol.items():
        assert (vol[k]["files"], vol[k]["lines"], vol[k]["bad_lines"], vol[k]["records"]) == \
            (len(w["files"]), w["lines"], w["bad_lines"], w["records"])


def test_late_files(spark, data_dir, model):
    got = {r["feed_file"]: r for r in rows(jobs.late_file_report(spark, data_dir))}
    want = {}
    for (f, _), r in model.lines.items():
        m = re.match(r"^[^-]*-([0-9]{8})", f)
        if brand_of(f) is None or not m:
            continue
        try:
            d = dt.datetime.strptime(m.group(1), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        want[f] = (r["received_at"] - d).total_seconds() / 3600
    assert set(got) == set(want)
    for f, lag in want.items():
        assert got[f]["lag_hours"] == pytest.approx(lag)
        assert got[f]["late"] == (lag > 48)


def test_manifest_reconciliation(spark, data_dir):
    files = pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist()
    lines = pq.read_table(f"{data_dir}/feed_lines.parquet", columns=["feed_file", "line_no"]).to_pylist()
    got = {r["feed_file"]: r for r in rows(jobs.manifest_reconciliation(spark, data_dir))}
    landed = defaultdict(set)
    for r in lines:
        landed[r["feed_file"]].add(r["line_no"])
    manifest = {r["feed_file"]: r["declared_records"] for r in files}
    for f, lns in landed.items():
        assert got[f]["landed"] == len(lns)
        if f not in manifest:
            assert got[f]["status"] == "not_announced"
    for f, d in manifest.items():
        assert got[f]["declared"] == d
        if f not in landed and got[f]["landed"] is None:
            assert got[f]["status"] == "not_landed"


def test_stale_places(spark, data_dir, model):
    ref = {}
    for (f, _), r in model.lines.items():
        b = brand_of(f)
        if b:
            d = r["received_at"].astimezone(dt.timezone.utc).date()
            ref[b] = max(ref.get(b, d), d)
    got = {(r["brand"], r["place_id"]): r["days_behind"] for r in rows(jobs.stale_places(spark, data_dir))}
    want = {}
    for pk, (rec, _) in model.latest().items():
        vt = version_time(as_text(rec["rec"].get("lastModified")))
        if vt is None:
            continue
        behind = (ref[pk[0]] - vt.date()).days
        if behind > 30:
            want[pk] = behind
    assert got == want


def test_union_brands_is_complete(spark, data_dir, model):
    got = rows(jobs.union_brands(spark, data_dir))
    names = set()
    for r in model.records:
        names |= set(r["rec"]) - {"brand"}
    assert len(got) == len(model.records) * len(names)
    sample = {(r["feed_file"], r["line_no"], r["element"], r["field"]): r["value"] for r in got}
    for m in model.records[:300]:
        for k in names:
            v = m["rec"].get(k)
            g = sample[(*m["key"], k)]
            if v is None:
                assert g is None
            elif isinstance(v, str) and type(v) is str:
                import json
                assert json.loads(g) == v
            else:
                assert g is not None


def test_brand_argument():
    assert clean_brands(" CLP, 'dats',clp,") == ["clp", "dats"]
    assert clean_brands(["Okay", " spar "]) == ["okay", "spar"]
    assert clean_brands(None) == ["clp", "okay", "spar", "dats", "cogo"]
    for bad in ("", ",, ,", 42, b"clp", "clp,nope", ["clp,dats"], [1]):
        with pytest.raises(BrandArgumentError):
            clean_brands(bad)


def test_select_and_scan(spark, data_dir, model):
    sel = rows(jobs.select_brands(spark, data_dir))
    assert {(r["feed_file"], r["line_no"]) for r in sel} == {k for k in model.lines if brand_of(k[0]) in ("clp", "dats")}
    scan = {r["feed_file"]: r["lines"] for r in rows(jobs.brand_file_scan(spark, data_dir))}
    assert scan == dict(Counter(f for f, _ in model.lines if brand_of(f)))
    tol = {r["feed_file"]: r for r in rows(jobs.tolerant_ingest(spark, data_dir))}
    recs = Counter(r["key"][0] for r in model.records)
    for f, r in tol.items():
        assert r["records"] == recs[f]
        assert r["status"] == ("loaded" if recs[f] else "skipped")
