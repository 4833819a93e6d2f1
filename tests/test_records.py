"""Record-level jobs against the brute-force model of the feed rules."""

from collections import Counter

import pytest
from brute import as_text, closures, first_role, partners, province, service_keys

from storeline import jobs


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_total_and_by_brand(spark, data_dir, model):
    assert jobs.total_records(spark, data_dir).first()["records"] == len(model.records)
    got = {r["brand"]: r["records"] for r in rows(jobs.records_by_brand(spark, data_dir))}
    assert got == model.by_brand()


def test_brand_province_counts(spark, data_dir, model):
    got = {(r["brand"], r["province"]): r["records"] for r in rows(jobs.brand_province_counts(spark, data_dir))}
    assert got == model.province_counts()
    dist = {r["province"]: r["records"] for r in rows(jobs.province_distribution(spark, data_dir))}
    want = Counter()
    for (_, p), n in model.province_counts().items():
        want[p] += n
    assert dist == dict(want)


def test_missing_counts(spark, data_dir, model):
    miss_postal = sum(1 for r in model.records if model.postal(r["rec"]) is None)
    assert jobs.missing_postal_count(spark, data_dir).first()["missing"] == miss_postal
    miss_coord = sum(1 for r in model.records if None in model.latlon(r["rec"]))
    assert jobs.missing_coordinates_count(spark, data_dir).first()["missing"] == miss_coord


def test_postal_and_coordinates_per_record(spark, data_dir, model):
    got = {(r["feed_file"], r["line_no"], r["element"]): r for r in rows(jobs.extract_postal_code(spark, data_dir))}
    assert len(got) == len(model.records)
    for m in model.records:
        field, value = first_role(m["rec"].get("address"), "postal")
        assert got[m["key"]]["postal_field"] == field
        assert got[m["key"]]["postal_code"] == as_text(value)
    coords = {(r["feed_file"], r["line_no"], r["element"]): r for r in rows(jobs.extract_coordinates(spark, data_dir))}
    for m in model.records:
        lat, lon = model.latlon(m["rec"])
        assert (coords[m["key"]]["lat"], coords[m["key"]]["lon"]) == (lat, lon), m["key"]


def test_partners_and_closures(spark, data_dir, model):
    sp = {(r["feed_file"], r["line_no"], r["element"]): r["selling_partners"]
          for r in rows(jobs.normalize_selling_partners(spark, data_dir))}
    tc = {(r["feed_file"], r["line_no"], r["element"]): r["temporary_closures"]
          for r in rows(jobs.normalize_temporary_closures(spark, data_dir))}
    for m in model.records:
        assert sp[m["key"]] == partners(m["rec"]), m["key"]
        want = closures(m["rec"])
        got = tc[m["key"]]
        got = None if got is None else [None if c is None else (c["from"], c["till"]) for c in got]
        assert got == want, (m["key"], m["rec"].get("temporaryClosures"))


def test_map_province(spark, data_dir, model):
    want = Counter(model.postal(r["rec"]) for r in model.records)
    want.pop(None, None)
    got = {r["postal_code"]: (r["province"], r["records"]) for r in rows(jobs.map_province(spark, data_dir))}
    assert {k: v[1] for k, v in got.items()} == dict(want)
    for code, (prov, _) in got.items():
        assert prov == province(code), code


@pytest.mark.parametrize("code,label", [
    (" 1000 ", "Brussel"), ("+1000", "Brussel"), ("01000", "Brussel"), ("1299", "Brussel"),
    ("", None), ("B-1000", None), ("1000.0", None), ("999", None), ("10000", None), ("١٠٠٠", None),
    ("3499", "Vlaams-Brabant"), ("6600", "Luxemburg"), ("9999", "Oost-Vlaanderen"),
])
def test_province_rule(spark, code, label):
    from pyspark.sql import functions as F

    from storeline.functions import fields as fx

    got = spark.createDataFrame([(code,)], "c string").select(fx.province(F.col("c"))).first()[0]
    assert got == label


def test_services(spark, data_dir, model):
    want = Counter()
    for m in model.records:
        for k in service_keys(m["rec"].get("handoverServices")):
            want[(m["brand"], k)] += 1
    got = {(r["brand"], r["service"]): r["records"] for r in rows(jobs.service_distribution(spark, data_dir))}
    assert got == dict(want)
    vocab = {r["service"]: r for r in rows(jobs.service_vocabulary(spark, data_dir))}
    assert set(vocab) == {k for _, k in want}
    for k, r in vocab.items():
        assert r["records"] == sum(n for (_, kk), n in want.items() if kk == k)
        assert r["spellings"] == sorted(r["spellings"])


def test_one_hot_is_dense_and_exact(spark, data_dir, model):
    got = rows(jobs.one_hot_services(spark, data_dir))
    vocab = set()
    for m in model.records:
        vocab |= service_keys(m["rec"].get("handoverServices"))
    assert len(got) == len(model.records) * len(vocab)
    flags = {(r["feed_file"], r["line_no"], r["element"], r["service"]): r["flag"] for r in got}
    for m in model.records[:500]:
        keys = service_keys(m["rec"].get("handoverServices"))
        for k in vocab:
            assert flags[(*m["key"], k)] == (1 if k in keys else 0)


def test_mask_address(spark, data_dir, model):
    got = {(r["feed_file"], r["line_no"], r["element"], r["field"]): r["masked"] for r in rows(jobs.mask_address(spark, data_dir))}
    want = {}
    for m in model.records:
        addr = m["rec"].get("address")
        if not isinstance(addr, dict):
            continue
        for k, v in addr.items():
            if any(p in k.lower() for p in ("house", "number", "street", "road", "avenue", "lane")):
                t = as_text(v)
                want[(*m["key"], k)] = t if t in (None, "") else "***"
    assert got == want


def test_line_status(spark, data_dir, model):
    q = {(r["feed_file"], r["line_no"]): r["reason"] for r in rows(jobs.quarantine_bad_lines(spark, data_dir))}
    want = {k: s for k, s in model.status.items() if s != "record"}
    assert q == want
    scan = rows(jobs.json_scan(spark, data_dir))
    n_bad = sum(1 for s in model.status.values() if s in ("invalid_json", "not_object"))
    all_records = sum(1 for k, s in model.status.items() if s == "record")
    assert sum(1 for r in scan if r["corrupt"] is not None) == n_bad
    assert sum(1 for r in scan if r["corrupt"] is None) >= all_records


def test_tag_brand_and_dropped_fields(spark, data_dir, model):
    tags = {(r["feed_file"], r["line_no"], r["element"]): r["brand"] for r in rows(jobs.tag_brand(spark, data_dir))}
    assert tags == {m["key"]: m["brand"] for m in model.records}
    kept = {(r["feed_file"], r["line_no"], r["element"]): r["fields"] for r in rows(jobs.drop_unwanted_columns(spark, data_dir))}
    for m in model.records:
        assert kept[m["key"]] == sorted(k for k in m["rec"] if k != "placeSearchOpeningHours")
