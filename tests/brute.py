"""A slow, obviously-correct Python model of the feed rules, used to check the Spark jobs.

It reads the landed tables with pyarrow and applies the rules record by record
with the standard ``json`` module, keeping numbers exactly as written.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

BRAND_RE = re.compile(r"^(clp|okay|spar|dats|cogo)-.*\.json$")
ROLES = {
    "postal": ("postal", "zip", "postcode"),
    "house": ("house", "number"),
    "street": ("street", "road", "avenue", "lane"),
    "latitude": ("lat",),
    "longitude": ("lon", "lng"),
}
RANGES = [
    (1000, 1299, "Brussel"), (1300, 1499, "Waals-Brabant"), (1500, 1999, "Vlaams-Brabant"),
    (2000, 2999, "Antwerpen"), (3000, 3499, "Vlaams-Brabant"), (3500, 3999, "Limburg"),
    (4000, 4999, "Luik"), (5000, 5999, "Namen"), (6000, 6599, "Henegouwen"),
    (6600, 6999, "Luxemburg"), (7000, 7999, "Henegouwen"), (8000, 8999, "West-Vlaanderen"),
    (9000, 9999, "Oost-Vlaanderen"),
]


class Num(str):
    """A JSON number, kept as the text it was written with."""


def loads(text: str):
    return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=Num)


def brand_of(name):
    m = BRAND_RE.match(name) if name is not None else None
    return m.group(1) if m else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def plays(name, role):
    low = name.lower()
    return any(p in low for p in ROLES[role])


def first_role(obj, role):
    if not isinstance(obj, dict):
        return None, None
    for k in sorted(obj, key=lambda s: s.encode("utf-8")):
        if plays(k, role) and obj[k] is not None:
            return k, obj[k]
    return None, None


def province(code):
    if code is None:
        return None
    t = code.strip(" ")
    if not re.fullmatch(r"\+?[0-9]+", t):
        return None
    n = int(t.lstrip("+"))
    for lo, hi, label in RANGES:
        if lo <= n <= hi:
            return label
    return None


def postal_int(code):
    if code is None:
        return None
    t = code.strip(" ")
    return int(t.lstrip("+")) if re.fullmatch(r"\+?[0-9]+", t) else None


def coordinate(v):
    if isinstance(v, Num):
        return float(v)
    if isinstance(v, str) and not isinstance(v, Num) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v):
        return float(v)
    return None


def service_keys(services):
    if not isinstance(services, list):
        return set()
    out = set()
    for e in services:
        if isinstance(e, str):
            k = e.strip().lower()
            if k:
                out.add(k)
    return out


def partners(rec):
    if "sellingPartners" not in rec:
        return []
    v = rec["sellingPartners"]
    if v is None:
        return None
    if isinstance(v, list):
        return [as_text(e) for e in v]
    return [as_text(v)]


def partner_set(ps):
    return {p.strip() for p in (ps or []) if p is not None and p.strip()}


def closures(rec):
    if "temporaryClosures" not in rec:
        return []
    v = rec["temporaryClosures"]
    if v is None:
        return None
    if not isinstance(v, list):
        return []
    if all(e is None or isinstance(e, dict) for e in v):
        return [None if e is None else (as_text(e.get("from")), as_text(e.get("till"))) for e in v]
    if all(e is None or (isinstance(e, str) and not isinstance(e, Num)) for e in v):
        return [None if e is None else (str(e), None) for e in v]
    return []


def version_time(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text):
            return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if re.fullmatch(r"-?\d{1,15}", text):
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    except ValueError:
        return None
    return None


def line_records(body):
    """(status, [(element, record)]) for one body."""
    if body is None:
        return "null", []
    s = body[1:] if body.startswith("﻿") else body
    if s.strip() == "":
        return "blank", []
    try:
        v = loads(s)
    except ValueError:
        return "invalid_json", []
    if isinstance(v, dict):
        return "record", [(0, v)]
    if isinstance(v, list):
        recs = [(i, e) for i, e in enumerate(v) if isinstance(e, dict)]
        return ("record", recs) if recs else ("not_object", [])
    return "not_object", []


class Model:
    def __init__(self, data_dir: str):
        t = pq.read_table(f"{data_dir}/feed_lines.parquet").to_pylist()
        self.lines = {}
        self.rows = t
        for r in t:
            self.lines[(r["feed_file"], r["line_no"])] = r
        self.records = []  # dicts with key, brand, received_at, rec
        self.status = {}
        for key, r in self.lines.items():
            st, recs = line_records(r["body"])
            self.status[key] = st
            b = brand_of(r["feed_file"])
            if b is None:
                continue
            for el, rec in recs:
                self.records.append({"key": (key[0], key[1], el), "brand": b, "received_at": r["received_at"], "rec": rec})

    # record-level derivations
    @staticmethod
    def postal(rec):
        return as_text(first_role(rec.get("address"), "postal")[1])

    @staticmethod
    def latlon(rec):
        g = rec.get("geoCoordinates")
        return coordinate(first_role(g, "latitude")[1]), coordinate(first_role(g, "longitude")[1])

    def latest(self):
        best = {}
        count = Counter()
        for r in self.records:
            pid = as_text(r["rec"].get("placeId"))
            if pid is None:
                continue
            pk = (r["brand"], pid)
            count[pk] += 1
            vt = version_time(as_text(r["rec"].get("lastModified")))
            order = (vt is not None, vt or dt.datetime.min, r["received_at"], r["key"])
            if pk not in best or order > best[pk][0]:
                best[pk] = (order, r)
        return {pk: (v[1], count[pk]) for pk, v in best.items()}

    def by_brand(self):
        c = Counter(r["brand"] for r in self.records)
        return dict(c)

    def province_counts(self):
        c = Counter()
        for r in self.records:
            c[(r["brand"], province(self.postal(r["rec"])) or "Unknown")] += 1
        return dict(c)


def group_count(items):
    d = defaultdict(int)
    for i in items:
        d[i] += 1
    return dict(d)
