"""Checked publishing, routing of delivery issues, restated reports and daily summaries, against plain Python."""

import datetime as dt
import glob
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
from brute import as_text, province, service_keys, version_time
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators.restated import weekly
from storeline.operators.routing import route_issues
from storeline.plans import activity


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def naive(at):
    return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else at


def places(model):
    """(brand, place id) to its records as (order, received, province, services)."""
    out = defaultdict(list)
    for r in model.records:
        place = as_text(r["rec"].get("placeId"))
        if place is not None:
            out[r["brand"], place].append((version_time(as_text(r["rec"].get("lastModified"))), naive(r["received_at"]), r["key"],
                                           province(model.postal(r["rec"])), sorted(set(service_keys(r["rec"].get("handoverServices"))))))
    return out


def test_issues_go_to_the_team_that_covers_the_file(spark, data_dir):
    target = folder()
    found = {r.feed_file: tuple(r)[1:] for r in jobs.route_delivery_issues(spark, data_dir, f"{target}/lists").collect()}
    issues = {r.feed_file: r.status for r in jobs.manifest_reconciliation(spark, data_dir).where("status != 'ok'").collect()}
    teams = pq.read_table(f"{data_dir}/sender_teams.parquet").to_pylist()
    want = {}
    for name, status in issues.items():
        parts, best = re.fullmatch(r"([A-Za-z]+)[-_](\d{8})-(?:doc)?(\d+)\.json(?:\.tmp)?", name), None
        try:
            day = dt.datetime.strptime(parts[2], "%Y%m%d").date() if parts else None
        except ValueError:
            day = None
        for t in teams if day else []:
            if None in (t["brand"], t["first_number"], t["last_number"], t["valid_from"]) or t["brand"].strip().lower() != parts[1].lower():
                continue
            if t["first_number"] <= int(parts[3]) <= t["last_number"] and t["valid_from"] <= day and (t["valid_to"] is None or day <= t["valid_to"]):
                best = max(best or t, t, key=lambda x: (x["valid_from"], x["assignment_id"]))
        want[name] = (status, *((best[c] for c in ("assignment_id", "region", "team", "contact")) if best else [None] * 4))
    assert found == want
    assert len(glob.glob(f"{target}/lists/teams/list=*")) == len({w[3] for w in want.values()} - {None})


def test_ranges_of_any_size_cover_their_ends(spark):
    spans = [(0, 0), (7, 8), (5, 4), (0, 2**62), (100, 163), (None, 9), (-5, 3)]
    teams = spark.createDataFrame([(i, " Clp ", "r", a, b, dt.date(2026, 1, i + 1), None, f"t{i}", None) for i, (a, b) in enumerate(spans)],
                                  "assignment_id long, brand string, region string, first_number long, last_number long, valid_from date, "
                                  "valid_to date, team string, contact string")
    numbers = [0, 3, 4, 7, 8, 99, 100, 163, 164, 2**62, 2**63 + 1]
    issues = spark.createDataFrame([(f"CLP_20261001-doc{n}.json.tmp", "mismatch") for n in numbers] + [("x", "y")], "feed_file string, status string")
    found = {r.feed_file: r.assignment_id for r in route_issues(issues, teams).collect()}
    best = lambda n: max((i for i, (a, b) in enumerate(spans) if a is not None and a <= n <= b), default=None)
    assert found == {f"CLP_20261001-doc{n}.json.tmp": best(n) for n in numbers} | {"x": None}


def test_late_records_restate_reports(spark, data_dir, model):
    found = {(r.report_time, r.brand, r.place_id): tuple(r)[3:] for r in jobs.restated_places(spark, data_dir).collect()}
    want = {}
    for place, recs in places(model).items():
        for text in weekly():
            at = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
            known = [r for r in recs if r[0] and r[0] < at]
            if known:
                now, then = max(known), max((r for r in known if r[1] < at), default=None)
                if then is None or then[3:] != now[3:]:
                    want[at, *place] = (then is not None, then and then[3], now[3], then and then[4], now[4])
    assert found == want


def test_daily_summaries_estimate_every_period(spark, data_dir, model):
    target = folder()
    found = {(r.brand, r.day): r.active_places for r in jobs.active_places_by_day(spark, data_dir, target).collect()}
    seen = defaultdict(set)
    for (brand, place), recs in places(model).items():
        for r in recs:
            seen[brand, r[1].date()].add(place)
    days = defaultdict(list)
    for brand, day in seen:
        days[brand].append(day)
    want = {}
    for brand, own in days.items():
        for i in range((max(own) - min(own)).days + 1):
            day = min(own) + dt.timedelta(i)
            want[brand, day] = len(set().union(*(seen.get((brand, day - dt.timedelta(k)), ()) for k in range(28))))
    assert found.keys() == want.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_new_days_are_added_and_stored_ones_stay(spark, data_dir):
    lines, target = jobs.feed_lines(spark, data_dir), f"{folder()}/days"
    limit = F.lit("2026-10-20T00:00:00Z").cast("timestamp")
    activity.add_daily_summaries(lines.where(F.col("received_at") < limit), target)
    files = {*glob.glob(f"{target}/day=*/*.parquet")}
    early = {tuple(r) for r in activity.active_places(activity.stored_summaries(spark, target)).collect()}
    activity.add_daily_summaries(lines, target)
    assert files < {*glob.glob(f"{target}/day=*/*.parquet")}
    assert early <= {tuple(r) for r in activity.active_places(activity.stored_summaries(spark, target)).collect()}
