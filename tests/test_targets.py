"""Publishing into folders that the caller names, retention, and folders of raw files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators.ingest import NoRecordsError
from storeline.plans import place_state, retention
from storeline.sources.feeds import feed_lines


def text_rows(df):
    return sorted(map(str, df.collect()))


def test_runs_replace_only_their_brands(spark, data_dir, model):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = jobs.publish_to_target(spark, data_dir, f"{target}/open", f"{target}/closed")
    last = {"clp": "2027-01-01", "okay": "2026-11-01", "dats": "2026-11-01"}
    early = lambda r, limit: str(r["received_at"]) < limit
    want = set()
    for brand in {r["brand"] for r in model.records}:
        own = [r for r in model.records if r["brand"] == brand]
        kept = [r["key"] for r in own if early(r, last.get(brand, "2026-10-01"))]
        want |= {(tier, *key) for tier in ("public", "sensitive") for key in kept}
    got = [tuple(r) for r in rows.select("tier", "feed_file", "line_no", "element").collect()]
    assert set(got) == want and len(got) == len(want)
    assert rows.where("tier = 'public' and address is not null or tier = 'sensitive' and masked is not null").isEmpty()


def test_place_state_merges_new_batches_only(spark, data_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = feed_lines(spark, data_dir)
    place_state.merge_place_state(lines.where("load_batch % 3 != 0"), target)
    merged = text_rows(place_state.merge_place_state(lines, target))
    assert merged == text_rows(jobs.latest_place_state(spark, data_dir))
    snapshots = os.listdir(f"{target}/places/data")
    assert text_rows(jobs.latest_place_state(spark, data_dir, target)) == merged
    assert os.listdir(f"{target}/places/data") == snapshots and len(snapshots) == 2


def test_quarantine_runs_take_each_others_place(spark, data_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = text_rows(jobs.quarantine_bad_lines(spark, data_dir, target))
    assert first and text_rows(jobs.quarantine_bad_lines(spark, data_dir, target)) == first
