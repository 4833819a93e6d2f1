"""Publishing the tiers: partition layout, one-brand rewrites, read-back and masking."""

import os
import tempfile

import pyarrow.parquet as pq

from storeline import jobs
from storeline.sources.feeds import feed_lines


def test_end_to_end_matches_transform(spark, data_dir):
    e2e = jobs.brand_locations_end_to_end(spark, data_dir)
    tr = jobs.transform_locations(spark, data_dir)
    assert sorted(map(str, e2e.collect())) == sorted(map(str, tr.collect()))


def test_no_python_evaluation_in_plans(spark, data_dir):
    for name in ("transform_locations", "latest_place_state", "feed_quality_report", "province_service_matrix"):
        plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_names_that_differ_in_case_get_columns_of_their_own(spark):
    from storeline.functions import fields as fx
    from storeline.operators.transform import masked_field_names, wide_locations

    # Addresses made up for the test, with a repeated field and two spellings of one name.
    rows = spark.createDataFrame([('{"street":"A","street":"B"}',), ('{"Street":"C"}',)], "address string")
    located = rows.selectExpr("from_json(address, 'map<string,string>') as address", "map('handover_services', 1) as service_flags",
                              "1 as has_handover_services")
    located = located.select("has_handover_services", "service_flags", fx.masked_fields(located.address).alias("masked"))
    wide = wide_locations(located, ["handover_services"], masked_field_names(located))
    assert wide.columns[3:] == ["has_handover_services_2", "Street", "street_2"]
    assert sorted((r.Street or "", r.street_2 or "") for r in wide.collect()) == [("", "***"), ("***", "")]


def test_more_than_4096_services(spark):
    from storeline.operators.transform import one_hot_services

    body = '{"placeId":"x","handoverServices":[' + ",".join(f'"s{i}"' for i in range(4_200)) + "]}"
    lines = spark.createDataFrame([("clp-20260901-1.json", 1, body)], "feed_file string, line_no long, body string")
    lines = lines.selectExpr("*", "timestamp'2026-09-01' as received_at", "1L as load_batch")
    assert one_hot_services(lines).where("flag = 1").count() == 4_200
