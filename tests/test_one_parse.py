"""Reports on whole records read the feeds once and remove copies before the data grows; the lines are made up."""

from storeline.operators import ingest


def lines(spark, folder):
    body = '{"placeId":"p","size":1.5,"address":{"street":"A"},"address.street":"B","geoCoordinates":null}'
    rows = [("clp-20261001-1.json", 1, body), ("clp-20261001-1.json", 1, body), ("spar-1.json", 1, '{"address":{"street":7}}')]
    (spark.createDataFrame(rows, "feed_file string, line_no long, body string")
     .selectExpr("*", "timestamp'2026-11-01' as received_at", "1L as load_batch").write.parquet(f"{folder}/lines"))
    return spark.read.parquet(f"{folder}/lines")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_union_of_brands_removes_copies_without_sorting_parsed_records(spark, tmp_path):
    found = ingest.union_brands(lines(spark, tmp_path))
    assert "HashAggregate" in plan(found) and "SortAggregate" not in plan(found)
    values = {(r.feed_file[:3], r.field): r.value for r in found.collect()}
    assert found.count() == len(values) == 10
    assert values["clp", "size"] == "1.5" and values["clp", "placeId"] == '"p"' and values["spa", "size"] is None
