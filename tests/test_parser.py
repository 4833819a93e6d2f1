import pytest

from storeline.functions.json_text import parse_columns
from storeline.operators import ingest, transform


@pytest.mark.parametrize("lean", [False, True])
def test_one_valid_object_and_nothing_else_makes_a_record(spark, lean):
    # Lines made up for the test, broken ones included.
    lines = {
        '{"placeId":"x"}': "record", ' {"a":{"b":[1]}} ': "record", '[{"a":1},{"b":2}]': "record", "[]": "not_object",
        '"' + "x" * 30_000 + '"': "not_object", '"' + '\\\\' * 20_000 + '"': "not_object", "12.5": "not_object", "null": "not_object",
        "{'placeId':'x'}": "invalid_json", '{"a":1}{"b":2}': "invalid_json", '{"a":1} xyz}': "invalid_json", '{"a":1': "invalid_json",
        '["{\\"placeId\\":\\"x\\"}"]': "not_object", "1,2": "invalid_json", "xyz": "invalid_json", "": "blank",
    }
    rows = spark.createDataFrame([(line,) for line in lines], "body string")
    found = {r.body: r.status for r in rows.select("body", parse_columns(rows.body, lean=lean)).collect()}
    assert {k[:40]: v for k, v in found.items()} == {k[:40]: v for k, v in lines.items()}


@pytest.fixture
def typed_lines(spark):
    """Lines made up for the test, whose strings look like other JSON values."""
    bodies = [
        '[{"a":1},{"b":1,"b":2}]',
        '{"sellingPartners":"[1,2]","address":"{\\"postal\\":1000}","geoCoordinates":"{\\"lat\\":50,\\"lon\\":4}","handoverServices":"[\\"x\\"]"}',
        '{"sellingPartners":[1,2.0,"x"],"address":{"postal":1000},"geoCoordinates":{"lat":"5.08e1","lon":4.5},"handoverServices":["x"]}',
        '{"sellingPartners":7,"geoCoordinates":{"lat":5.08e1,"lon":"4.5"}}',
    ]
    return spark.createDataFrame([("clp-1.json", i, b) for i, b in enumerate(bodies)], "feed_file string, line_no long, body string").selectExpr(
        "*", "timestamp'2026-10-01' as received_at", "1L as load_batch")


def test_each_array_element_is_judged_alone(typed_lines):
    rows = ingest.json_scan(typed_lines.where("line_no = 0")).orderBy("element").collect()
    assert [(r.element, sorted(set(r.fields)), r.corrupt) for r in rows] == [(0, ["a"], None), (1, ["b"], None)]


def test_strings_are_never_read_as_other_values(typed_lines):
    lines = typed_lines.where("line_no > 0")
    values = lambda df, *names: [tuple(r[n] for n in names) for r in df.orderBy("line_no").collect()]
    assert values(ingest.normalize_selling_partners(lines), "selling_partners") == [(["[1,2]"],), (["1", "2.0", "x"],), (["7"],)]
    assert values(transform.extract_postal_code(lines), "postal_code") == [(None,), ("1000",), (None,)]
    assert values(transform.extract_coordinates(lines), "lat", "lon") == [(None, None), (None, 4.5), (50.8, 4.5)]
    assert values(transform.service_vocabulary(lines).withColumn("line_no", transform.F.lit(0)), "service", "records") == [("x", 1)]


def test_each_skipped_file_is_logged(typed_lines, caplog):
    bad = typed_lines.where("line_no = 0").selectExpr("explode(array('clp-8.json', 'okay-9.json')) as feed_file", "line_no", "'[1' as body", "received_at", "load_batch")
    rows = ingest.tolerant_ingest(typed_lines.unionByName(bad)).collect()
    assert {r.feed_file: r.status for r in rows} == {"clp-1.json": "loaded", "clp-8.json": "skipped", "okay-9.json": "skipped"}
    assert sorted(r.args[0] for r in caplog.records if "skipped" in r.msg) == ["clp-8.json", "okay-9.json"]
