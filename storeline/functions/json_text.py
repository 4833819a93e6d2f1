"""Column expressions that turn raw JSON text into records.

A feed line (or a whole document) is parsed into an array of records.
Each record is a ``map<string,string>`` from top-level field name to the
field's text: strings as they are, numbers as written, nested objects and
arrays as JSON text, JSON ``null`` as SQL NULL.  Text alone can't tell an object
or array from a string that looks like one, so the nested fields also come with
their own types, NULL where the JSON value has another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.config import BRAND_FILE_PATTERN

RECORD_TYPE = "map<string,string>"
# The nested fields by their types.
PARTS_TYPE = ("struct<address:map<string,string>,geoCoordinates:map<string,string>,handoverServices:array<string>,"
              "sellingPartners:array<string>,temporaryClosures:array<string>>")
RECORDS_TYPE = f"array<struct<element:int,rec:{RECORD_TYPE},parts:{PARTS_TYPE}>>"

# The fields most jobs read.  Parsing into this struct lets the JSON reader
# skip everything else instead of copying every value into a map.
LEAN_TYPE = ("struct<placeId:string,address:map<string,string>,geoCoordinates:map<string,string>,handoverServices:array<string>,"
             "temporaryClosures:string,lastModified:string>")
LEAN_RECORDS_TYPE = f"array<struct<element:int,rec:{LEAN_TYPE}>>"

# Line status values.
RECORD = "record"
NULL_BODY = "null"
BLANK = "blank"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"

# Only double quotes delimit JSON strings.
_STRICT = {"allowSingleQuotes": "false"}


def file_brand(feed_file: Column) -> Column:
    """Brand code of a feed file name, NULL when the name has no brand."""
    code = F.regexp_extract(feed_file, BRAND_FILE_PATTERN, 1)
    return F.when(code != "", code)


def without_bom(text: Column) -> Column:
    """The text without one leading byte-order mark."""
    return F.when(F.startswith(text, F.lit("﻿")), F.substring(text, 2, 1 << 30)).otherwise(text)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), body), 0)


def _only(text: Column, kind: str) -> Column:
    """The text's one JSON value as ``kind``, NULL when it holds anything but one valid value of that kind.

    Parsed as the only element of an array: text after the value breaks the
    array, or makes it longer.
    """
    return _let(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", _STRICT),
                lambda found: F.when(F.size(found) == 1, F.get(found, 0)))


def _is_value(text: Column) -> Column:
    """Whether the text is one valid JSON value; ``null`` is one."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)) == 1, F.lit(False))


def parse_line(text: Column, lean: bool = False) -> Column:
    """Parse JSON text into ``struct<status, records>``.

    ``records`` holds one ``(element, rec)`` entry per object: element 0 for a
    lone object, the 0-based array position for objects inside an array.
    ``status`` is ``record`` when there is at least one record, otherwise the
    reason the text gives none: ``null``, ``blank``, ``invalid_json`` or
    ``not_object``.  The text is parsed exactly once.  With ``lean`` each
    record is a struct of :data:`LEAN_TYPE` (absent and JSON null both NULL)
    instead of the map of every field and the typed ``parts``.
    """
    empty = F.array().cast(LEAN_RECORDS_TYPE if lean else RECORDS_TYPE)

    def on_body(body: Column) -> Column:
        ends = F.struct(
            F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1).alias("first"),
            F.regexp_extract(body, r"(.)[ \t\r\n]*$", 1).alias("last"),
        )

        def on_ends(e: Column) -> Column:
            first, last = e["first"], e["last"]
            def record(x: Column) -> list[Column]:
                return [_only(x, LEAN_TYPE).alias("rec")] if lean else [_only(x, RECORD_TYPE).alias("rec"), _only(x, PARTS_TYPE).alias("parts")]

            as_object = F.array(F.struct(F.lit(0).alias("element"), *record(body)))
            # As text a string that looks like an object can't be told from one; the VARIANT view knows.
            # There is none if an element repeats a field; then the text decides.
            as_array = _let(F.struct(_only(body, "array<string>").alias("texts"), F.from_json(body, "array<variant>", _STRICT).alias("values")), lambda both: F.transform(
                both["texts"],
                lambda x, i: F.when(
                    F.coalesce(F.startswith(F.schema_of_variant(F.get(both["values"], i)), F.lit("OBJECT")), F.startswith(x, F.lit("{"))),
                    F.struct(i.alias("element"), *record(x))),
            ))
            raw = (F.when((first == "{") & (last == "}"), as_object)
                   .when((first == "[") & (last == "]"), as_array))

            def on_raw(r: Column) -> Column:
                recs = F.filter(r, lambda x: x["rec"].isNotNull())
                status = (
                    F.when(body.rlike(r"(?U)^\s*$"), F.lit(BLANK))
                    .when(first.isin("{", "["),
                          F.when(r.isNull() | (F.size(recs) == 0) & (first == "{"), F.lit(INVALID_JSON))
                          .when(F.size(recs) > 0, F.lit(RECORD))
                          .otherwise(F.lit(NOT_OBJECT)))
                    .when(_is_value(body), F.lit(NOT_OBJECT))
                    .otherwise(F.lit(INVALID_JSON))
                )
                return F.struct(status.alias("status"), F.coalesce(recs, empty).alias("records"))

            return _let(raw, on_raw)

        return _let(ends, on_ends)

    return (F.when(text.isNull(), F.struct(F.lit(NULL_BODY).alias("status"), empty.alias("records")))
            .otherwise(_let(without_bom(text), on_body)))


def parse_columns(text: Column, lean: bool = False) -> Column:
    """Generator yielding the ``status`` and ``records`` columns of :func:`parse_line`.

    Used as ``df.select(..., parse_columns(col))``: the generator is a plan
    barrier, so later filters on ``status`` are not pushed into (and do not
    repeat) the parse.
    """
    return F.inline(F.array(parse_line(text, lean=lean)))


def json_type(value: Column) -> Column:
    """JSON type name (object, array, string, number, boolean, null) of a VARIANT value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
