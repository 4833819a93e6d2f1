"""Column expressions that derive location attributes from a parsed record.

All take the record map (see :mod:`storeline.functions.json_text`) or one of
its parsed parts and return a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.config import (
    MASK_TOKEN,
    PROVINCE_RANGES,
    ROLE_PATTERNS,
)

CLOSURE_TYPE = "array<struct<from:string,till:string>>"

# Text forms accepted as a coordinate: a plain decimal number written with a dot, and
# the form that the JSON reader gives very small and very large numbers (1.0E-4).
_DECIMAL = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)|-?[0-9]\.[0-9]+E-?[0-9]+)$"


# --- evaluation helpers ------------------------------------------------------

def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Spark inlines an expression at every place it is used; binding it through
    a one-element ``transform`` keeps an expensive sub-expression (a JSON
    parse, a role lookup) from being evaluated several times per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


# --- record fields -----------------------------------------------------------

def field(rec: Column, name: str) -> Column:
    """Text of a top-level field, NULL when absent or JSON null."""
    return rec.getItem(name)


def has_field(rec: Column, name: str) -> Column:
    return F.array_contains(F.map_keys(rec), F.lit(name))


def selling_partners(rec: Column, parts: Column) -> Column:
    """sellingPartners as an array of strings, from the record map and its typed parts.

    Absent gives ``[]``, JSON null stays NULL, an array gives its elements as
    text (numbers as written, nested values as JSON text), and any other value gives a
    one-element array.
    """
    return (
        F.when(~has_field(rec, "sellingPartners"), F.array().cast("array<string>"))
        .otherwise(F.coalesce(parts["sellingPartners"], F.when(field(rec, "sellingPartners").isNotNull(), F.array(field(rec, "sellingPartners")))))
    )


def temporary_closures(rec: Column, lean: bool = False) -> Column:
    """temporaryClosures as an array of ``{from, till}`` structs.

    Absent gives ``[]`` and JSON null stays NULL.  An array of objects gives
    one struct per object with ``from`` and ``till`` read by name; an array of
    strings gives one struct per string with a NULL ``till``; NULL elements
    stay NULL structs.  Any other value, including a mixed array, gives ``[]``.
    ``lean`` records cannot tell absent from null: both give NULL.
    """
    text = field(rec, "temporaryClosures")
    empty = F.array().cast(CLOSURE_TYPE)

    def obj(e: Column) -> Column:
        return F.when(
            ~F.is_variant_null(e),
            F.struct(
                F.try_variant_get(e, "$.from", "string").alias("from"),
                F.try_variant_get(e, "$.till", "string").alias("till"),
            ),
        )

    def text_elem(e: Column) -> Column:
        return F.when(
            ~F.is_variant_null(e),
            F.struct(F.try_variant_get(e, "$", "string").alias("from"), F.lit(None).cast("string").alias("till")),
        )

    def shape(elems: Column) -> Column:
        kinds = F.transform(elems, lambda e: F.schema_of_variant(e))
        all_objects = F.forall(kinds, lambda k: k.startswith("OBJECT") | (k == "VOID"))
        all_strings = F.forall(kinds, lambda k: (k == "STRING") | (k == "VOID"))
        return (F.when(elems.isNull(), empty)
                .when(all_objects, F.transform(elems, obj))
                .when(all_strings, F.transform(elems, text_elem))
                .otherwise(empty))

    elems = F.when(F.startswith(text, F.lit("[")), F.from_json(text, "array<variant>"))
    absent = F.lit(False) if lean else ~has_field(rec, "temporaryClosures")
    return (
        F.when(absent, empty)
        .when(text.isNull(), F.lit(None).cast(CLOSURE_TYPE))
        .otherwise(let(elems, shape))
    ).cast(CLOSURE_TYPE)


# --- field roles -------------------------------------------------------------

def role_test(name: Column, role: str) -> Column:
    """True when a field name plays ``role`` (case-insensitive substring test)."""
    lowered = F.lower(name)
    test = None
    for fragment in ROLE_PATTERNS[role]:
        hit = F.contains(lowered, F.lit(fragment))
        test = hit if test is None else (test | hit)
    return test


def role_entry(obj: Column, *roles: str) -> Column:
    """The first non-NULL field of ``obj`` playing one of ``roles``, by byte order of names.

    Returns a ``struct<key,value>`` or NULL.
    """
    def plays(e: Column) -> Column:
        test = None
        for role in roles:
            t = role_test(e["key"], role)
            test = t if test is None else (test | t)
        return test & e["value"].isNotNull()

    return F.array_min(F.filter(F.map_entries(obj), plays))


def role_entries(obj: Column, *roles: str) -> Column:
    """All fields of ``obj`` playing one of ``roles``, as an array of ``struct<key,value>``."""
    def plays(e: Column) -> Column:
        test = None
        for role in roles:
            t = role_test(e["key"], role)
            test = t if test is None else (test | t)
        return test

    return F.filter(F.map_entries(obj), plays)


# --- postal code and province ------------------------------------------------

def postal_entry(addr: Column) -> Column:
    return role_entry(addr, "postal")


def postal_code(addr: Column) -> Column:
    """The postal field's text, untouched; NULL when there is none."""
    return postal_entry(addr)["value"]


def postal_int(code: Column) -> Column:
    """Postal code text read as an integer: surrounding spaces, optional '+', ASCII digits; else NULL."""
    return F.regexp_extract(code, r"^ *\+?([0-9]+) *$", 1).try_cast("int")


def is_integer(code: Column) -> Column:
    """Whether a postal code text is an integer of any size."""
    return code.rlike(r"^ *\+?[0-9]+ *$")


def address_key(addr: Column) -> dict[str, Column]:
    """What tells one address from another: postal integer, street and house, whatever their case and spacing."""
    street, house = role_entry(addr, "street")["value"], role_entry(addr, "house")["value"]
    return {
        "postal": postal_int(postal_code(addr)),
        "street": F.lower(F.trim(F.regexp_replace(street, r"(?U)\s+", " "))),
        "house": F.lower(F.regexp_replace(house, r"(?U)^\s+|\s+$", "")),
    }


def _labels_by_hundred() -> list[str | None]:
    """Province label of every hundred from 1000 to 9999 (the ranges are whole hundreds)."""
    labels = []
    for h in range(10, 100):
        hits = [label for lo, hi, label in PROVINCE_RANGES if lo <= h * 100 and h * 100 + 99 <= hi]
        labels.append(hits[0] if hits else None)
    return labels


def province_of(code_int: Column) -> Column:
    """Province label of a postal integer; NULL outside every range (one lookup, no branch chain)."""
    table = F.array(*[F.lit(label).cast("string") for label in _labels_by_hundred()])
    return F.get(table, (code_int / 100).cast("int") - 10)


def province(code: Column) -> Column:
    return province_of(postal_int(code))


# --- coordinates -------------------------------------------------------------

def coordinate(text: Column) -> Column:
    """A coordinate text as a double: a plain decimal number, else NULL."""
    return F.regexp_extract(text, _DECIMAL, 0).try_cast("double")


def lat_entry(geo_obj: Column) -> Column:
    return role_entry(geo_obj, "latitude")


def lon_entry(geo_obj: Column) -> Column:
    return role_entry(geo_obj, "longitude")


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float]) -> Column:
    lat_min, lat_max, lon_min, lon_max = box
    return lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)


# --- services ----------------------------------------------------------------

def service_key(element: Column) -> Column:
    """A handoverServices element trimmed and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(element, r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def service_keys(services: Column) -> Column:
    """Distinct service keys of a services array; empty for NULL or non-arrays."""
    keys = F.filter(F.transform(services, service_key), lambda k: k.isNotNull())
    return F.coalesce(F.array_distinct(keys), F.array().cast("array<string>"))


# --- masking -----------------------------------------------------------------

def mask_value(value: Column) -> Column:
    """'***' for a non-NULL, non-empty value; NULL and '' pass through."""
    return F.when(value.isNull() | (value == ""), value).otherwise(F.lit(MASK_TOKEN))


def masked_fields(addr: Column) -> Column:
    """House and street fields of the address, masked, as a map; NULL without an address.

    Of a field that the address repeats, the first stays.
    """
    def first_of_name(entries: Column) -> Column:
        names = F.transform(entries, lambda e: e["key"])
        return F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)

    entries = let(role_entries(addr, "house", "street"), first_of_name)
    return F.when(
        addr.isNotNull(),
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], mask_value(e["value"])))),
    )


# --- partners ----------------------------------------------------------------

def partner_set(partners: Column) -> Column:
    """Distinct trimmed, non-empty partner texts, case kept."""
    trimmed = F.transform(partners, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    kept = F.filter(trimmed, lambda p: p.isNotNull() & (p != ""))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


# --- time --------------------------------------------------------------------

def version_time(text: Column) -> Column:
    """lastModified as a timestamp, read from the forms the brands send.

    ``yyyy-mm-ddThh:mm:ssZ``, ``yyyy-mm-dd hh:mm:ss`` (UTC) and epoch
    milliseconds; anything else is NULL.  Independent of the session time zone.
    """
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
    plain = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    epoch = text.rlike(r"^-?[0-9]{1,15}$")
    return (
        F.when(iso, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(plain, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(epoch, F.timestamp_millis(text.cast("bigint")))
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC day holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY))


def date_text(text: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; anything else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
