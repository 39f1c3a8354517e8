"""Column helpers over JSON parsed to Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json`` (invalid JSON becomes null) and
navigated with ``try_variant_get``. The helpers below give the JSON kind of a
value and typed, validated reads that follow a lenient schema-validation model:
an integer field accepts integers, integral numbers and integral text; a string
field accepts only strings; a boolean field accepts booleans and 0 / 1.
Each typed read returns a struct ``(ok, value)`` so callers can tell an absent
key, an explicit null and a wrong type apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Integral text: optional sign, digits, optionally a zero fraction ("12.0").
INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse(body: Column | str) -> Column:
    """Parse JSON text to a variant; null for invalid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def once(value: Column) -> Column:
    """A column whose value is computed once per row, whatever later steps make of it.

    A filter on an ordinary column moves below it and repeats its expression for every
    use, which for parsed bodies means parsing them again. It cannot move below ``explode``.
    """
    return F.explode(F.array(value))


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path; SQL null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


# JSON kind of each leading word of ``schema_of_variant``; other numeric
# types (DOUBLE, FLOAT, DECIMAL) fall through to "number".
_KIND_OF_SCHEMA = {"VOID": "null", "OBJECT": "object", "ARRAY": "array", "STRING": "string",
                   "BOOLEAN": "boolean", **{t: "integer" for t in INTEGER_TYPES}}


def kind(v: Column) -> Column:
    """JSON kind: absent, null, object, array, string, boolean, integer or number.

    One ``schema_of_variant`` call and a map lookup, so the expression stays
    small when it is nested in typed reads.
    """
    lookup = F.expr(f"map({', '.join(f"'{x}'" for pair in _KIND_OF_SCHEMA.items() for x in pair)})")
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.coalesce(lookup[head], F.when(v.isNotNull(), F.lit("number")), F.lit("absent"))


def is_object(v: Column) -> Column:
    # Only an object can be read as a struct; its schema would take a walk through all of it.
    return F.try_variant_get(v, "$", "struct<any:variant>").isNotNull()


def as_map(v: Column) -> Column:
    """An object as ``map<string, variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A list as ``array<variant>``; any other present value becomes a one-element list."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(arr.isNotNull(), arr).otherwise(F.array(v))


def truthy(v: Column, k: Column | None = None) -> Column:
    """JSON truthiness: true, a nonzero number, non-empty text, list or object."""
    k = kind(v) if k is None else k
    return (F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double") != 0)
            .when(k == "string", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(k == "array", F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(k == "object", F.size(F.map_keys(as_map(v))) > 0)
            .otherwise(F.lit(False)))


def _checked(ok: Column, value: Column) -> Column:
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"),
                    F.when(F.coalesce(ok, F.lit(False)), value).alias("value"))


def read_long(v: Column, k: Column | None = None) -> Column:
    """Lenient integer: integers, integral numbers and integral text."""
    k = kind(v) if k is None else k
    text = F.try_variant_get(v, "$", "string")
    dbl = F.try_variant_get(v, "$", "double")
    ok = (F.when(k == "integer", F.lit(True))
          .when(k == "number", dbl == F.floor(dbl))
          .when(k == "string", text.rlike(INTEGRAL_TEXT))
          .otherwise(F.lit(False)))
    value = (F.when(k == "integer", F.try_variant_get(v, "$", "bigint"))
             .when(k == "number", F.try_variant_get(v, "$", "decimal(38,0)").cast("bigint"))
             .when(k == "string", F.trim(text).try_cast("decimal(38,6)").try_cast("bigint")))
    return _checked(ok & value.isNotNull(), value)


def read_strict_long(v: Column, k: Column | None = None) -> Column:
    """Integer only when the JSON value is an integer."""
    k = kind(v) if k is None else k
    return _checked(k == "integer", F.try_variant_get(v, "$", "bigint"))


def read_string(v: Column, k: Column | None = None) -> Column:
    """Text only when the JSON value is a string."""
    k = kind(v) if k is None else k
    return _checked(k == "string", F.try_variant_get(v, "$", "string"))


def read_boolean(v: Column, k: Column | None = None) -> Column:
    """Boolean from true / false, or from the integers 0 and 1."""
    k = kind(v) if k is None else k
    num = F.try_variant_get(v, "$", "double")
    ok = (F.when(k == "boolean", F.lit(True))
          .when(k == "integer", num.isin(0.0, 1.0))
          .otherwise(F.lit(False)))
    value = (F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
             .when(k == "integer", num == 1.0))
    return _checked(ok, value)


def read_double(v: Column, k: Column | None = None) -> Column:
    """Number from a JSON number or numeric text."""
    k = kind(v) if k is None else k
    text = F.try_variant_get(v, "$", "string")
    ok = (F.when(k.isin("integer", "number"), F.lit(True))
          .when(k == "string", text.rlike(NUMERIC_TEXT))
          .otherwise(F.lit(False)))
    value = (F.when(k.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
             .when(k == "string", F.trim(text).try_cast("double")))
    return _checked(ok & value.isNotNull(), value)


def text_of(v: Column) -> Column:
    """A scalar as text (numbers as their JSON text); null for null or absent."""
    return F.try_variant_get(v, "$", "string")


READERS = {
    "long": read_long,
    "string": read_string,
    "boolean": read_boolean,
    "double": read_double,
}
