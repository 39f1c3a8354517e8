"""Declarative record validation compiled to Column expressions.

A record spec lists fields with a JSON key, a type, and what happens when the
key is absent (a default, or an error) or holds an explicit null (allowed for
optional fields, an error otherwise). Extra keys are ignored. Validation runs
inside the JVM, per row or per list element, and yields the typed values plus
``ok`` and a ``reason`` naming the failing fields.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json as J

SQL_TYPES = {"long": "bigint", "string": "string", "boolean": "boolean", "double": "double"}
_MISSING = object()


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    key: str | None = None
    default: Any = _MISSING      # value for an absent key; _MISSING makes it required
    nullable: bool = False       # whether an explicit null is accepted
    strict: bool = False         # integers: accept JSON integers only

    @property
    def json_key(self) -> str:
        return self.key or self.name


def read_value(v: Column, field: Field, k: Column | None = None) -> Column:
    """Validate one JSON value against a field: struct(ok, value).

    ``k`` is the value's JSON kind when already computed (see :func:`json.kind`).
    """
    sql_type = SQL_TYPES[field.type]
    reader = J.read_strict_long if (field.type == "long" and field.strict) else J.READERS[field.type]
    k = J.kind(v) if k is None else k
    typed = reader(v, k)
    absent_ok = F.lit(field.default is not _MISSING)
    default = (F.lit(None) if field.default is _MISSING or field.default is None
               else F.lit(field.default)).cast(sql_type)
    ok = (F.when(k == "absent", absent_ok)
          .when(k == "null", F.lit(field.nullable))
          .otherwise(typed["ok"]))
    value = (F.when(k == "absent", default)
             .when(k == "null", F.lit(None).cast(sql_type))
             .otherwise(typed["value"]))
    return F.struct(ok.alias("ok"), value.alias("value"))


def validate_frame(df: DataFrame, source: str, fields: list[Field], prefix: str,
                   scalar: bool = False) -> DataFrame:
    """Validate the JSON value in column ``source`` of every row.

    With ``scalar=False`` the value must be an object and each field is read
    from its key; with ``scalar=True`` the value itself is the one field (a SQL
    null counts as a JSON null). Adds ``<prefix>ok``, ``<prefix>reason`` (null
    when ok) and ``<prefix><field>`` per field.

    The work is split into narrow steps (raw values, their kinds, typed reads,
    totals) that refer to earlier results by column and are computed once, so every
    JSON value is inspected once per row and the expressions stay small.
    """
    tmp = f"_{prefix}"

    def step(name: str, values: dict[str, Column]) -> Column:
        return J.once(F.struct(*[v.alias(k) for k, v in values.items()])).alias(f"{tmp}{name}")

    if scalar:
        null = F.parse_json(F.lit("null"))
        raws = {fields[0].name: F.coalesce(F.col(source), null)}
    else:
        raws = {f.name: F.try_variant_get(F.col(source), f"$.{f.json_key}", "variant") for f in fields}
    whole = F.lit(True) if scalar else J.is_object(F.col(source))
    out = df.select("*", step("raw", raws), whole.alias(f"{tmp}obj"))
    out = out.select("*", step("k", {f.name: J.kind(F.col(f"{tmp}raw.{f.name}")) for f in fields}))
    out = out.select("*", step("c", {f.name: read_value(F.col(f"{tmp}raw.{f.name}"), f, F.col(f"{tmp}k.{f.name}"))
                                     for f in fields}))
    all_ok = F.col(f"{tmp}obj")
    for f in fields:
        all_ok = all_ok & F.col(f"{tmp}c.{f.name}.ok")
    bad = F.concat_ws(",", *[F.when(~F.col(f"{tmp}c.{f.name}.ok"), F.lit(f"bad {f.name}"))
                             for f in fields])
    bad = F.when(~F.col(f"{tmp}obj"), F.lit("not an object")).otherwise(bad)
    out = out.withColumns({
        f"{prefix}ok": all_ok,
        f"{prefix}reason": F.when(~all_ok, bad),
        **{f"{prefix}{f.name}": F.col(f"{tmp}c.{f.name}.value") for f in fields}})
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])
