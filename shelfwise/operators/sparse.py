"""Indicator features in sparse form, for attributes with any number of levels.

The levels are a table of their own, the dictionary, and a row lists only the positions
of the levels it has. Neither a plan nor the driver ever holds one item per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranks import running_total


def _text(df: DataFrame, column: str) -> Column:
    """A level as text; integral numbers are named as integers (``7``, not ``7.0``)."""
    value = F.col(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        return F.when(value == F.floor(value), value.cast("long").cast("string")).otherwise(value.cast("string"))
    return value.cast("string")


def level_dictionary(df: DataFrame, column: str, drop_first: bool = True) -> DataFrame:
    """``value``, ``level`` and ``position`` of a column's distinct non-null values, in order.

    ``level`` is the value's name. The first value gets no position and is left out if
    ``drop_first``: where no other level holds, it does.
    """
    values = df.select(F.col(column).alias("value")).where("value is not null").distinct()
    skipped = int(drop_first)
    placed = running_total(values.withColumn("one", F.lit(1)), [F.col("value")], "one", "before")
    position = (F.col("before") - skipped).cast("int").alias("position")
    return (placed.where(F.col("before") >= skipped)
            .select("value", _text(placed, "value").alias("level"), position))


def sparse_levels(df: DataFrame, key: str, column: str, dictionary: DataFrame) -> DataFrame:
    """One row per key: ``held``, the sorted positions of the levels that its rows have."""
    pairs = df.select(key, F.col(column).alias("value")).distinct()
    return (pairs.join(dictionary.select("value", "position"), "value", "left")
            .groupBy(key).agg(F.array_sort(F.collect_list("position")).alias("held")))


def dense_rows(sparse: DataFrame, key: str, dictionary: DataFrame, size: int | None = None) -> DataFrame:
    """``(key, level, value)`` for every key and level: 1 if the key has the level, else 0.

    ``size`` is the number of levels, where the caller knows it.
    """
    size = dictionary.count() if size is None else size
    places = F.sequence(F.lit(0), F.lit(size - 1)) if size else F.array().cast("array<int>")
    return (sparse.select(key, "held", F.explode(places).alias("position"))
            .join(dictionary.select("position", "level"), "position")
            .select(key, "level", F.array_contains("held", F.col("position")).cast("int").alias("value")))
