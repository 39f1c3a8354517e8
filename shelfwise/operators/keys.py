"""Per-key selection, filters and anti joins.

"First" and "last" rows are chosen with ``min_by`` / ``max_by`` aggregates rather
than a window: the aggregate combines map-side, so a key that holds a large
share of the rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nonempty(column: str | Column) -> Column:
    """True for a non-null, non-empty string."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & (c != "")


def games_only(details: DataFrame, type_column: str = "type") -> DataFrame:
    """Rows whose type is exactly ``game`` (case-sensitive)."""
    return details.where(F.col(type_column) == "game")


def pick_per_key(df: DataFrame, key: str | list[str], order: list[Column],
                 columns: list[str], last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order``.

    ``order`` is compared as a struct, so nulls sort first; rows tied on it are
    interchangeable for the caller.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*order)
    pick = F.max_by(value, ordering) if last else F.min_by(value, ordering)
    return (df.groupBy(*keys).agg(pick.alias("_picked"))
            .select(*keys, *[F.col("_picked")[c].alias(c) for c in columns]))


def first_per_key(df: DataFrame, key: str, order: list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending)."""
    columns = columns or [c for c in df.columns if c != key]
    return pick_per_key(df, key, [F.col(c) for c in order], columns)


def first_game_details(details: DataFrame,
                       columns: list[str] | None = None) -> DataFrame:
    """One details row per game: the earliest collected row typed exactly ``game``."""
    columns = columns or [c for c in details.columns if c != "app_id"]
    out = first_per_key(games_only(details), "app_id", ["collection_date"], columns)
    return out.select("app_id", *columns)


def distinct_ids(df: DataFrame, key: str = "app_id") -> DataFrame:
    """Distinct non-null ids."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def pending(registry: DataFrame, done: DataFrame, key: str = "app_id") -> DataFrame:
    """Registry ids not yet present in an output table (anti join)."""
    return distinct_ids(registry, key).join(done.select(key), key, "left_anti")


def count_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key, nulls and repeats included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
