"""Sparse indicators on made-up rows, few levels and very many."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.labels import multi_hot_long, one_hot_long
from shelfwise.operators.sparse import level_dictionary, sparse_levels


def test_every_key_has_a_row_per_level_but_the_first(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (2, None), (3, "c"), (3, ""), (4, "a")]
    df = spark.createDataFrame(rows, "app_id long, v string")
    got = {(r["app_id"], r["level"]): r["value"] for r in one_hot_long(df, "app_id", "v").collect()}
    assert got == {(k, level): int((k, level) in rows) for k in (1, 2, 3, 4) for level in "abc"}
    assert one_hot_long(df.where("v = 'a'"), "app_id", "v").count() == 0
    assert one_hot_long(df.limit(0), "app_id", "v").count() == 0
    top = {(r["app_id"], r["level"]) for r in multi_hot_long(df, "app_id", "v", 2).where("value = 1").collect()}
    # The top two are b and a; c, null and empty count as Other, which sorts first.
    assert top == {(1, "a"), (1, "b"), (4, "a")}


def test_numbers_keep_their_order_and_are_named_as_integers(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 9.0), (3, 2.5), (4, 100.0)], "app_id long, v double")
    levels = level_dictionary(df, "v", drop_first=False).orderBy("position").collect()
    assert [(r["level"], r["position"]) for r in levels] == [("2.5", 0), ("9", 1), ("10", 2), ("100", 3)]


def test_a_hundred_thousand_levels(spark):
    df = spark.range(100_000).select(F.col("id").alias("app_id"), F.format_string("v%06d", "id").alias("v"))
    df = df.union(df.select("app_id", F.lit("v000007")))
    levels = level_dictionary(df, "v")
    held = sparse_levels(df, "app_id", "v", levels)
    assert held.where(F.size("held") == 2).count() == 100_000 - 2
    assert [r["held"] for r in held.where("app_id in (0, 7, 99999)").orderBy("app_id").collect()] == [
        [6], [6], [6, 99_998]]
