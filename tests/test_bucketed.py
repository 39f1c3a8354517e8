"""The feature table from bucketed tables: the same rows, without any shuffle."""

from __future__ import annotations

import re

from shelfwise.operators.features import master_table
from shelfwise.plans.common import catalogue
from shelfwise.sources.bucketed import read_bucketed, write_bucketed

NAMES = ["details", "reviews", "dlc", "genres", "tags", "categories", "achievements", "prices"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_of_bucketed_tables_moves_no_row(spark, small):
    plain = catalogue(spark, small, *NAMES)
    spark.sql("create database if not exists by_app")
    write_bucketed(plain, "by_app", 3)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = master_table(read_bucketed(spark, "by_app", *NAMES)).frame
        moved = master_table(plain).frame
        assert not re.search("Exchange|Broadcast", _plan(stored))
        assert _plan(moved).count("Exchange") >= len(NAMES)
        assert stored.exceptAll(moved).isEmpty() and moved.exceptAll(stored).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        for name in NAMES:
            spark.sql(f"drop table by_app.{name}")
