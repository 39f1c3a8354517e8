"""Approximate apps per label, kept up to date from newly ingested rows only.

Every ingest run gets one small sketch per genre, tag and category. Sketches merge without
counting an app twice, so a count over the whole history reads sketches, never its rows.
An app whose labels are replaced by those of a late, earlier response stays counted for
both; such apps are rare, and sketches made anew in another warehouse leave them out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.keys import nonempty
from shelfwise.operators.labels import LABEL_SOURCES
from shelfwise.plans.ingest import Warehouse

# 2^12 registers: counts are within 5 % in 99 of 100 cases, and nearly exact below a thousand.
PRECISION = 12


def update(wh: Warehouse) -> None:
    """Sketch the labels of all finished runs that have no sketches yet."""
    finished = wh.runs("details").union(wh.runs("tags")).distinct()
    new = finished.join(wh.rows("label_sketches").select("run").distinct(), "run", "left_anti")
    labels = reduce(DataFrame.unionByName, [
        wh.rows(table).where(nonempty(column)).select("run", "app_id", F.lit(source).alias("source"),
                                                      F.col(column).alias("label"))
        for source, table, column, _, _ in LABEL_SOURCES])
    wh.append_rows("label_sketches", labels.join(new, "run", "left_semi").groupBy("source", "label", "run").agg(
        F.hll_sketch_agg("app_id", F.lit(PRECISION)).alias("sketch")))


def label_app_counts(wh: Warehouse) -> DataFrame:
    """``source``, ``label`` and ``apps_approx`` over all sketched runs."""
    return wh.rows("label_sketches").groupBy("source", "label").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("apps_approx"))
