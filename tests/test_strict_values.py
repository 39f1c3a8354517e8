"""Values that are easily taken for others; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import json as J
from shelfwise.operators.labels import fit_levels
from shelfwise.operators.stats import f_upper_p, t_two_sided_p
from shelfwise.sources.tables import read_csv_table, write_csv_table


def test_booleans_are_not_integers(spark):
    rows = spark.createDataFrame([("5",), ("true",), ('"7"',), ("7.5",), ("null",)], "body string")
    read = rows.select(J.read_long(F.parse_json("body"))["value"]).collect()
    assert [r[0] for r in read] == [5, None, 7, None, None]


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    texts = ["\\N", "\\\\N", "N", "", None, "\\N\n", "a\\N"]
    fields = [f for f in schemas.DETAILS.fields if f.name in ("app_id", "name")]
    schema = type(schemas.DETAILS)(fields)
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    write_csv_table(df, f"{tmp_path}/details")
    back = {r["app_id"]: r["name"] for r in read_csv_table(spark, f"{tmp_path}/details", schema).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_many_levels_are_kept(spark):
    levels = fit_levels(spark.range(10_002).select(F.col("id").cast("string").alias("v")), "v")
    assert len(levels.levels) == 10_001


def test_tail_probabilities(spark):
    assert t_two_sided_p(2.0, 10.0) == pytest.approx(0.07338803477074, rel=1e-10)
    assert f_upper_p(4.0, 3.0, 20.0) == pytest.approx(0.0221, abs=2e-4)
