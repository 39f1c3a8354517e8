"""The transform stage from CSV to CSV, on texts that are hard to write as CSV.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from shelfwise import schemas
from shelfwise.operators.revenue import revenue_estimates
from shelfwise.plans.csv_run import INPUTS, transform_csv
from shelfwise.sources.tables import write_csv_table

T = dt.datetime(2025, 10, 1, 2, 3, 4, 567891)
NAMES = ["plain", ' a "quoted", name ', "two\nlines\r\nof\rtext", "back\\slash\\", "\\N", "\\\\N", "NA", "null", "", None,
         "é日本😀", "'", '"', "#", "\ttab\t"]


def test_revenue_comes_back_from_csv_value_for_value(spark, tmp_path):
    rows = {name: [] for name in INPUTS}
    rows["details"] = [(i, n or "x", "game", False, "full", "", "", "", None, T) for i, n in enumerate(NAMES)]
    rows["details"] += [(0, "again", "game", False, "full", "", "", "", None, T),
                        (99, "an add-on", "dlc", False, "full", "", "", "", None, T)]
    rows["reviews"] = [(i, n, 5, i % 10, n, 3, 2, None if i == 3 else 5 * i, T) for i, n in enumerate(NAMES)]
    rows["reviews"] += [(99, "an add-on", 5, 5, "", 3, 2, 5, T)]
    rows["prices"] = [(1, "USD", 1999, 1999, 0, "$19.99", T), (1, "EUR", 1, 1, 0, "", T)]
    rows["genres"] = [(1, "1", "Action, \"real\"", T), (2, "2", "Indie", T)]
    rows["categories"] = [(1, 2, "Single\nplayer", T)]
    rows["developers"] = [(1, "A, B", T)]
    rows["publishers"] = [(1, "A, B", T), (1, "C", T)]
    tables = {name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in rows.items()}
    for name, df in tables.items():
        key = "appid" if name == "achievements" else "steam_appid"
        write_csv_table(df.withColumnRenamed("app_id", key), str(tmp_path / "in" / name))
    got = transform_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    estimates = revenue_estimates(tables["reviews"], tables["details"], tables["prices"])
    assert estimates.count() == len(NAMES) + 2
    same = got.withColumnRenamed("steam_appid", "app_id").select(estimates.columns)
    assert sorted(map(repr, same.collect())) == sorted(map(repr, estimates.collect()))
    kept = got.select(*["steam_appid" if c == "app_id" else c for c in tables["reviews"].columns]).distinct()
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr(r) for r in rows["reviews"] if r[0] != 99)
    pairs = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "out" / "dev_pub_pairs"))
    assert pairs.count() == 2
    master = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "out" / "master"))
    assert master.columns[0] == "steam_appid" and master.select("steam_appid").distinct().count() == len(NAMES)
