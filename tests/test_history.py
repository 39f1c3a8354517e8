"""Stored tables set against newer responses."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shelfwise import schemas
from shelfwise.plans import history as H
from shelfwise.plans import history_sql as Q
from shelfwise.session import scratch_dir
from tests.compare import assert_same_rows, duck, rows_of_df


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def details_response(seq: int, when: int, name: str = "Made up", **price):
    """A made-up details response for app 7."""
    data = {"steam_appid": 7, "name": name, "type": "game"}
    if price:
        data["price_overview"] = {"currency": "USD", "discount_percent": 0, "final_formatted": "", **price}
    return ("details", 7, seq, day(when), 200, json.dumps({"7": {"success": True, "data": data}}))


def folder_of(spark, responses, **tables):
    folder = scratch_dir(spark, "history")
    spark.createDataFrame(responses, schemas.RESPONSES).write.parquet(f"{folder}/responses.parquet")
    for name, rows in tables.items():
        fields = schemas.TABLES[name].fieldNames()
        spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows],
                              schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recent_sales_match_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(H.recent_sales(spark, folder), duck(folder), Q.RECENT_SALES)


def test_price_periods_follow_time_and_not_arrival(spark):
    late = details_response(9, 2, initial=1000, final=1000)
    folder = folder_of(spark, [
        details_response(1, 3, initial=1000, final=500),
        details_response(2, 5, initial=1000, final=1000),
        details_response(3, 4, initial="none", final=1),  # Void, and only this response.
        details_response(4, 6),
        details_response(5, 5, initial=2000, final=2000),  # At one time the lowest price counts.
        late, late,
    ], prices=[dict(app_id=7, currency="USD", initial=1000, final=1000, discount_percent=0,
                    final_formatted="", collection_date=day(1))])
    got = H.price_history(spark, folder).orderBy("valid_from").collect()
    assert [tuple(r) for r in got] == [
        (7, "USD", 1000, 1000, day(1), day(3), 2),
        (7, "USD", 1000, 500, day(3), day(5), 1),
        (7, "USD", 1000, 1000, day(5), None, 1)]


def test_refresh_keeps_the_latest_row_of_each_app(spark):
    stored = dict(type="game", is_free=False, controller_support="", about_the_game="",
                  short_description="", supported_languages="")
    rows = [dict(stored, app_id=7, name="Stored", collection_date=day(3)),
            dict(stored, app_id=8, name="Alone", collection_date=day(1))]
    old, tied, tied_later = (details_response(3, 2, "Old"), details_response(1, 3, "Tied"),
                             details_response(2, 3, "Tied later"))
    for responses, name in [([old], "Stored"), ([old, tied], "Tied"), ([tied_later, tied, old], "Tied later")]:
        got = H.details_refresh(spark, folder_of(spark, responses, details=rows))
        assert {r["app_id"]: r["name"] for r in got.collect()} == {7: name, 8: "Alone"}


def test_refresh_twice_changes_nothing_and_replaces_no_table(spark, small):
    once = H.details_refresh(spark, small)
    folder = scratch_dir(spark, "refreshed")
    once.write.parquet(f"{folder}/details.parquet")
    spark.read.parquet(f"{small}/responses.parquet").write.parquet(f"{folder}/responses.parquet")
    again = H.details_refresh(spark, folder, f"{folder}/again")
    assert rows_of_df(again) == rows_of_df(once)
    with pytest.raises(Exception, match="(?i)already exists"):
        H.details_refresh(spark, folder, f"{folder}/again")
