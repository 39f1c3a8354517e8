"""Reports against their SQL, on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from shelfwise import schemas
from shelfwise.plans import reports as R
from shelfwise.plans import reports_sql as Q
from shelfwise.session import scratch_dir
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (R.price_discount_summary, Q.PRICE_DISCOUNT_SUMMARY),
    (R.review_score_mix, Q.REVIEW_SCORE_MIX),
    (R.catalogue_integrity, Q.CATALOGUE_INTEGRITY),
    (R.tag_pair_revenue, Q.TAG_PAIR_REVENUE),
], ids=["discounts", "scores", "integrity", "tag_pairs"])
def test_report_matches_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_stale_apps_compares_below_the_second(spark):
    """Made-up apps: changed before, within, and after the second of their collection."""
    folder = scratch_dir(spark, "stale")
    second = 1_770_000_000
    at = dt.datetime.fromtimestamp(second, dt.timezone.utc).replace(tzinfo=None, microsecond=500_000)
    page = {"response": {"apps": [{"appid": 1, "last_modified": second - 1}, {"appid": 2, "last_modified": second},
                                  {"appid": 3, "last_modified": second + 1}, {"appid": 4, "last_modified": None},
                                  {"appid": 5, "last_modified": second + 9}]}}
    spark.createDataFrame([("registry", None, 1, at, 200, json.dumps(page))],
                          schemas.RESPONSES).write.parquet(f"{folder}/responses.parquet")
    names = schemas.DETAILS.fieldNames()
    rows = [tuple({"app_id": app, "collection_date": at}.get(c) for c in names) for app in (1, 2, 3, 3, 4)]
    spark.createDataFrame(rows, schemas.DETAILS).write.parquet(f"{folder}/details.parquet")
    assert [tuple(r) for r in R.stale_apps(spark, folder).collect()] == [(3, second + 1, at)]
