"""Ingest jobs run one after the other, run again, and the kept registry.

The responses are made up for the test.
"""

from __future__ import annotations

import json

from shelfwise import schemas
from shelfwise.plans.ingest import Warehouse, ingest, registry_cache
from shelfwise.session import scratch_dir
from tests.test_stream import T0, _rows


def test_jobs_keep_each_others_rejects_and_a_rerun_adds_nothing(spark):
    rows = _rows() + [("players", 3, 20, T0, 429, None), ("tags", 3, 21, T0, None, None)]
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    wh = Warehouse(spark, scratch_dir(spark, "jobs"))
    ingest(responses, wh, jobs=["details"])
    assert {r["seq"] for r in wh.read("rejects").collect()} == {6}
    ingest(responses, wh, jobs=["players"])
    assert {r["seq"] for r in wh.read("rejects").collect()} == {6, 20}
    ingest(responses, wh)
    tables = ["apps", "details", "reviews", "players", "achievements", "rejects"]
    before = {t: sorted(map(repr, wh.read(t).collect())) for t in tables}
    assert len(before["rejects"]) == 3
    ingest(responses, wh)
    assert before == {t: sorted(map(repr, wh.read(t).collect())) for t in tables}


def test_registry_is_rebuilt_once_and_then_reused(spark):
    folder = scratch_dir(spark, "registry")

    def land(app):
        page = {"response": {"apps": [{"appid": app, "name": "Made up"}]}}
        spark.createDataFrame([("registry", None, app, T0, 200, json.dumps(page))], schemas.RESPONSES
                              ).write.mode("append").parquet(f"{folder}/responses.parquet")

    land(1)
    assert [r["app_id"] for r in registry_cache(spark, folder).collect()] == [1]
    land(2)
    assert [r["app_id"] for r in registry_cache(spark, folder).collect()] == [1]

    other = f"{folder}/without_ids"
    spark.range(1).write.parquet(other)
    assert registry_cache(spark, folder, other).count() == 2
    land(3)
    assert registry_cache(spark, folder, other).count() == 2
    assert spark.read.parquet(other).columns == ["id"]


def _line(row) -> str:
    fields = dict(zip(schemas.RESPONSES.fieldNames(), row))
    fields["fetched_at"] = fields["fetched_at"].isoformat(timespec="microseconds") + "Z"
    return json.dumps({k: v for k, v in fields.items() if v is not None})
