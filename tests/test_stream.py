"""Streamed ingest with a forced stop equals the one-batch ingest.

The responses are made up for the test: a handful of apps whose inputs are
split across batches (a review landing before the details that make its app
a game, achievement rates landing after their schema, a copy landed twice).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from shelfwise import schemas
from shelfwise.operators import extract as X
from shelfwise.plans.ingest import Warehouse, ingest
from shelfwise.session import scratch_dir

T0 = dt.datetime(2026, 2, 1)


def _rows():
    def details(app, kind):
        return {str(app): {"success": True, "data": {"steam_appid": app, "name": f"A{app}",
                                                     "type": kind, "developers": ["D"]}}}
    review = {"success": 1, "query_summary": {"num_reviews": 3, "review_score": 7,
                                              "review_score_desc": "Good", "total_positive": 2,
                                              "total_negative": 1, "total_reviews": 3}}
    schema = {"game": {"gameName": "G", "availableGameStats": {"achievements": [{"name": "X"}]}}}
    rates = {"achievement_percentages": {"achievements": [{"name": "X", "percent": 4.5}]}}
    registry = {"response": {"apps": [{"appid": 1, "name": "One"}, {"appid": 2, "name": "Two"}]}}
    renamed = {"response": {"apps": [{"appid": 1, "name": "New"}]}}
    out = [("registry", None, 1, 200, registry),
           ("reviews", 1, 2, 200, review),          # before the details that confirm a game
           ("details", 1, 3, 200, details(1, "game")),
           ("achievement_schema", 1, 4, 200, schema),
           ("players", 2, 5, 200, {"response": {"player_count": 9}}),
           ("players", 2, 5, 200, {"response": {"player_count": 9}}),
           ("details", 2, 6, 500, None),
           ("achievement_rates", 1, 7, 200, rates),  # after its schema, in a later batch
           ("details", 2, 8, 200, details(2, "dlc")),
           ("reviews", 2, 9, 200, review),
           ("registry", None, 10, 200, renamed)]     # after its review was ingested
    return [(e, a, s, T0 + dt.timedelta(hours=s), st, None if b is None else json.dumps(b))
            for e, a, s, st, b in out]


def _stream(spark, responses, stream, order, **options) -> str:
    """Run a stream after landing each slice of the responses, in the given order."""
    run = scratch_dir(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    landing, results, ckpt = (os.path.join(run, p) for p in ("landing", "results", "ckpt"))
    for i in order:
        low, high = [(-9, 3), (4, 6), (7, 99)][i]
        responses.where(f"seq between {low} and {high}").write.mode("append").parquet(landing)
        stream(spark, landing, results, ckpt, **options)
    return results


def _assert_same(batch: Warehouse, streamed: Warehouse, tables: list[str]) -> None:
    for table in tables:
        a, b = batch.read(table), streamed.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_a_run_that_died_half_way_leaves_no_trace(spark, monkeypatch):
    responses = spark.createDataFrame(_rows(), schemas.RESPONSES)
    whole, broken = (Warehouse(spark, scratch_dir(spark, name)) for name in ("whole", "broken"))
    ingest(responses, whole, ["details"])

    monkeypatch.setattr(X, "details_validation_rejects", lambda *_: spark.range(1).selectExpr(
        "raise_error('executor lost') as reason", "id as status"))
    with pytest.raises(Exception, match="executor lost"):
        ingest(responses, broken, ["details"])
    assert broken.rows("details").count() == 2 and broken.read("details").count() == 0
    monkeypatch.undo()
    ingest(responses, broken, ["details"])
    _assert_same(whole, broken, ["details", "developers", "rejects"])
