"""Extraction rules on hand-built responses.

All bodies below are made up for the tests: small JSON and HTML documents with
the dirt the crawler meets (wrong types, missing keys, decoy markup).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shelfwise import schemas
from shelfwise.operators import extract as X

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def responses(spark, rows):
    """rows: (endpoint, app_id, seq, status, body); fetched_at grows with seq."""
    data = [(e, a, s, T0 + dt.timedelta(minutes=s), st, b if b is None or isinstance(b, str)
             else json.dumps(b)) for e, a, s, st, b in rows]
    return spark.createDataFrame(data, schemas.RESPONSES)


def envelope(app_id, data, success=True):
    return {str(app_id): {"success": success, "data": data}}


def payload(app_id, **extra):
    base = {"steam_appid": app_id, "name": f"Game {app_id}", "type": "game"}
    base.update(extra)
    return base


@pytest.fixture(scope="module")
def details(spark):
    full = envelope(1, payload(
        1, is_free=False, price_overview={"currency": "USD", "initial": 1999, "final": 999,
                                          "discount_percent": 50, "final_formatted": "$9.99"},
        developers="Solo Dev", publishers=["Pub A", ""], dlc=[11, None, "12"],
        categories=[{"id": 2, "description": "Single-player"},
                    {"id": "7", "description": "Cloud"}],
        genres=[{"id": "1", "description": "Action"}]))
    rows = [
        # 1: complete and valid; landed twice (same seq), and a later valid answer.
        ("details", 1, 10, 200, full),
        ("details", 1, 10, 200, full),
        ("details", 1, 30, 200, envelope(1, payload(1, name="Later"))),
        # 2: first answer failed, second keyed by another id, third usable.
        ("details", 2, 11, 500, "oops"),
        ("details", 2, 12, 200, envelope(99, payload(99))),
        ("details", 2, 13, 200, envelope(2, payload(
            2, type="Game", price_overview=[
                {"currency": "USD", "initial": "1000", "final": 900, "discount_percent": 10,
                 "final_formatted": "$9"},
                {"currency": "EUR", "initial": 900, "final": 900, "discount_percent": 0}],
            developers=[None, "X"], dlc=0, categories={"id": 7.5, "description": "Bad"},
            genres=[{"id": 3, "description": "Number id"}]))),
        # 3: success false, then truncated JSON, then a payload naming null.
        ("details", 3, 14, 200, envelope(3, None, success=False)),
        ("details", 3, 15, 200, '{"3": {"success": true, "data": {"steam_'),
        ("details", 3, 16, 200, envelope(3, payload(3, name=None, developers=[], dlc=77))),
        # 4: payload names another app and has no name or type.
        ("details", 4, 17, 200, envelope(4, {"steam_appid": 40, "is_free": True})),
    ]
    first = X.first_details(responses(spark, rows)).cache()
    yield first
    first.unpersist()


def collect(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_first_payload_per_app(details):
    got = {r["requested_id"]: r["seq"] for r in details.collect()}
    assert got == {1: 10, 2: 13, 3: 16, 4: 17}


def test_details_payloads_flags_first(spark, details):
    rows = [("details", 5, 1, 200, envelope(5, payload(5))),
            ("details", 5, 1, 200, envelope(5, payload(5))),
            ("details", 5, 2, 200, envelope(5, {"name": "no id"})),
            ("details", 6, 3, 200, envelope(6, payload(6, steam_appid="6.0")))]
    out = X.details_payloads(responses(spark, rows))
    assert collect(out, "requested_id", "payload_id", "seq", "first") == sorted(
        [(5, None, 2, False), (5, 5, 1, True), (6, 6, 3, True)], key=str)


def test_details_table_defaults_and_rejects(details):
    out = X.details_table(details)
    got = {r["app_id"]: r for r in out.collect()}
    assert set(got) == {1, 2, 40}          # app 3 has a null name; 4 is keyed by its payload id
    assert got[40]["name"] == "Unknown" and got[40]["type"] == "Unknown"
    assert got[40]["is_free"] is True and got[40]["website"] is None
    assert got[1]["about_the_game"] == "" and got[1]["controller_support"] == "Unknown"


def test_game_flag_is_case_sensitive(details):
    games = {r["app_id"] for r in X.game_apps(details).collect()}
    assert games == {1, 3}


def test_prices(details):
    out = X.child_table(details, "prices")
    # app 2's second price lacks final_formatted, so none of its prices is kept.
    assert collect(out, "app_id", "currency", "initial", "final", "discount_percent",
                   "final_formatted") == [(1, "USD", 1999, 999, 50, "$9.99")]


def test_developers_publishers(details):
    dev = collect(X.child_table(details, "developers"), "app_id", "developers")
    assert dev == sorted([(1, "Solo Dev"), (2, None), (2, "X")], key=str)
    pub = collect(X.child_table(details, "publishers"), "app_id", "publishers")
    assert pub == sorted([(1, ""), (1, "Pub A")], key=str)


def test_dlc(details):
    out = X.child_table(details, "dlc")
    assert collect(out, "app_id", "dlc") == sorted(
        [(1, 11), (1, None), (1, 12), (3, 77)], key=str)


def test_categories_and_genres(details):
    assert collect(X.child_table(details, "categories"), "app_id", "id", "description") == sorted(
        [(1, 2, "Single-player"), (1, 7, "Cloud")], key=str)
    assert collect(X.child_table(details, "genres"), "app_id", "id", "description") == [
        (1, "1", "Action")]


def test_validation_rejects(details):
    rejects = collect(X.details_validation_rejects(details), "app_id", "table_name")
    assert rejects == sorted([(2, "categories"), (2, "genres"), (2, "prices"), (3, "details")],
                             key=str)


def test_player_polls(spark):
    rows = [("players", 1, 1, 200, {"response": {"player_count": 5, "result": 1}}),
            ("players", 1, 2, 200, {"response": {"result": 1}}),
            ("players", 1, 3, 200, {"response": {"player_count": None}}),
            ("players", 1, 3, 200, {"response": {"player_count": None}}),
            ("players", 1, 4, 200, {"nothing": 1}),
            ("players", 1, 5, 429, None)]
    out = X.player_polls(responses(spark, rows))
    assert collect(out, "seq", "player_count") == sorted(
        [(1, 5), (2, 0), (3, None)], key=str)
    summary = X.poll_summary(out).collect()[0]
    assert (summary["polls"], summary["with_count"], summary["min_count"],
            summary["max_count"], summary["latest_count"]) == (3, 2, 0, 5, None)


def test_html_tags_skip_decoys(spark):
    page = """<html><body>
      <a class="app_tag" href="#">  Action\t</a>
      <a class="app_tag extra">Rock &amp; <b>Roll</b>
      </a>
      <a class="app_tags">Not a tag</a>
      <div class="app_tag">Div tag</div>
      <!-- <a class="app_tag">Commented</a> -->
      <script>var s = '<a class="app_tag">Scripted</a>';</script>
      <a class="app_tag"></a>
      <a class="app_tag">Action</a>
    </body></html>"""
    r = responses(spark, [("tags", 7, 1, 200, page)])
    tags = [(row["pos"], row["text"]) for row in
            X.html_elements(r, "tags", "a", "app_tag").orderBy("pos").collect()]
    assert tags == [(0, "Action"), (1, "Rock & Roll"), (2, ""), (3, "Action")]
    divs = [row["text"] for row in X.html_elements(r, "tags", "div", "app_tag").collect()]
    assert divs == ["Div tag"]


def test_achievements_join_rates(spark):
    schema_body = {"game": {"gameName": "G", "availableGameStats": {"achievements": [
        {"name": "A1", "displayName": "First", "description": "d", "hidden": 1,
         "defaultvalue": 0},
        {"name": "A2"}]}}}
    rates_body = {"achievement_percentages": {"achievements": [
        {"name": "A1", "percent": 10.5}, {"name": "A1", "percent": "12.5"},
        {"name": "ZZ", "percent": 3}]}}
    bad_rates = {"achievement_percentages": {"achievements": [
        {"name": "B1", "percent": 1}, {"name": "B2"}]}}
    no_name = {"game": {"availableGameStats": {"achievements": [{"name": "B1"}]}}}
    r = responses(spark, [("achievement_schema", 1, 1, 200, schema_body),
                          ("achievement_rates", 1, 2, 200, rates_body),
                          ("achievement_schema", 2, 3, 200, no_name),
                          ("achievement_rates", 2, 4, 200, bad_rates)])
    out = X.achievements_table(X.first_schemas(r), X.first_rates(r))
    assert collect(out, "app_id", "game_name", "achievement_apiname", "display_name",
                   "is_hidden", "global_unlock_pct") == sorted([
        (1, "G", "A1", "First", 1, 12.5), (1, "G", "A2", "", 0, None),
        (2, "App_2", "B1", "", 0, None)], key=str)
    rates = collect(X.rate_table(X.first_rates(r)), "app_id", "achievement_apiname",
                    "global_unlock_pct")
    assert rates == sorted([(1, "A1", 12.5), (1, "ZZ", 3.0)], key=str)


def test_registry_rows(spark):
    page = {"response": {"apps": [
        {"appid": 1, "name": " Padded ", "last_modified": 5, "price_change_number": 2},
        {"appid": "2", "name": ""}, {"appid": "3.0"}, {"appid": None, "name": "x"},
        {"appid": "x1"}, {"appid": 1, "name": "Renamed"}]}}
    r = responses(spark, [("registry", None, 1, 200, page), ("registry", None, 2, 200, "<html>")])
    rows = X.registry_rows(r)
    assert collect(rows, "app_id", "name") == sorted(
        [(1, " Padded "), (2, ""), (3, None), (1, "Renamed")], key=str)
    latest = {row["app_id"]: (row["name"], row["listings"])
              for row in X.registry_latest(rows).collect()}
    assert latest[1] == ("Renamed", 2)


@pytest.mark.parametrize("job", [X.first_details, X.first_reviews, X.first_players, X.first_schemas, X.first_rates])
def test_bodies_are_parsed_once(spark, job):
    stored = responses(spark, [("tags", 1, 1, 200, "")]).repartition(1)
    plan = job(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
