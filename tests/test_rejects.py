"""Every way in which a response can fail, with its stage and reason.

The bodies are made up for the test.
"""

from __future__ import annotations

from shelfwise.plans.responses import all_rejects
from tests.test_extract import envelope, payload, responses

PRICE = {"currency": "USD", "initial": 1, "final": 1, "discount_percent": 0, "final_formatted": "$1"}
# endpoint, status, body, and the expected (stage, table, reason) or none.
CASES = [
    ("details", None, None, ("fetch", None, "no answer")),
    ("tags", 403, "<html>", ("fetch", None, "HTTP status 403")),
    ("players", 502, {"response": {}}, ("fetch", None, "HTTP status 502")),
    ("registry", 200, "{", ("parse", None, "body is not JSON")),
    ("registry", 200, {"response": {}}, ("parse", None, "no response.apps list")),
    ("details", 200, "{\"4\"", ("parse", None, "body is not JSON")),
    ("details", 200, None, ("parse", None, "body is not JSON")),
    ("details", 200, envelope(999, {}), ("parse", None, "no entry for the requested id")),
    ("details", 200, {"9": {"success": False}}, ("parse", None, "unsuccessful")),
    ("details", 200, {"10": {"success": True, "data": []}}, ("parse", None, "no data object")),
    ("reviews", 200, {"success": 0}, ("parse", None, "unsuccessful")),
    ("players", 200, {"response": 3}, ("parse", None, "no response object")),
    ("achievement_schema", 200, "", ("parse", None, "body is not JSON")),
    ("achievement_rates", 200, {}, ("parse", None, "missing rate list")),
    ("tags", 200, None, ("parse", None, "empty page")),
    ("players", 200, {"response": {"player_count": "many"}}, ("validate", "players", "bad player_count")),
    ("details", 200, {"17": {"success": True, "data": {"name": "no id"}}}, ("validate", "details", "bad app_id")),
    ("details", 200, {"18": {"success": True, "data": payload(18, price_overview=[PRICE, {**PRICE, "final": "x"}])}},
     ("validate", "prices", "element bad final")),
    ("details", 200, {"19": {"success": True, "data": payload(19, genres=["Action"])}},
     ("validate", "genres", "element not an object")),
    ("details", 200, {"20": {"success": True, "data": payload(20, price_overview=PRICE)}}, None),
    ("achievement_rates", 200, {"achievement_percentages": {"achievements": []}}, None),
    ("reviews", 200, {"success": 1}, None),
]


def test_every_stage_and_reason(spark):
    rows = [(endpoint, seq, seq, status, body) for seq, (endpoint, status, body, _) in enumerate(CASES, 1)]
    found = all_rejects(responses(spark, rows + rows)).collect()
    got = {r["seq"]: (r["stage"], r["table_name"], r["reason"]) for r in found}
    assert len(found) == len(got)
    assert got == {seq: case[3] for seq, case in enumerate(CASES, 1) if case[3]}
    assert all((r["endpoint"], r["app_id"]) == (CASES[r["seq"] - 1][0], r["seq"]) for r in found)
