"""Declared schemas of every stored table. Tables are never read with inference."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"long": LongType(), "bigint": LongType(), "int": IntegerType(),
          "string": StringType(), "boolean": BooleanType(), "double": DoubleType(),
          "timestamp": TimestampType()}


def struct(fields: str) -> StructType:
    """A flat schema from ``"name type, name type"`` text (no session needed)."""
    out = []
    for item in fields.split(","):
        name, type_name = item.split()
        out.append(StructField(name, _TYPES[type_name], True))
    return StructType(out)


RESPONSES = struct(
    "endpoint string, app_id long, seq long, fetched_at timestamp, status int, body string")

APPS = struct(
    "app_id long, name string, last_modified long, price_change_number long")

DETAILS = struct(
    "app_id long, name string, type string, is_free boolean, controller_support string, "
    "about_the_game string, short_description string, supported_languages string, "
    "website string, collection_date timestamp")

PRICES = struct(
    "app_id long, currency string, initial long, final long, discount_percent long, "
    "final_formatted string, collection_date timestamp")

DEVELOPERS = struct("app_id long, developers string, collection_date timestamp")

PUBLISHERS = struct("app_id long, publishers string, collection_date timestamp")

CATEGORIES = struct(
    "app_id long, id long, description string, collection_date timestamp")

GENRES = struct(
    "app_id long, id string, description string, collection_date timestamp")

DLC = struct("app_id long, dlc long, collection_date timestamp")

REVIEWS = struct(
    "app_id long, name string, num_reviews long, review_score long, review_score_desc string, "
    "total_positive long, total_negative long, total_reviews long, collection_date_utc timestamp")

PLAYERS = struct("app_id long, player_count long, collection_date timestamp")

TAGS = struct("app_id long, tag_name string, collection_date timestamp")

ACHIEVEMENTS = struct(
    "app_id long, game_name string, achievement_apiname string, display_name string, "
    "description string, is_hidden long, default_value long, global_unlock_pct double")

REJECTS = struct(
    "endpoint string, app_id long, seq long, fetched_at timestamp, stage string, "
    "table_name string, reason string")

REVENUE = struct(
    "app_id long, name string, total_reviews long, units_sold_lowerbound long, units_sold long, "
    "units_sold_upperbound long, initial_price double, revenue_lowerbound double, "
    "revenue double, revenue_upperbound double")

TABLES: dict[str, StructType] = {
    "responses": RESPONSES,
    "apps": APPS,
    "details": DETAILS,
    "prices": PRICES,
    "developers": DEVELOPERS,
    "publishers": PUBLISHERS,
    "categories": CATEGORIES,
    "genres": GENRES,
    "dlc": DLC,
    "reviews": REVIEWS,
    "players": PLAYERS,
    "tags": TAGS,
    "achievements": ACHIEVEMENTS,
    "rejects": REJECTS,
}


def columns(name: str) -> list[str]:
    return TABLES[name].fieldNames()
