"""Extraction of catalogue tables from landed API responses.

Input is the ``responses`` table: one row per request with its endpoint, the
requested app id, the arrival order ``seq``, ``fetched_at``, the HTTP status and
the body. Rows landed twice share ``seq`` and are identical.

Bodies are parsed to VARIANT and validated with Column expressions, so nearly
all work stays in the JVM; only HTML pages go through Python. Where a table
uses "the first usable response per app", the typed fields are extracted on
the map side and the first row is picked with a ``min_by`` aggregate that
combines before the shuffle, so the raw bodies are never shuffled and an app
with a large share of the responses does not become one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import json as J
from shelfwise.functions.validate import Field, validate_frame
from shelfwise.operators.html import extract_elements

# ---------------------------------------------------------------- record specs

DETAILS_FIELDS = [
    Field("app_id", "long", key="steam_appid"),
    Field("name", "string", default="Unknown"),
    Field("type", "string", default="Unknown"),
    Field("is_free", "boolean", default=False),
    Field("controller_support", "string", default="Unknown"),
    Field("about_the_game", "string", default=""),
    Field("short_description", "string", default=""),
    Field("supported_languages", "string", default=""),
    Field("website", "string", default=None, nullable=True),
]
PRICE_FIELDS = [
    Field("currency", "string"),
    Field("initial", "long"),
    Field("final", "long"),
    Field("discount_percent", "long"),
    Field("final_formatted", "string"),
]
CATEGORY_FIELDS = [Field("id", "long"), Field("description", "string")]
GENRE_FIELDS = [Field("id", "string"), Field("description", "string")]
NAME_FIELD = Field("name", "string", default=None, nullable=True)
DLC_FIELD = Field("dlc", "long", default=None, nullable=True)

# Child tables fed by one details payload: (table, JSON key, element spec, whether
# a falsy value means "no rows" rather than only absent or null).
CHILD_LISTS = [
    ("prices", "price_overview", PRICE_FIELDS, False),
    ("developers", "developers", NAME_FIELD, True),
    ("publishers", "publishers", NAME_FIELD, True),
    ("categories", "categories", CATEGORY_FIELDS, False),
    ("dlc", "dlc", DLC_FIELD, True),
    ("genres", "genres", GENRE_FIELDS, False),
]
CHILD_TABLES = [t for t, _, _, _ in CHILD_LISTS]

def ok_status() -> Column:
    """HTTP status below 400 (an answer that may carry data)."""
    return F.col("status") < 400


def once_per_seq(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop copies of extracted rows of a response landed twice.

    Copies share ``seq`` and are identical, so deduplicating the small
    extracted rows (by ``seq`` and any position ``keys``) equals deduplicating
    the responses first, without shuffling the bodies.
    """
    return rows.dropDuplicates(["seq", *keys])


def of_endpoint(responses: DataFrame, *endpoints: str) -> DataFrame:
    return responses.where(F.col("endpoint").isin(*endpoints))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


# ---------------------------------------------------------------- details

def details_envelopes(responses: DataFrame) -> DataFrame:
    """Details responses with their envelope checked.

    ``valid`` holds when the status is below 400, the body is a JSON object with
    an entry keyed by the requested id (as decimal text), the entry's
    ``success`` is truthy and its ``data`` is an object. ``problem`` says why not.
    Each step is its own projection so the body is parsed once per row.
    """
    r = of_endpoint(responses, "details").where(ok_status())
    parsed = r.select("app_id", "seq", "fetched_at", "status",
                      F.col("body").isNull().alias("no_body"), J.once(J.parse(F.col("body"))).alias("v"))
    entries = parsed.select(
        "app_id", "seq", "fetched_at", "status", "no_body", F.col("v").isNull().alias("bad_json"),
        J.once(F.try_element_at(J.as_map(F.col("v")), F.col("app_id").cast("string"))).alias("entry"))
    entries = entries.select("*", J.once(J.at(F.col("entry"), "$.data")).alias("data"))
    entry, data = F.col("entry"), F.col("data")
    problem = (F.when(F.col("no_body") | F.col("bad_json"), F.lit("body is not JSON"))
               .when(entry.isNull(), F.lit("no entry for the requested id"))
               .when(~J.truthy(J.at(entry, "$.success")), F.lit("unsuccessful"))
               .when(~J.is_object(data), F.lit("no data object")))
    return (entries.select("app_id", "seq", "fetched_at", "status", "data",
                           problem.alias("problem"))
            .withColumn("valid", F.col("problem").isNull()))


def details_payloads(responses: DataFrame) -> DataFrame:
    """Every usable details response, with its payload id and first-per-app flag."""
    env = details_envelopes(responses).where("valid")
    rows = once_per_seq(env.select(
        F.col("app_id").alias("requested_id"),
        J.read_long(J.at(F.col("data"), "$.steam_appid"))["value"].alias("payload_id"),
        "seq", "fetched_at"))
    firsts = rows.groupBy("requested_id").agg(F.min("seq").alias("_first"))
    return (rows.join(firsts, "requested_id")
            .select("requested_id", "payload_id", "seq", "fetched_at",
                    (F.col("seq") == F.col("_first")).alias("first")))


def valid_payloads(responses: DataFrame) -> DataFrame:
    """Every valid details payload, in the columns of :func:`first_details`."""
    return (details_envelopes(responses).where("valid").drop("problem", "valid")
            .withColumnRenamed("app_id", "requested_id"))


def first_details(responses: DataFrame) -> DataFrame:
    """Per requested app, its first valid details payload (by ``seq``).

    Columns: ``requested_id, seq, fetched_at, data`` (the payload as VARIANT)
    and ``is_game`` (``type`` is exactly the JSON string ``game``). The first
    payload is picked with ``min_by``, which combines map-side, so an app with
    many responses is reduced within each task before the shuffle and only one
    payload per app and task crosses it.
    """
    env = details_envelopes(responses).where("valid")
    value = F.struct("seq", "fetched_at", "status", "data")
    first = (env.groupBy(F.col("app_id").alias("requested_id"))
             .agg(F.min_by(value, F.col("seq")).alias("p"))
             .select("requested_id", "p.seq", "p.fetched_at", "p.status", "p.data"))
    type_raw = J.at(F.col("data"), "$.type")
    return first.withColumn("is_game", F.coalesce(
        F.try_variant_get(F.col("data"), "$.type", "string") == "game", F.lit(False))
        & (J.kind(type_raw) == "string"))


def details_record(first: DataFrame) -> DataFrame:
    """First payloads with the details record validated (``d_ok``, ``d_<field>``)."""
    return validate_frame(first, "data", DETAILS_FIELDS, "d_")


def details_table(first: DataFrame) -> DataFrame:
    """Details rows of payloads that pass validation; keyed by the payload's own id."""
    return details_rows(first).drop("seq")


def details_rows(payloads: DataFrame) -> DataFrame:
    """The rows of :func:`details_table` with the ``seq`` of their response."""
    return details_record(payloads).where("d_ok").select(
        "seq", *[F.col(f"d_{f.name}").alias(f.name) for f in DETAILS_FIELDS],
        F.col("fetched_at").alias("collection_date"))


def child_elements(first: DataFrame, table: str, whole: str = "requested_id") -> DataFrame:
    """The checked list elements of one child table of the first payloads.

    One row per element: ``requested_id, seq, fetched_at, pos``, the element's
    ``x_ok`` / ``x_reason`` / typed fields, and ``all_ok``, which is false for
    every element of a payload with any invalid element. The window runs on the
    payloads' existing partitioning by ``requested_id``, so it adds no shuffle.
    With several payloads per app, ``whole="seq"`` judges each response by itself.
    """
    _, key, spec, falsy = next(c for c in CHILD_LISTS if c[0] == table)
    scalar = isinstance(spec, Field)
    raw = first.select("requested_id", "seq", "fetched_at", "status",
                       J.at(F.col("data"), f"$.{key}").alias("raw"))
    raw = raw.withColumn("k", J.kind(F.col("raw")))
    present = (J.truthy(F.col("raw"), F.col("k")) if falsy
               else ~F.col("k").isin("absent", "null"))
    rows = raw.where(present).select(
        "requested_id", "seq", "fetched_at", "status",
        F.posexplode(J.as_array(F.col("raw"))).alias("pos", "e"))
    checked = validate_frame(rows, "e", [spec] if scalar else spec, "x_", scalar=scalar)
    together = Window.partitionBy(whole)
    return checked.withColumn("all_ok", F.min(F.col("x_ok")).over(together)).drop("e")


def child_table(first: DataFrame, table: str, elements: DataFrame | None = None) -> DataFrame:
    """Rows of one child table (prices, developers, ...) from first payloads."""
    return child_rows(first, table, elements).drop("seq")


def child_rows(first: DataFrame, table: str, elements: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`child_table` with the ``seq`` of their response.

    Keyed by the requested id; one invalid element drops all of that app's rows
    of this table only. ``elements`` reuses an already computed
    :func:`child_elements` frame of the table.
    """
    _, _, spec, _ = next(c for c in CHILD_LISTS if c[0] == table)
    names = [spec.name] if isinstance(spec, Field) else [f.name for f in spec]
    out_names = {"name": table}
    elements = elements if elements is not None else child_elements(first, table)
    rows = elements.where("all_ok")
    return rows.select(F.col("requested_id").alias("app_id"),
                       *[F.col(f"x_{n}").alias(out_names.get(n, n)) for n in names],
                       F.col("fetched_at").alias("collection_date"), "seq")


def game_apps(first: DataFrame) -> DataFrame:
    """Requested apps whose first valid payload is typed exactly ``game``."""
    return first.where("is_game").select(F.col("requested_id").alias("app_id"))


def details_validation_rejects(first: DataFrame,
                               elements: dict[str, DataFrame] | None = None) -> DataFrame:
    """One reject per first payload and table whose validation failed (with status).

    ``elements`` maps child tables to already computed :func:`child_elements`.
    """
    elements = elements or {}
    parts = [details_record(first).where(~F.col("d_ok")).select(
        F.lit("details").alias("table_name"), "requested_id", "seq", "fetched_at", "status",
        F.col("d_reason").alias("reason"))]
    for table in CHILD_TABLES:
        checked = elements.get(table)
        checked = checked if checked is not None else child_elements(first, table)
        bad = checked.where(~F.col("x_ok"))
        parts.append(bad.groupBy("requested_id").agg(
            F.min_by(F.struct("seq", "fetched_at", "status", "x_reason"), F.col("pos")).alias("b"))
            .select(F.lit(table).alias("table_name"), "requested_id", "b.seq", "b.fetched_at",
                    "b.status", F.concat(F.lit("element "), F.col("b.x_reason")).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit("details").alias("endpoint"),
                      F.col("requested_id").alias("app_id"), "seq", "fetched_at", "status",
                      F.lit("validate").alias("stage"), "table_name", "reason")


# ---------------------------------------------------------------- reviews

REVIEW_LONGS = ["num_reviews", "review_score", "total_positive", "total_negative",
                "total_reviews"]


def _review_columns(v: Column) -> list[Column]:
    qs = J.at(v, "$.query_summary")
    qs = F.when(J.is_object(qs), qs)
    cols = [J.read_strict_long(J.at(qs, f"$.{k}"))["value"].alias(k) for k in REVIEW_LONGS]
    cols.insert(2, J.read_string(J.at(qs, "$.review_score_desc"))["value"]
                .alias("review_score_desc"))
    return cols


def _successful_reviews(responses: DataFrame) -> DataFrame:
    v = F.col("v")
    return _json_rows(responses, "reviews").where(J.is_object(v) & J.truthy(J.at(v, "$.success")))


def review_summaries(responses: DataFrame) -> DataFrame:
    """A summary row per successful reviews response (no game filter)."""
    r = _successful_reviews(responses)
    return once_per_seq(r.select("seq", "app_id", "fetched_at", *_review_columns(F.col("v"))))


def first_reviews(responses: DataFrame) -> DataFrame:
    """Per app, the summary of its first successful reviews response."""
    r = _successful_reviews(responses)
    rows = r.select("app_id", "seq", "fetched_at", *_review_columns(F.col("v")))
    value = F.struct(*[F.col(c) for c in rows.columns if c != "app_id"])
    return rows.groupBy("app_id").agg(F.min_by(value, F.col("seq")).alias("p")).select(
        "app_id", "p.*")


def reviews_rows(first: DataFrame) -> DataFrame:
    """Review rows without names, which come from the registry."""
    return first.withColumnRenamed("fetched_at", "collection_date_utc")


# ---------------------------------------------------------------- players

def _player_rows(responses: DataFrame) -> DataFrame:
    resp = J.at(F.col("v"), "$.response")
    count = J.at(resp, "$.player_count")
    read = J.read_long(count)
    ok = F.when(count.isNull(), F.lit(True)).when(F.is_variant_null(count), F.lit(True)) \
        .otherwise(read["ok"])
    value = F.when(count.isNull(), F.lit(0).cast("bigint")).otherwise(read["value"])
    return (_json_rows(responses, "players").where(J.is_object(resp))
            .select("seq", "app_id", "fetched_at", "status", value.alias("player_count"),
                    ok.alias("count_ok")))


def player_polls(responses: DataFrame) -> DataFrame:
    """Every usable players response as a count (absent 0, explicit null kept)."""
    return once_per_seq(_player_rows(responses).select(
        "seq", "app_id", "fetched_at", "player_count"))


def first_players(responses: DataFrame) -> DataFrame:
    """Per app, its first players response holding a response object."""
    rows = _player_rows(responses)
    value = F.struct("seq", "fetched_at", "status", "player_count", "count_ok")
    return rows.groupBy("app_id").agg(F.min_by(value, F.col("seq")).alias("p")).select(
        "app_id", "p.*")


def players_rows(first: DataFrame) -> DataFrame:
    return first.where("count_ok").select("app_id", "player_count",
                                          F.col("fetched_at").alias("collection_date"), "seq")


def player_validation_rejects(first: DataFrame) -> DataFrame:
    return first.where(~F.col("count_ok")).select(
        F.lit("players").alias("endpoint"), "app_id", "seq", "fetched_at", "status",
        F.lit("validate").alias("stage"), F.lit("players").alias("table_name"),
        F.lit("bad player_count").alias("reason"))


def poll_summary(polls: DataFrame) -> DataFrame:
    """Per app: polls, polls with a count, min / max count, latest count and time."""
    latest = F.max_by(F.struct("player_count", "fetched_at"), F.struct("fetched_at", "seq"))
    return polls.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count("player_count").alias("with_count"),
        F.min("player_count").alias("min_count"),
        F.max("player_count").alias("max_count"),
        latest.alias("_latest")).select(
        "app_id", "polls", "with_count", "min_count", "max_count",
        F.col("_latest.player_count").alias("latest_count"),
        F.col("_latest.fetched_at").alias("latest_at"))


# ---------------------------------------------------------------- tags (HTML)

def html_elements(responses: DataFrame, endpoint: str = "tags", element: str = "div",
                  css_class: str = "app_tag") -> DataFrame:
    """Text of every ``element`` with class token ``css_class`` of usable pages."""
    pages = of_endpoint(responses, endpoint).where(ok_status() & F.col("body").isNotNull())
    found = extract_elements(pages, element, css_class).select("seq", "app_id", "pos", "text")
    return once_per_seq(found, "pos")


def first_pages(responses: DataFrame, endpoint: str = "tags") -> DataFrame:
    """``(app_id, seq)`` of each app's first usable page."""
    pages = of_endpoint(responses, endpoint).where(ok_status() & F.col("body").isNotNull())
    return pages.groupBy("app_id").agg(F.min("seq").alias("seq"))


def tags_table(responses: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """One row per ``<a class="app_tag">`` of each app's first usable tags page."""
    firsts = firsts if firsts is not None else first_pages(responses)
    pages = of_endpoint(responses, "tags").where(ok_status() & F.col("body").isNotNull())
    # By response, not by app: an app with many pages then burdens no single task.
    pages = pages.join(firsts.select("seq"), "seq", "left_semi")
    found = once_per_seq(extract_elements(pages, "a", "app_tag"), "pos")
    return found.select("app_id", F.col("text").alias("tag_name"),
                        F.col("fetched_at").alias("collection_date"), "seq", "pos")


# ---------------------------------------------------------------- achievements

ACHIEVEMENTS_PATH = "$.game.availableGameStats.achievements"
RATES_PATH = "$.achievement_percentages.achievements"


def _json_rows(responses: DataFrame, endpoint: str) -> DataFrame:
    """The answers of an endpoint whose body is JSON, parsed once in the column ``v``."""
    return (of_endpoint(responses, endpoint).where(ok_status())
            .select("*", J.once(J.parse(F.col("body"))).alias("v")).where("v is not null"))


def rate_entries(v: Column) -> Column:
    """struct(root, valid, entries) of one rates body.

    ``valid`` is false when an entry lacks its name or percent key; text
    percentages are read as numbers.
    """
    arr = F.try_variant_get(v, RATES_PATH, "array<variant>")
    entries = F.transform(F.coalesce(arr, F.array().cast("array<variant>")), lambda e: F.struct(
        J.text_of(J.at(e, "$.name")).alias("name"),
        J.at(e, "$.name").isNotNull().alias("has_name"),
        J.at(e, "$.percent").isNotNull().alias("has_percent"),
        J.read_double(J.at(e, "$.percent"))["value"].alias("percent")))
    valid = F.forall(entries, lambda x: x["has_name"] & x["has_percent"])
    return F.struct(arr.isNotNull().alias("root"), valid.alias("valid"),
                    F.transform(entries, lambda x: F.struct(x["name"].alias("name"),
                                                            x["percent"].alias("percent")))
                    .alias("entries"))


def first_rates(responses: DataFrame) -> DataFrame:
    """Per app, the parsed entries of its first usable rates response."""
    rows = _json_rows(responses, "achievement_rates").select(
        "app_id", "seq", "fetched_at", rate_entries(F.col("v")).alias("r"))
    value = F.struct("seq", "fetched_at", "r")
    return rows.groupBy("app_id").agg(F.min_by(value, F.col("seq")).alias("p")).select(
        "app_id", F.col("p.seq").alias("seq"), F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.r.root").alias("root"), F.col("p.r.valid").alias("valid"),
        F.col("p.r.entries").alias("entries"))


def rate_table(firsts: DataFrame) -> DataFrame:
    """``(app_id, achievement_apiname, global_unlock_pct)``; the last entry of a name wins."""
    return rate_rows(firsts).drop("seq")


def rate_rows(firsts: DataFrame) -> DataFrame:
    """The rows of :func:`rate_table` with the ``seq`` of their response."""
    rows = firsts.where("valid").select("app_id", "seq", F.posexplode("entries").alias("pos", "e"))
    return (rows.groupBy("app_id", "seq", F.col("e.name").alias("achievement_apiname"))
            .agg(F.max_by(F.col("e.percent"), F.col("pos")).alias("global_unlock_pct")))


def first_schemas(responses: DataFrame) -> DataFrame:
    """Per app, the achievement definitions of its first usable schema response."""
    v = F.col("v")
    rows = _json_rows(responses, "achievement_schema").select(
        "app_id", "seq", "fetched_at",
        J.text_of(J.at(v, "$.game.gameName")).alias("game_name"),
        F.try_variant_get(v, ACHIEVEMENTS_PATH, "array<variant>").alias("items"))
    value = F.struct("seq", "fetched_at", "game_name", "items")
    return rows.groupBy("app_id").agg(F.min_by(value, F.col("seq")).alias("p")).select(
        "app_id", "p.*")


def _text_default(e: Column, key: str, default: str) -> Column:
    value = J.at(e, f"$.{key}")
    return F.when(value.isNull(), F.lit(default)).otherwise(F.coalesce(J.text_of(value), F.lit("")))


def _long_default(e: Column, key: str) -> Column:
    value = J.at(e, f"$.{key}")
    return F.when(value.isNull() | F.is_variant_null(value), F.lit(0).cast("bigint")).otherwise(J.read_long(value)["value"])


def achievement_definitions(schemas: DataFrame) -> DataFrame:
    """One row per definition in each app's first schema; ``named`` if it has a name at all."""
    e = F.col("e")
    return schemas.select("app_id", "seq", "game_name", F.posexplode("items").alias("pos", "e")).select(
        "app_id", "seq", "pos",
        F.coalesce(F.col("game_name"), F.concat(F.lit("App_"), F.col("app_id").cast("string")))
        .alias("game_name"),
        _text_default(e, "name", "").alias("achievement_apiname"),
        J.at(e, "$.name").isNotNull().alias("named"),
        _text_default(e, "displayName", "").alias("display_name"),
        _text_default(e, "description", "").alias("description"),
        _long_default(e, "hidden").alias("is_hidden"),
        _long_default(e, "defaultvalue").alias("default_value"))


def with_rates(definitions: DataFrame, rates: DataFrame) -> DataFrame:
    """Achievement rows: definitions with the unlock rate of their name, if there is one."""
    return definitions.join(rates, ["app_id", "achievement_apiname"], "left").select(
        "app_id", "game_name", "achievement_apiname", "display_name", "description",
        "is_hidden", "default_value",
        F.when(F.col("named"), F.col("global_unlock_pct")).alias("global_unlock_pct"), "pos")


def achievements_table(schemas: DataFrame, rates: DataFrame) -> DataFrame:
    """Definitions of each app's first schema joined to its first rates (if any)."""
    return with_rates(achievement_definitions(schemas), rate_table(rates))


# ---------------------------------------------------------------- registry

def registry_rows(responses: DataFrame) -> DataFrame:
    """Every listing of every registry page: ``(app_id, name, markers, seq, pos)``."""
    pages = _json_rows(responses, "registry")
    apps = F.try_variant_get(F.col("v"), "$.response.apps", "array<variant>")
    rows = once_per_seq(pages.select("seq", F.posexplode(apps).alias("pos", "e")), "pos")
    e = F.col("e")
    appid = J.read_long(J.at(e, "$.appid"))
    name = J.at(e, "$.name")
    return rows.where(appid["ok"]).select(
        appid["value"].alias("app_id"),
        F.when(_present(name), J.text_of(name)).alias("name"),
        J.read_long(J.at(e, "$.last_modified"))["value"].alias("last_modified"),
        J.read_long(J.at(e, "$.price_change_number"))["value"].alias("price_change_number"),
        "seq", "pos")


def registry_latest(rows: DataFrame) -> DataFrame:
    """Per app id, the values of its last listing by page ``seq`` and position."""
    value = F.struct("name", "last_modified", "price_change_number")
    return rows.groupBy("app_id").agg(
        F.max_by(value, F.struct("seq", "pos")).alias("v"),
        F.count(F.lit(1)).alias("listings")).select(
        "app_id", "v.name", "v.last_modified", "v.price_change_number", "listings")


# ---------------------------------------------------------------- rejects

JSON_ENDPOINTS = ("registry", "reviews", "players", "achievement_schema", "achievement_rates")


def response_rejects(responses: DataFrame) -> DataFrame:
    """Fetch and parse failures of every landed response, with the response status.

    Stage ``fetch``: no answer or status 400 and above. Stage ``parse``: a body
    that is not JSON where JSON is expected, a details envelope without the
    requested id, success or data, a registry page without ``response.apps``,
    an unsuccessful reviews answer, a players answer without a ``response``
    object, a rates answer without its list, or a page with no body.
    """
    r = responses
    v = F.col("v")
    fetch = r.where(F.col("status").isNull() | (F.col("status") >= 400)).select(
        "endpoint", "app_id", "seq", "fetched_at", "status",
        F.lit("fetch").alias("stage"),
        F.when(F.col("status").isNull(), F.lit("no answer"))
        .otherwise(F.concat(F.lit("HTTP status "), F.col("status").cast("string"))).alias("reason"))
    ok = r.where(ok_status())
    env = details_envelopes(ok).where(~F.col("valid")).select(
        F.lit("details").alias("endpoint"), "app_id", "seq", "fetched_at", "status",
        F.lit("parse").alias("stage"), F.col("problem").alias("reason"))
    problem = (F.when(v.isNull(), F.lit("body is not JSON"))
               .when((F.col("endpoint") == "registry")
                     & F.try_variant_get(v, "$.response.apps", "array<variant>").isNull(),
                     F.lit("no response.apps list"))
               .when((F.col("endpoint") == "reviews")
                     & ~(J.is_object(v) & J.truthy(J.at(v, "$.success"))),
                     F.lit("unsuccessful"))
               .when((F.col("endpoint") == "players") & ~J.is_object(J.at(v, "$.response")),
                     F.lit("no response object"))
               .when((F.col("endpoint") == "achievement_rates")
                     & F.try_variant_get(v, RATES_PATH, "array<variant>").isNull(),
                     F.lit("missing rate list")))
    bodies = of_endpoint(ok, *JSON_ENDPOINTS).select(
        "endpoint", "app_id", "seq", "fetched_at", "status", J.once(J.parse(F.col("body"))).alias("v"))
    parsed = bodies.select(
        "endpoint", "app_id", "seq", "fetched_at", "status",
        F.lit("parse").alias("stage"), J.once(problem).alias("reason")).where(F.col("reason").isNotNull())
    pages = of_endpoint(ok, "tags").where(F.col("body").isNull()).select(
        "endpoint", "app_id", "seq", "fetched_at", "status",
        F.lit("parse").alias("stage"), F.lit("empty page").alias("reason"))
    out = once_per_seq(fetch.unionByName(env).unionByName(parsed).unionByName(pages))
    return out.select("endpoint", "app_id", "seq", "fetched_at", "status", "stage",
                      F.lit(None).cast("string").alias("table_name"), "reason")
