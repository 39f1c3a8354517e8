"""Jobs that read landed responses directly: parsed views and crawl monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import extract as X
from shelfwise.plans.common import catalogue


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return catalogue(spark, root, "responses")["responses"]


def details_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Usable details responses unwrapped to their payload, with a first-per-app flag."""
    return X.details_payloads(_responses(spark, root))


def _child(spark: SparkSession, root: str, table: str) -> DataFrame:
    return X.child_table(X.first_details(_responses(spark, root)), table)


def details_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price rows of each app's first valid details payload."""
    return _child(spark, root, "prices")


def details_developers(spark: SparkSession, root: str) -> DataFrame:
    """Developer rows of each app's first valid details payload."""
    return _child(spark, root, "developers")


def details_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Publisher rows of each app's first valid details payload."""
    return _child(spark, root, "publishers")


def details_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category rows of each app's first valid details payload."""
    return _child(spark, root, "categories")


def details_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre rows of each app's first valid details payload."""
    return _child(spark, root, "genres")


def details_dlc(spark: SparkSession, root: str) -> DataFrame:
    """Add-on rows of each app's first valid details payload."""
    return _child(spark, root, "dlc")


def game_apps(spark: SparkSession, root: str) -> DataFrame:
    """Requested apps confirmed as games by their first valid details payload."""
    return X.game_apps(X.first_details(_responses(spark, root)))


def review_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Every successful reviews response parsed to a summary row."""
    return X.review_summaries(_responses(spark, root))


def player_polls(spark: SparkSession, root: str) -> DataFrame:
    """Every usable players response parsed to a count."""
    return X.player_polls(_responses(spark, root))


def player_poll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per app statistics of all its player polls."""
    return X.poll_summary(X.player_polls(_responses(spark, root)))


def achievement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Global unlock rates per app and achievement from each app's first rates answer."""
    return X.rate_table(X.first_rates(_responses(spark, root)))


def html_elements(spark: SparkSession, root: str, endpoint: str = "tags",
                  element: str = "div", css_class: str = "app_tag") -> DataFrame:
    """Text of every element of a tag and class token on usable landed pages."""
    return X.html_elements(_responses(spark, root), endpoint, element, css_class)


def registry_latest(spark: SparkSession, root: str) -> DataFrame:
    """The last listing of every app id across the landed registry pages."""
    return X.registry_latest(X.registry_rows(_responses(spark, root)))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response the ingest could not use, with stage and reason."""
    return all_rejects(_responses(spark, root)).drop("status")


def all_rejects(responses: DataFrame) -> DataFrame:
    """Fetch, parse and validation failures (with status) of a set of responses."""
    base = X.response_rejects(responses)
    first = X.first_details(responses)
    validate = X.details_validation_rejects(first).unionByName(
        X.player_validation_rejects(X.first_players(responses)))
    validate = validate.select(*base.columns)
    return base.unionByName(validate)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unusable responses per endpoint, stage and status, for crawl monitoring."""
    rejects = all_rejects(_responses(spark, root))
    return rejects.groupBy("endpoint", "stage", "status").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("app_id").alias("apps"))


def response_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and UTC day: responses, successes, failures, no answers, apps."""
    r = _responses(spark, root).select("seq", "endpoint", "fetched_at", "status", "app_id")
    r = r.dropDuplicates(["seq"])
    return r.groupBy("endpoint", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status") < 400, 1)).alias("ok"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("failed"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_answer"),
        F.count_distinct("app_id").alias("apps"))
