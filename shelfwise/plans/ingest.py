"""Resumable ingest of landed responses into the catalogue tables.

Every job picks each app's first usable response and turns it into rows of its tables.
The rows go to a :class:`~shelfwise.sources.warehouse.Warehouse`, which keeps the rows of
the response with the smallest ``seq`` per app. Responses may therefore come in any
number of batches and in any order, a batch may fail half-way or run again, and the
tables still equal those of one run over all responses.

Tables that combine several endpoints are joined when read: reviews take their names
from the registry and are kept for apps whose details say ``game``, and achievements
take their unlock rates. So no job has to wait for another one's responses,
and all run side by side: a small batch takes more planning than work.

What several writes of a job use is stored first. A cached frame would keep as many parts
as the session has shuffle partitions, however small, and each would become a file.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import extract as X
from shelfwise.plans.common import catalogue, publish
from shelfwise.session import configure, scratch_dir, together
from shelfwise.sources import warehouse
from shelfwise.sources.json_lines import parse_lines
from shelfwise.sources.tables import exists, table_path

JOB_ENDPOINTS = {
    "registry": ["registry"],
    "details": ["details"],
    "reviews": ["reviews"],
    "players": ["players"],
    "tags": ["tags"],
    "achievements": ["achievement_schema", "achievement_rates"],
}
JOBS = list(JOB_ENDPOINTS)
CATALOGUE_TABLES = ["apps", "details", *X.CHILD_TABLES, "reviews", "players", "tags", "achievements",
                    "rejects"]


def _ddl(table: str, *without: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[table].fields
                     if f.name not in without)


_INVALID = "endpoint string, app_id bigint, fetched_at timestamp, stage string, table_name string, reason string"
# Columns of the stored tables, besides the response and the run that every row carries.
STORED = {t: _ddl(t) for t in ["details", *X.CHILD_TABLES, "players"]} | {
    "apps": _ddl("apps") + ", pos int",
    "reviews": _ddl("reviews", "name"),
    "tags": _ddl("tags") + ", pos int",
    "definitions": _ddl("achievements", "global_unlock_pct") + ", named boolean, pos int",
    "rates": "app_id bigint, achievement_apiname string, global_unlock_pct double",
    "invalid_details": _INVALID,
    "invalid_players": _INVALID,
    "failed": _INVALID,
    "broken_lines": "stage string, reason string",
    "label_sketches": "source string, label string, sketch binary",
}


class Warehouse(warehouse.Warehouse):
    """The catalogue tables as the ingest keeps them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STORED)

    def read(self, table: str) -> DataFrame:
        """A catalogue table with its declared columns."""
        rows = self._readers().get(table, lambda: self.current(table, "details"))()
        return rows.select(*schemas.TABLES[table].fieldNames())

    def _readers(self) -> dict:
        return {
            "apps": lambda: self.current("apps", "registry"),
            "players": lambda: self.current("players", "players"),
            "tags": lambda: self.current("tags", "tags"),
            "reviews": self._reviews,
            "achievements": lambda: X.with_rates(self.current("definitions", "achievement_schema"),
                                                 self.current("rates", "achievement_rates").drop("seq", "run")),
            "rejects": self._rejects,
        }

    def _reviews(self) -> DataFrame:
        names = X.registry_latest(self.current("apps", "registry")).select("app_id", "name")
        games = self.handled("details").where("is_game").select(F.col("subject").alias("app_id"))
        return (self.current("reviews", "reviews").join(games, "app_id", "left_semi")
                .join(names, "app_id", "left"))

    def _rejects(self) -> DataFrame:
        return (self.current("failed", "failures")
                .unionByName(self.current("invalid_details", "details"))
                .unionByName(self.current("invalid_players", "players"))
                # A broken line belongs to no response, so it has no seq of its own.
                .unionByName(self.current("broken_lines", "lines").drop("seq"), allowMissingColumns=True))


def run_registry(responses: DataFrame, wh: Warehouse) -> None:
    """Flatten registry pages not flattened before into the ``apps`` table."""
    pages = X.of_endpoint(responses, "registry")
    new = publish(wh.spark, wh.earlier(pages.select("seq").distinct(), "registry", "seq"), "new-pages")
    wh.append("registry", new, {"apps": X.registry_rows(pages).join(new, "seq", "left_semi")}, "seq")


def run_details(responses: DataFrame, wh: Warehouse) -> None:
    """Details and its six child tables from each app's first valid payload."""
    # Read back from storage, the payloads feed eight tables without the plan that chose them.
    first = publish(wh.spark, wh.earlier(X.first_details(responses), "details", "requested_id"), "first-details")

    def checked(table: str) -> DataFrame:
        return publish(wh.spark, X.child_elements(first, table), f"elements-{table}")

    elements = dict(zip(X.CHILD_TABLES, together(wh.spark, *[partial(checked, table) for table in X.CHILD_TABLES])))
    wh.append("details", first, {
        "details": X.details_rows(first),
        **{table: X.child_rows(first, table, elements[table]) for table in X.CHILD_TABLES},
        "invalid_details": X.details_validation_rejects(first, elements).drop("status"),
    }, "requested_id")


def run_reviews(responses: DataFrame, wh: Warehouse) -> None:
    """The summary of each app's first successful reviews response."""
    first = publish(wh.spark, wh.earlier(X.first_reviews(responses), "reviews"), "first-reviews")
    wh.append("reviews", first, {"reviews": X.reviews_rows(first)})


def run_players(responses: DataFrame, wh: Warehouse) -> None:
    """One player-count snapshot per app from its first usable response."""
    first = publish(wh.spark, wh.earlier(X.first_players(responses), "players"), "first-players")
    wh.append("players", first, {"players": X.players_rows(first),
                                 "invalid_players": X.player_validation_rejects(first).drop("status")})


def run_tags(responses: DataFrame, wh: Warehouse) -> None:
    """Tag anchors of each app's first usable store page."""
    first = publish(wh.spark, wh.earlier(X.first_pages(responses), "tags"), "first-pages")
    wh.append("tags", first, {"tags": X.tags_table(responses, first)})


def run_achievements(responses: DataFrame, wh: Warehouse) -> None:
    """Achievement definitions and unlock rates, each from its own first response per app."""
    def run(endpoint: str, table: str, firsts: Callable, rows: Callable) -> None:
        first = publish(wh.spark, wh.earlier(firsts(responses), endpoint), f"first-{table}")
        wh.append(endpoint, first, {table: rows(first)})

    together(wh.spark,
             partial(run, "achievement_schema", "definitions", X.first_schemas, X.achievement_definitions),
             partial(run, "achievement_rates", "rates", X.first_rates, X.rate_rows))


def run_failures(responses: DataFrame, wh: Warehouse, jobs: list[str]) -> None:
    """List fetch and parse failures not listed before, of the endpoints of ``jobs``."""
    endpoints = [e for job in jobs for e in JOB_ENDPOINTS[job]]
    failed = X.response_rejects(X.of_endpoint(responses, *endpoints)).drop("status")
    new = publish(wh.spark, wh.earlier(failed, "failures", "seq"), "new-failures")
    wh.append("failures", new, {"failed": new}, "seq")


RUNNERS = {
    "registry": run_registry,
    "details": run_details,
    "reviews": run_reviews,
    "players": run_players,
    "tags": run_tags,
    "achievements": run_achievements,
}


def ingest(responses: DataFrame, wh: Warehouse, jobs: list[str] | None = None) -> None:
    """Run the ingest jobs (all by default) over one batch of landed responses."""
    jobs = jobs or JOBS
    if "reviews" in jobs and "details" not in jobs and not wh.has_run("details"):
        # Without details no app is known to be a game.
        jobs = ["details", *jobs]
    together(wh.spark, *[partial(RUNNERS[job], responses, wh) for job in jobs],
             partial(run_failures, responses, wh, jobs))


def ingest_lines(lines: DataFrame, wh: Warehouse, jobs: list[str] | None = None) -> None:
    """Run the ingest jobs over responses landed as JSON lines.

    The lines are parsed once, whatever the number of jobs. Broken ones are listed among
    the rejects, each once however often its file lands.
    """
    landed = publish(wh.spark, parse_lines(lines), "landed-lines")
    broken = publish(wh.spark, wh.earlier(landed.where("line is not null").select(F.col("line").alias("seq")).distinct(),
                                          "lines", "seq"), "broken-lines")
    wh.append("lines", broken, {"broken_lines": broken.select(
        "seq", F.lit("parse").alias("stage"), F.lit("line is not a whole response").alias("reason"))}, "seq")
    ingest(landed.where("line is null").drop("line"), wh, jobs)


def ingest_folder(spark: SparkSession, root: str, warehouse: str | None = None,
                  jobs: list[str] | None = None) -> Warehouse:
    """Ingest the ``responses`` table of a folder into a warehouse (a new one by default)."""
    configure(spark)
    wh = Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"))
    ingest(catalogue(spark, root, "responses")["responses"], wh, jobs)
    return wh


# --------------------------------------------------------------------------- jobs

def ingest_registry(spark: SparkSession, root: str) -> DataFrame:
    """The app registry flattened from every landed registry page."""
    return ingest_folder(spark, root, jobs=["registry"]).read("apps")


def ingest_details(spark: SparkSession, root: str) -> DataFrame:
    """The details table (its six child tables are written alongside)."""
    return ingest_folder(spark, root, jobs=["details"]).read("details")


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review summaries of confirmed games, named from the registry."""
    return ingest_folder(spark, root, jobs=["registry", "details", "reviews"]).read("reviews")


def ingest_players(spark: SparkSession, root: str) -> DataFrame:
    """One current player count per app."""
    return ingest_folder(spark, root, jobs=["players"]).read("players")


def ingest_tags(spark: SparkSession, root: str) -> DataFrame:
    """User tags from each app's first usable store page."""
    return ingest_folder(spark, root, jobs=["tags"]).read("tags")


def ingest_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Achievement definitions with global unlock rates."""
    return ingest_folder(spark, root, jobs=["achievements"]).read("achievements")


def _usable_registry(spark: SparkSession, path: str) -> bool:
    """Whether a registry with app ids is stored at ``path``, judged by its own schema."""
    if not exists(spark, path):
        return False
    try:
        return "app_id" in spark.read.parquet(path).columns
    except AnalysisException:  # No Parquet table, such as an empty folder.
        return False


def registry_cache(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The stored registry when there is a usable one; else rebuilt from pages and stored.

    ``stored`` defaults to the folder's own ``apps`` table. Where something else lies at
    that place it is left alone, and the rebuilt table is kept beside it, in a folder
    whose name ends in ``-rebuilt``. The next call finds what this one stored.
    """
    configure(spark)
    place = stored or table_path(root, "apps", spark)
    places = [place, f"{place}-rebuilt"]
    path = next((p for p in places if _usable_registry(spark, p)), None)
    if path is None:
        path = next((p for p in places if not exists(spark, p)), places[-1])
        rows = X.registry_rows(catalogue(spark, root, "responses")["responses"])
        rows.select(*schemas.APPS.fieldNames()).write.parquet(path)
    return spark.read.schema(schemas.APPS).parquet(path)


def catalogue_refresh(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end batch run over landed responses.

    Ingests every response into a new warehouse, then builds the revenue table,
    the master feature table, both pair tables and the demand model from the
    ingested tables. Returns the row count of every table produced.
    """
    from shelfwise.plans import catalogue as C
    from shelfwise.plans import model as M
    wh = ingest_folder(spark, root)
    folder = wh.root + "/_tables"
    together(spark, *[partial(publish, spark, wh.read(table), table, f"{folder}/{table}.parquet")
                      for table in CATALOGUE_TABLES])
    counts = [(t, spark.read.parquet(f"{folder}/{t}.parquet").count()) for t in CATALOGUE_TABLES]
    counts.append(("revenue", C.revenue_estimates(spark, folder, wh.root + "/revenue").count()))
    C.master_features(spark, folder, wh.root + "/master")
    counts.append(("master", spark.read.parquet(wh.root + "/master").count()))
    counts.append(("dev_pub_pairs", C.dev_pub_pairs(spark, folder, wh.root + "/dev_pub_pairs").count()))
    counts.append(("cat_genre_pairs",
                   C.cat_genre_pairs(spark, folder, wh.root + "/cat_genre_pairs").count()))
    counts.append(("coefficients",
                   M.refit_coefficients(spark, folder, wh.root + "/model_coefficients").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
