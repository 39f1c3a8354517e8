"""Jobs over the flat catalogue tables: revenue, pairs, labels, features, reports.

Every function takes a session and the folder holding the tables and returns
a DataFrame; the ones that produce stored tables also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import labels as L
from shelfwise.operators import pairs as P
from shelfwise.operators import revenue as R
from shelfwise.operators.features import master_table
from shelfwise.operators.keys import (count_per_key, distinct_ids, first_game_details,
                                      first_per_key, nonempty, pending)
from shelfwise.plans.common import catalogue, publish
from shelfwise.session import scratch_dir
from shelfwise.sources.tables import read_csv_table, write_csv_table


# --------------------------------------------------------------------------- revenue

def revenue_estimates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Units and revenue per review row of each game, written as the revenue table."""
    t = catalogue(spark, root, "reviews", "details", "prices")
    df = R.revenue_estimates(t["reviews"], t["details"], t["prices"])
    return publish(spark, df, "revenue", out)


def revenue_estimates_deduped(spark: SparkSession, root: str) -> DataFrame:
    """One revenue estimate per game (repeated details and prices do not multiply)."""
    t = catalogue(spark, root, "reviews", "details", "prices")
    return R.revenue_estimates_deduped(t["reviews"], t["details"], t["prices"])


def _revenue_by(spark: SparkSession, root: str, table: str, column: str,
                out_column: str) -> DataFrame:
    t = catalogue(spark, root, "reviews", "details", "prices", table)
    rev = R.revenue_estimates(t["reviews"], t["details"], t["prices"])
    out = R.revenue_by_label(rev, t[table], column, out_column)
    return out.select(out_column, "games", "units_sold", "revenue")


def revenue_by_developer(spark: SparkSession, root: str) -> DataFrame:
    """Total estimated revenue, units and games per developer name."""
    return _revenue_by(spark, root, "developers", "developers", "developers")


def revenue_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Total estimated revenue, units and games per publisher name."""
    return _revenue_by(spark, root, "publishers", "publishers", "publishers")


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Total estimated revenue, units and games per genre description."""
    return _revenue_by(spark, root, "genres", "description", "genre")


def top_games_by_revenue(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The games with the highest estimated revenue (one estimate per game)."""
    return R.top_by_revenue(revenue_estimates_deduped(spark, root), n)


# --------------------------------------------------------------------------- pairs

def dev_pub_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unordered developer / publisher co-occurrence counts, written as a table."""
    t = catalogue(spark, root, "developers", "publishers")
    df = P.developer_publisher_pairs(t["developers"], t["publishers"])
    return publish(spark, df, "dev_pub_pairs", out)


def dev_pub_pairs_directed(spark: SparkSession, root: str) -> DataFrame:
    """Developer -> publisher counts that keep the two roles apart."""
    t = catalogue(spark, root, "developers", "publishers")
    return P.developer_publisher_pairs(t["developers"], t["publishers"], directed=True)


def cat_genre_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unordered category / genre co-occurrence counts, written as a table."""
    t = catalogue(spark, root, "categories", "genres")
    df = P.category_genre_pairs(t["categories"], t["genres"])
    return publish(spark, df, "cat_genre_pairs", out)


def pair_counts_generic(spark: SparkSession, root: str) -> DataFrame:
    """The generic pair counter on tags x genres."""
    t = catalogue(spark, root, "tags", "genres")
    return P.pair_counts(t["tags"], "tag_name", t["genres"], "description")


# --------------------------------------------------------------------------- per-app counts

def first_game_details_job(spark: SparkSession, root: str) -> DataFrame:
    """One details row per game: its earliest collected row typed ``game``."""
    t = catalogue(spark, root, "details")
    return first_game_details(t["details"], ["name", "type", "is_free", "controller_support",
                                             "collection_date"])


def dlc_counts(spark: SparkSession, root: str) -> DataFrame:
    """Add-on rows per parent app, null add-ons and repeats included."""
    return count_per_key(catalogue(spark, root, "dlc")["dlc"], "app_id", "dlc_count")


def achievement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Achievement rows per app."""
    t = catalogue(spark, root, "achievements")
    return count_per_key(t["achievements"], "app_id", "achievements_count")


def max_review_totals(spark: SparkSession, root: str) -> DataFrame:
    """Largest review total per app and its number of review rows."""
    reviews = catalogue(spark, root, "reviews")["reviews"]
    return reviews.groupBy("app_id").agg(F.max("total_reviews").alias("total_reviews"),
                                         F.count(F.lit(1)).alias("review_rows"))


# --------------------------------------------------------------------------- labels

def _label_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return catalogue(spark, root, "genres", "tags", "categories")


def label_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per genre, tag and category label, ranked within each source."""
    return L.label_frequencies(_label_tables(spark, root))


def top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The top 10 genres, 50 tags and 25 categories used as features."""
    return L.top_labels(_label_tables(spark, root))


def label_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps and games carrying each label."""
    t = catalogue(spark, root, "genres", "tags", "categories", "details")
    games = first_game_details(t["details"], ["type"]).select("app_id")
    return L.label_app_counts(t, games).select("source", "label", "apps", "games")


def approx_label_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct apps per label (HyperLogLog++), for huge catalogues."""
    return L.approx_label_app_counts(_label_tables(spark, root))


def multi_hot_genres(spark: SparkSession, root: str) -> DataFrame:
    """Per app, indicators of its top-10 genres and ``Other``, minus the first level."""
    return L.multi_hot_long(catalogue(spark, root, "genres")["genres"], "app_id",
                            "description", 10)


def multi_hot_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per app, indicators of its top-50 tags and ``Other``, minus the first level."""
    return L.multi_hot_long(catalogue(spark, root, "tags")["tags"], "app_id", "tag_name", 50)


def multi_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per app, indicators of its top-25 categories and ``Other``, minus the first level."""
    return L.multi_hot_long(catalogue(spark, root, "categories")["categories"], "app_id",
                            "description", 25)


def one_hot_controller(spark: SparkSession, root: str) -> DataFrame:
    """Per game, controller-support indicators for all levels but the first."""
    games = first_game_details(catalogue(spark, root, "details")["details"],
                               ["controller_support"])
    return L.one_hot_long(games, "app_id", "controller_support")


def one_hot_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed app, review-score indicators for all scores but the lowest."""
    return L.one_hot_long(catalogue(spark, root, "reviews")["reviews"], "app_id",
                          "review_score")


# --------------------------------------------------------------------------- master table

def master_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-game feature table: written wide, returned as (app_id, feature, value)."""
    master = master_table(catalogue(spark, root))
    stored = publish(spark, master.frame, "master_frame")
    written = type(master)(stored, master.features)
    publish(spark, written.wide(), "master", out)
    return written.long()


# --------------------------------------------------------------------------- reports

def catalogue_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per app type, how many apps have reviews, prices, tags and achievements."""
    t = catalogue(spark, root, "details", "reviews", "prices", "tags", "achievements")
    types = first_per_key(t["details"], "app_id", ["collection_date"], ["type"])
    out = types
    flags = []
    for table in ("reviews", "prices", "tags", "achievements"):
        flag = f"with_{table}"
        out = out.join(distinct_ids(t[table]).withColumn(flag, F.lit(1)), "app_id", "left")
        flags.append(flag)
    return out.groupBy("type").agg(F.count(F.lit(1)).alias("apps"),
                                   *[F.count(f).alias(f) for f in flags])


def approx_review_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of review totals per genre among games."""
    t = catalogue(spark, root, "reviews", "genres", "details")
    games = first_game_details(t["details"], ["type"]).select("app_id")
    totals = (t["reviews"].groupBy("app_id").agg(F.max("total_reviews").alias("total"))
              .where(F.col("total").isNotNull()))
    genres = (t["genres"].where(nonempty("description"))
              .select("app_id", F.col("description").alias("genre")).distinct())
    rows = totals.join(games, "app_id").join(genres, "app_id")
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("genre").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
            .select("genre", "games", F.col("q")[0].cast("long").alias("q1"),
                    F.col("q")[1].cast("long").alias("median"),
                    F.col("q")[2].cast("long").alias("q3")))


def registry_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct app ids of the stored registry."""
    return distinct_ids(catalogue(spark, root, "apps")["apps"])


def pending_apps(spark: SparkSession, root: str, table: str = "details") -> DataFrame:
    """Registry ids not yet present in an output table (empty if it is missing)."""
    from shelfwise.sources.tables import read_optional, table_path
    t = catalogue(spark, root, "apps")
    done = read_optional(spark, table_path(root, table, spark), schemas.TABLES[table])
    return pending(t["apps"], done)


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per output table: registry ids, ids processed and ids remaining."""
    t = catalogue(spark, root, "apps", "details", "reviews", "tags", "achievements")
    registry = distinct_ids(t["apps"]).withColumn("_listed", F.lit(1))
    parts = []
    for table in ("details", "reviews", "tags", "achievements"):
        done = distinct_ids(t[table]).withColumn("_done", F.lit(1))
        both = registry.join(done, "app_id", "full")
        parts.append(both.agg(
            F.lit(table).alias("table_name"),
            F.count("_listed").alias("total"),
            F.count("_done").alias("processed"),
            F.count(F.when(F.col("_listed").isNotNull() & F.col("_done").isNull(), 1))
            .alias("remaining")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export details as CSV with a header and read it back with its declared types."""
    details = catalogue(spark, root, "details")["details"]
    path = out or scratch_dir(spark, "details_csv")
    write_csv_table(details, path)
    return read_csv_table(spark, path, schemas.DETAILS)
