"""Reports over the stored tables: discounts, how genres are received, and upkeep checks.

Every function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import extract as X
from shelfwise.operators.keys import distinct_ids, games_only, nonempty
from shelfwise.operators.ranks import running_total
from shelfwise.operators.revenue import revenue_estimates_deduped
from shelfwise.plans.common import FLAT_TABLES, catalogue


def price_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per currency and day: games with a price, how many are discounted, and by how much.

    A game counts once per currency and day, with its deepest discount. Currencies are
    never converted; averages cover discounted games only and are null without any.
    """
    t = catalogue(spark, root, "prices", "details")
    deepest = F.min(F.struct((-F.col("discount_percent")).alias("minus_discount"), "final",
                             (-F.col("initial")).alias("minus_initial")))
    games = (t["prices"].join(distinct_ids(games_only(t["details"])), "app_id", "left_semi")
             .groupBy("currency", F.to_date("collection_date").alias("day"), "app_id")
             .agg(deepest.alias("price")))
    discount, final, initial = -F.col("price.minus_discount"), F.col("price.final"), -F.col("price.minus_initial")

    def over_discounted(value):
        return F.avg(F.when(discount > 0, value))

    return games.groupBy("currency", "day").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(discount > 0, 1)).alias("discounted_games"),
        over_discounted(discount).alias("avg_discount_percent"),
        over_discounted(final / 100.0).alias("avg_final_price"),
        over_discounted((initial - final) / 100.0).alias("avg_saving"))


def review_score_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and review score: the games with that score and their share of the genre.

    A game's score is that of its row with the most reviews; games never scored are left out.
    """
    t = catalogue(spark, root, "reviews", "genres", "details")
    best = F.max(F.struct("total_reviews", "collection_date_utc", "review_score"))
    scores = (t["reviews"].where("review_score is not null")
              .join(distinct_ids(games_only(t["details"])), "app_id", "left_semi")
              .groupBy("app_id").agg(best["review_score"].alias("review_score")))
    genres = (t["genres"].where(nonempty("description"))
              .select("app_id", F.col("description").alias("genre")).distinct())
    bands = genres.join(scores, "app_id").groupBy("genre", "review_score").agg(
        F.count(F.lit(1)).alias("games"))
    return bands.withColumn("share", F.col("games") / F.sum("games").over(Window.partitionBy("genre")))


def tag_pair_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of tags, the games that carry both and what they typically earn.

    Medians are exact. They are read off one global order of pairs and revenues, which is
    sorted by ranges, so a pair of very common tags is never held by one task.
    """
    t = catalogue(spark, root, "tags", "reviews", "details", "prices")
    earning = (revenue_estimates_deduped(t["reviews"], t["details"], t["prices"])
               .where("revenue is not null").select("app_id", "revenue"))
    tags = t["tags"].where(nonempty("tag_name")).select("app_id", "tag_name").distinct()
    pair = ["tag_a", "tag_b"]
    both = (tags.join(earning, "app_id").withColumnRenamed("tag_name", "tag_a")
            .join(tags.withColumnRenamed("tag_name", "tag_b"), "app_id").where("tag_a < tag_b"))
    counts = both.groupBy(*pair, "revenue").agg(F.count(F.lit(1)).alias("copies"))
    placed = running_total(counts, [F.col(c) for c in (*pair, "revenue")], "copies", "before")
    totals = placed.groupBy(*pair).agg(F.sum("copies").alias("games"), F.min("before").alias("start"),
                                       F.max("revenue").alias("max_revenue"))

    def revenue_at(rank):
        held = F.col("start") + F.floor(rank) - F.col("before")
        return F.max(F.when((held >= 0) & (held < F.col("copies")), F.col("revenue")))

    middle = (revenue_at((F.col("games") - 1) / 2) + revenue_at(F.col("games") / 2)) / 2
    return (placed.join(totals, pair).groupBy(*pair, "games", "max_revenue")
            .agg(middle.alias("median_revenue"))
            .select(*pair, "games", "median_revenue", "max_revenue"))


def stale_apps(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose registry entry changed after their details were collected."""
    t = catalogue(spark, root, "responses", "details")
    listed = X.registry_latest(X.registry_rows(t["responses"])).select("app_id", "last_modified")
    collected = t["details"].groupBy("app_id").agg(F.max("collection_date").alias("collected_at"))
    # Whole seconds suffice: an integer exceeds a number if and only if it exceeds its floor.
    return listed.join(collected, "app_id").where(F.col("last_modified") > F.unix_seconds("collected_at"))


def catalogue_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table: repeated rows, apps with several rows, and apps that the registry
    or the details table lacks. An empty table gives zeros."""
    t = catalogue(spark, root)
    per_app = reduce(DataFrame.unionByName, [
        t[name].groupBy(*t[name].columns).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("app_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("table_name", F.lit(name)) for name in FLAT_TABLES])
    same_app = Window.partitionBy("app_id")

    def known_to(name):
        return F.max(F.col("table_name") == name).over(same_app)

    def apps_where(condition):
        return F.count(F.when(condition, F.col("app_id")))

    found = (per_app.withColumn("listed", known_to("apps")).withColumn("detailed", known_to("details"))
             .groupBy("table_name").agg(
                 F.sum("rows").alias("row_count"), F.count("app_id").alias("app_count"),
                 F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                 apps_where(F.col("rows") > 1).alias("multi_row_apps"),
                 apps_where(~F.col("listed")).alias("unlisted_apps"),
                 apps_where(~F.col("detailed")).alias("apps_without_details")))
    names = spark.createDataFrame([(name,) for name in FLAT_TABLES], "table_name string")
    return names.join(found, "table_name", "left").fillna(0)
