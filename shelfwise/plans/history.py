"""Jobs that set the stored tables against newer landed responses.

Observations are compared by the time they were made, never by their order of arrival.
Every function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import extract as X
from shelfwise.operators.keys import distinct_ids, games_only
from shelfwise.operators.revenue import unit_bands
from shelfwise.plans.common import catalogue, publish


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per game, units sold since the stored reviews, estimated from the growth in reviews.

    The latest stored total is compared with the latest landed one, where that is later.
    Vanished reviews leave ``new_reviews`` negative and count as no sales.
    """
    t = catalogue(spark, root, "reviews", "responses", "details")
    earlier = (t["reviews"].where("total_reviews is not null").groupBy("app_id")
               .agg(F.max(F.struct("collection_date_utc", "total_reviews")).alias("earlier")))
    later = (X.review_summaries(t["responses"]).where("total_reviews is not null").groupBy("app_id")
             .agg(F.max(F.struct("fetched_at", "seq", "total_reviews")).alias("later")))
    grown = (earlier.join(later, "app_id")
             .join(distinct_ids(games_only(t["details"])), "app_id", "left_semi")
             .select("app_id", F.col("earlier.collection_date_utc").alias("from_time"),
                     F.col("later.fetched_at").alias("to_time"),
                     (F.col("later.total_reviews") - F.col("earlier.total_reviews")).alias("new_reviews"))
             .where("to_time > from_time"))
    days = (F.unix_micros("to_time") - F.unix_micros("from_time")) / F.lit(86_400e6)
    return (unit_bands(grown.withColumn("total_reviews", F.greatest("new_reviews", F.lit(0))))
            .drop("total_reviews").withColumn("units_per_day", F.col("units_sold") / days))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per app and currency, the periods in which its price stayed the same.

    Prices come from the stored table and from every landed details payload; one bad
    price entry voids those of its own response only. Of several prices at one time the
    lowest counts, so each time is one row before an app's history is put in order.
    """
    t = catalogue(spark, root, "prices", "responses")
    payloads = X.valid_payloads(t["responses"])
    landed = X.child_table(payloads, "prices", X.child_elements(payloads, "prices", whole="seq"))
    columns = ["app_id", "currency", "collection_date", "final", "initial"]
    seen = (t["prices"].select(columns).union(landed.select(columns))
            .groupBy("app_id", "currency", "collection_date")
            .agg(F.min(F.struct("final", "initial")).alias("price")))
    same_app = Window.partitionBy("app_id", "currency")
    in_order = same_app.orderBy("collection_date")
    changed = F.when(F.col("price") == F.lag("price").over(in_order), 0).otherwise(1)
    periods = (seen.withColumn("changed", changed)
               .withColumn("period", F.sum("changed").over(in_order))
               .groupBy("app_id", "currency", "period")
               .agg(F.first("price").alias("price"), F.min("collection_date").alias("valid_from"),
                    F.count(F.lit(1)).alias("observations")))
    return periods.select(
        "app_id", "currency", "price.initial", "price.final", "valid_from",
        F.lead("valid_from").over(same_app.orderBy("period")).alias("valid_to"), "observations")


def details_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The details table with each app's row replaced by its latest landed payload.

    An older payload that lands late replaces nothing. Rows of the same time are settled
    by landed before stored, then by the later response, then by their values, so a second
    refresh with the same responses changes nothing.
    """
    t = catalogue(spark, root, "details", "responses")
    names = schemas.DETAILS.fieldNames()
    landed = X.details_rows(X.valid_payloads(t["responses"]))
    candidates = (landed.select(F.lit(0).alias("is_stored"), "seq", *names)
                  .union(t["details"].select(F.lit(1), F.lit(0).cast("bigint"), *names)))
    # The smallest struct is the newest row, as times and sequence numbers are negated.
    ranked = F.struct((-F.unix_micros("collection_date")).alias("age"), "is_stored",
                      (-F.col("seq")).alias("arrival"), F.struct(*names).alias("row"))
    newest = candidates.groupBy("app_id").agg(F.min(ranked).alias("newest")).select("newest.row.*")
    return publish(spark, newest, "details_refreshed", out)
