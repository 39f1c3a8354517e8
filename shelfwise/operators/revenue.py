"""Unit-sales and revenue estimates from review counts (the review-multiplier method).

Units sold are estimated as ``total_reviews * multiplier`` with a band of
``multiplier -/+ tolerance``; revenue multiplies each unit figure by the list
price. Discounts and currency are ignored, and a game without a price has null
revenue, never zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.keys import first_game_details, games_only, nonempty, pick_per_key

MULTIPLIER = 30
TOLERANCE = 15

UNIT_COLUMNS = ["units_sold_lowerbound", "units_sold", "units_sold_upperbound"]
REVENUE_COLUMNS = ["revenue_lowerbound", "revenue", "revenue_upperbound"]


def unit_bands(df: DataFrame, multiplier: int = MULTIPLIER, tolerance: int = TOLERANCE) -> DataFrame:
    """Add the units sold that ``total_reviews`` stand for, with their lower and upper bound."""
    factors = [multiplier - tolerance, multiplier, multiplier + tolerance]
    return df.withColumns({
        name: F.col("total_reviews") * F.lit(factor).cast("long")
        for name, factor in zip(UNIT_COLUMNS, factors)})


def _revenue_bands(df: DataFrame) -> DataFrame:
    return df.withColumns({
        rev: F.col(units) * F.col("initial_price")
        for units, rev in zip(UNIT_COLUMNS, REVENUE_COLUMNS)})


def list_price(prices: DataFrame) -> DataFrame:
    """``(app_id, initial_price)`` with the price in currency units (cents / 100)."""
    return prices.select("app_id", (F.col("initial") / F.lit(100.0)).alias("initial_price"))


def estimate_units(reviews: DataFrame, details: DataFrame,
                   multiplier: int = MULTIPLIER, tolerance: int = TOLERANCE) -> DataFrame:
    """Review rows of games, all their columns kept, with unit bands.

    Game details are not deduplicated, so an app listed twice as a game gives
    two rows per review row.
    """
    games = games_only(details).select("app_id")
    return unit_bands(reviews.join(games, "app_id"), multiplier, tolerance)


def estimate_revenue(units: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the list price (left join, one row per price row) and revenue bands."""
    priced = units.join(list_price(prices), "app_id", "left")
    return _revenue_bands(priced)


def revenue_estimates(reviews: DataFrame, details: DataFrame, prices: DataFrame,
                      multiplier: int = MULTIPLIER, tolerance: int = TOLERANCE) -> DataFrame:
    units = estimate_units(reviews.select("app_id", "name", "total_reviews"), details, multiplier, tolerance)
    return estimate_revenue(units, prices).select(
        "app_id", "name", "total_reviews", *UNIT_COLUMNS, "initial_price", *REVENUE_COLUMNS)


def revenue_estimates_deduped(reviews: DataFrame, details: DataFrame, prices: DataFrame,
                              multiplier: int = MULTIPLIER,
                              tolerance: int = TOLERANCE) -> DataFrame:
    """One estimate per game, so repeated details or prices do not multiply rows.

    Reviews: the row with the largest total (nulls last), ties by the latest
    collection. Price: the latest collected row, ties by the smaller price.
    """
    games = first_game_details(details, ["type"]).select("app_id")
    best_reviews = pick_per_key(
        reviews, "app_id", [F.col("total_reviews"), F.col("collection_date_utc")],
        ["total_reviews"], last=True)
    latest_price = pick_per_key(
        prices, "app_id", [F.col("collection_date"), -F.col("initial")],
        ["initial"], last=True)
    units = unit_bands(games.join(best_reviews, "app_id"), multiplier, tolerance)
    priced = units.join(list_price(latest_price), "app_id", "left")
    return _revenue_bands(priced).select(
        "app_id", "total_reviews", *UNIT_COLUMNS, "initial_price", *REVENUE_COLUMNS)


def one_estimate_per_app(revenue: DataFrame) -> DataFrame:
    """Per app the revenue row with the largest revenue (nulls last), then price.

    Rows still tied (no price, so no revenue) keep the most units.
    """
    return pick_per_key(revenue, "app_id",
                        [F.col("revenue"), F.col("initial_price"), F.col("units_sold")],
                        ["units_sold", "revenue"], last=True)


def revenue_by_label(revenue: DataFrame, labels: DataFrame, label_column: str,
                     out_column: str) -> DataFrame:
    """Total revenue, units and distinct games per label over one estimate per app.

    A label repeated for one app counts once; a game with several labels counts
    in each of them.
    """
    per_app = one_estimate_per_app(revenue)
    app_labels = (labels.where(nonempty(label_column))
                  .select("app_id", F.col(label_column).alias(out_column))
                  .distinct())
    joined = per_app.join(app_labels, "app_id")
    return joined.groupBy(out_column).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.sum("revenue").alias("revenue"))


def top_by_revenue(estimates: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` estimates with the largest revenue; ties by units, then app id."""
    ordered = [F.col("revenue").desc(), F.col("units_sold").desc(), F.col("app_id").asc()]
    top = (estimates.where(F.col("revenue").isNotNull())
           .orderBy(*ordered).limit(n))
    return top.select(
        F.row_number().over(Window.orderBy(*ordered)).alias("rank"),
        "app_id", "units_sold", "initial_price", "revenue")
