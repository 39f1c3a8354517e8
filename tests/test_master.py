"""The master feature table agrees with the single-attribute encoders and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.features import master_table
from shelfwise.plans import catalogue as C


def test_master_blocks_match_encoders(spark, small):
    long = C.master_features(spark, small).cache()
    games = C.first_game_details_job(spark, small).select("app_id")
    # Every game appears, each copy carrying the same feature list.
    per_app = long.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"))
    assert per_app.join(games, "app_id", "left_anti").count() == 0
    assert games.join(per_app, "app_id", "left_anti").count() == 0
    features = [r["feature"] for r in long.select("feature").distinct().collect()]
    assert features.count("total_reviews") == 1 and "is_free" in features

    genres = (C.multi_hot_genres(spark, small)
              .select("app_id", F.concat(F.lit("genres_description_"), "level").alias("feature"),
                      F.col("value").cast("double").alias("value"))
              .join(games, "app_id", "left_semi"))
    got = long.join(genres.select("app_id", "feature").distinct(), ["app_id", "feature"],
                    "left_semi").distinct()
    assert genres.exceptAll(got).count() == 0

    dlc = C.dlc_counts(spark, small).join(games, "app_id", "left_semi")
    from_master = long.where("feature = 'dlc_count' AND value > 0").select(
        "app_id", F.col("value").cast("long").alias("dlc_count")).distinct()
    assert dlc.exceptAll(from_master).count() == 0 and from_master.exceptAll(dlc).count() == 0

    # k revenue rows of a game give k copies of its features.
    copies = (C.revenue_estimates(spark, small).groupBy("app_id").count()
              .withColumnRenamed("count", "k"))
    width = len(features)
    check = per_app.join(copies, "app_id", "left").select(
        "app_id", "n", F.coalesce("k", F.lit(1)).alias("k"))
    assert check.where(F.col("n") != F.col("k") * width).count() == 0
    long.unpersist()


def test_every_block_of_features_by_hand(spark):
    day = dt.datetime(2025, 10, 1)
    rows = {
        "details": [(1, "A", "game", True, "full"), (2, "B", "game", False, "partial"), (3, "C", "game", None, "Unknown"),
                    (4, "not a game", "dlc", True, "none")],
        "reviews": [(1, 8, 100), (1, 5, 90), (2, 7, None), (4, 9, 1)],
        "dlc": [(1, 10), (1, None), (1, 10), (4, 1)],
        "genres": [(1, "Indie"), (1, "Action"), (2, "Indie"), (2, None), (3, "Indie")],
        "tags": [(1, "rare"), (2, "common"), (3, "common")],
        "categories": [(1, "Co-op"), (2, ""), (4, "Co-op")],
        "achievements": [(2, "x"), (2, "y")],
        "prices": [(1, 1999), (1, 999), (2, 500)],
    }
    columns = {
        "details": ["app_id", "name", "type", "is_free", "controller_support"],
        "reviews": ["app_id", "review_score", "total_reviews"], "dlc": ["app_id", "dlc"],
        "genres": ["app_id", "description"], "tags": ["app_id", "tag_name"], "categories": ["app_id", "description"],
        "achievements": ["app_id", "achievement_apiname"], "prices": ["app_id", "initial"],
    }
    tables = {}
    for name, data in rows.items():
        schema = schemas.TABLES[name]
        filled = [tuple(dict(zip(columns[name], row)).get(f.name, day if f.dataType.typeName() == "timestamp" else None)
                        for f in schema.fields) for row in data]
        tables[name] = spark.createDataFrame(filled, schema)
    master = master_table(tables, genres_top=1, tags_top=1, categories_top=1)
    assert [f.name for f in master.features] == [
        "is_free", "controller_support_full", "controller_support_partial",
        "review_score_7", "review_score_8", "review_score_9", "dlc_count", "genres_description_Other",
        "tag_name_common", "cats_description_Other", "achievements_count", "initial_price", "total_reviews"]
    got = sorted(tuple(float(v) for v in (r[0], *r[3:])) for r in master.wide().collect())
    assert got == [
        (1, 1, 1, 0, 0, 1, 0, 3, 1, 0, 0, 0, 9.99, 100), (1, 1, 1, 0, 0, 1, 0, 3, 1, 0, 0, 0, 9.99, 100),
        (1, 1, 1, 0, 0, 1, 0, 3, 1, 0, 0, 0, 19.99, 100), (1, 1, 1, 0, 0, 1, 0, 3, 1, 0, 0, 0, 19.99, 100),
        (2, 0, 0, 1, 1, 0, 0, 0, 1, 1, 1, 2, 5, 0), (3, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0)]
