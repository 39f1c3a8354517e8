"""The wide per-game feature table (the "master" table).

One row per game (and per revenue row of the game), holding: is_free, one-hot
controller support and review score, add-on and achievement counts, top-N
multi-hot genres, tags and categories, list price and the review total, which
comes last. Every child table is reduced to one row per app before the star
join, so the joins are one-to-one except for the price, which fans out as the
revenue table does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import labels as L
from shelfwise.operators.keys import count_per_key, first_game_details
from shelfwise.operators.revenue import revenue_estimates


@dataclass(frozen=True)
class Feature:
    """One feature: its public name, its (safe) column in the wide frame, its block."""

    name: str
    column: str
    block: str


@dataclass
class MasterTable:
    """The wide frame with safe column names, and the ordered feature list."""

    frame: DataFrame
    features: list[Feature]

    def predictors(self) -> list[Feature]:
        """Model predictors: every feature but is_free and total_reviews, in order."""
        return [f for f in self.features if f.name not in ("is_free", "total_reviews")]

    def wide(self) -> DataFrame:
        """The table with public column names: id, name, type, features."""
        names = unique_names([f.name for f in self.features])
        return self.frame.select(
            "app_id", "name", "type",
            *[F.col(f.column).alias(n) for f, n in zip(self.features, names)])

    def long(self) -> DataFrame:
        """``(app_id, feature, value)`` rows, one per game copy and feature."""
        entries = F.array(*[F.struct(F.lit(f.name).alias("feature"),
                                     F.col(f.column).cast("double").alias("value"))
                            for f in self.features])
        return self.frame.select("app_id", F.inline(entries))


def unique_names(names: list[str]) -> list[str]:
    """Make names unique ignoring case, as Spark and most stores require."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        key = name.lower()
        if key in seen:
            seen[key] += 1
            name = f"{name}~{seen[key]}"
        else:
            seen[key] = 1
        out.append(name)
    return out


def master_table(tables: dict[str, DataFrame], genres_top: int = 10, tags_top: int = 50,
                 categories_top: int = 25) -> MasterTable:
    """Build the wide per-game feature table from the flat catalogue tables."""
    details, reviews = tables["details"], tables["reviews"]
    games = first_game_details(details, ["name", "type", "is_free", "controller_support"])

    controller = L.fit_levels(games, "controller_support")
    score = L.fit_levels(reviews, "review_score")
    sources = [("genres", "genres", "description", genres_top, "genres_description"),
               ("tags", "tags", "tag_name", tags_top, "tag_name"),
               ("categories", "categories", "description", categories_top, "cats_description")]
    vocab = L.fit_label_vocabularies(tables, sources=sources)
    genres, tags, cats = vocab["genres"], vocab["tags"], vocab["categories"]

    features: list[Feature] = []

    def add(names: list[str], block: str) -> list[str]:
        cols = [f"f{len(features) + i:03d}" for i in range(len(names))]
        features.extend(Feature(n, c, block) for n, c in zip(names, cols))
        return cols

    is_free_col = add(["is_free"], "is_free")[0]
    ctrl_cols = add([f"controller_support_{L.level_name(x)}" for x in controller.levels],
                    "controller_support")
    score_cols = add([f"review_score_{L.level_name(x)}" for x in score.levels], "review_score")
    dlc_col = add(["dlc_count"], "dlc_count")[0]
    genre_cols = add([f"genres_description_{x}" for x in genres.levels], "genres_description")
    tag_cols = add([f"tag_name_{x}" for x in tags.levels], "tag_name")
    cat_cols = add([f"cats_description_{x}" for x in cats.levels], "cats_description")
    ach_col = add(["achievements_count"], "achievements_count")[0]
    price_col = add(["initial_price"], "initial_price")[0]
    total_col = add(["total_reviews"], "total_reviews")[0]

    base = games.select(
        "app_id", "name", "type",
        F.col("is_free").cast("int").alias(is_free_col),
        *[F.when(F.col("controller_support") == F.lit(level), 1).otherwise(0).alias(c)
          for level, c in zip(controller.levels, ctrl_cols)])

    score_aggs = [F.max(F.when(F.col("review_score") == F.lit(level), 1).otherwise(0)).alias(c)
                  for level, c in zip(score.levels, score_cols)]
    review_part = reviews.groupBy("app_id").agg(
        F.max("total_reviews").alias(total_col), *score_aggs)

    parts = [
        review_part,
        count_per_key(tables["dlc"], "app_id", dlc_col),
        L.indicators(tables["genres"], "app_id", "description", genres, genre_cols),
        L.indicators(tables["tags"], "app_id", "tag_name", tags, tag_cols),
        L.indicators(tables["categories"], "app_id", "description", cats, cat_cols),
        count_per_key(tables["achievements"], "app_id", ach_col),
        revenue_estimates(reviews, details, tables["prices"])
        .select("app_id", F.col("initial_price").alias(price_col)),
    ]
    wide = base
    for part in parts:
        wide = wide.join(part, "app_id", "left")

    feature_cols = [f.column for f in features]
    wide = wide.fillna(0, subset=feature_cols)
    return MasterTable(wide.select("app_id", "name", "type", *feature_cols), features)
