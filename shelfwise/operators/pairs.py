"""Co-occurrence counts of two label columns that share an app id.

Each side is first reduced to ``(app_id, label, rows)``, so repeated rows are
counted by multiplication instead of being joined one by one; the join then only
pairs the distinct labels of each app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.keys import nonempty


def _label_rows(df: DataFrame, column: str, alias: str, key: str) -> DataFrame:
    return (df.where(nonempty(column))
            .groupBy(key, F.col(column).alias(alias))
            .agg(F.count(F.lit(1)).alias(f"{alias}_rows")))


def pair_counts(left: DataFrame, left_column: str, right: DataFrame, right_column: str,
                names: tuple[str, str] = ("label_a", "label_b"),
                directed: bool = False, key: str = "app_id") -> DataFrame:
    """Count join rows per label pair.

    Unordered pairs put the smaller label (by code point) first, so (A, B) and
    (B, A) merge and (A, A) stays. ``directed=True`` keeps the roles instead.
    Rows with a null or empty label on either side are dropped. The counts sum
    to the number of such join rows.
    """
    a, b = names
    lhs = _label_rows(left, left_column, "_l", key)
    rhs = _label_rows(right, right_column, "_r", key)
    joined = lhs.join(rhs, key)
    if directed:
        first, second = F.col("_l"), F.col("_r")
    else:
        first, second = F.least("_l", "_r"), F.greatest("_l", "_r")
    return (joined.groupBy(first.alias(a), second.alias(b))
            .agg(F.sum(F.col("_l_rows") * F.col("_r_rows")).cast("long").alias("pair_count")))


def developer_publisher_pairs(developers: DataFrame, publishers: DataFrame,
                              directed: bool = False) -> DataFrame:
    names = ("developer", "publisher") if directed else ("developers", "publishers")
    return pair_counts(developers, "developers", publishers, "publishers", names, directed)


def category_genre_pairs(categories: DataFrame, genres: DataFrame) -> DataFrame:
    return pair_counts(categories, "description", genres, "description",
                       ("categories_description", "genres_description"))
