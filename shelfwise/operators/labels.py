"""Label frequencies, top-N vocabularies and one-hot / multi-hot indicators.

The columns of a wide table are named from data, so its encoders first *fit* a small
vocabulary (collected through a distributed top-k) and then project it with plain
Column expressions: one ``groupBy(app_id)`` of ``max(when(label == level, 1))`` per
attribute, combined map-side. Indicators in long form may have any number of levels and
come from :mod:`shelfwise.operators.sparse`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.keys import nonempty
from shelfwise.operators.ranks import running_total
from shelfwise.operators.sparse import dense_rows, level_dictionary, sparse_levels

OTHER = "Other"

# Label sources of the catalogue: (source name, table, label column, top N used
# for multi-hot features, prefix of the feature columns).
LABEL_SOURCES = [
    ("genres", "genres", "description", 10, "genres_description"),
    ("tags", "tags", "tag_name", 50, "tag_name"),
    ("categories", "categories", "description", 25, "cats_description"),
]


def top_ranked(counts: DataFrame, sources: list[tuple]) -> DataFrame:
    """The top N labels of each source with their ``rank``, ties by label.

    The largest N stands in the filter as a plain number, so that every task keeps
    only that many labels of a source before any are shuffled.
    """
    limits = F.create_map(*[x for s in sources for x in (F.lit(s[0]), F.lit(s[3]))])
    order = Window.partitionBy("source").orderBy(F.col("row_count").desc(), F.col("label").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= max(s[3] for s in sources))
            .where(F.col("rank") <= limits[F.col("source")]))


def bucket_rare(column: Column, top: list[str]) -> Column:
    """Labels outside ``top`` become ``Other``; so do null and empty labels."""
    return F.when(column.isin(top), column).otherwise(F.lit(OTHER))


@dataclass(frozen=True)
class Vocabulary:
    """Fitted levels of one attribute: the indicator levels kept, in order."""

    levels: list[str]
    dropped: str | None
    top: list[str] | None = None

    def bucket(self, column: Column) -> Column:
        return bucket_rare(column, self.top) if self.top is not None else column


def fit_top_n(df: DataFrame, column: str, top_n: int | None,
              drop_first: bool = True) -> Vocabulary:
    """Levels of a top-N bucketed label: sorted distinct buckets minus the first."""
    if not top_n:
        return fit_levels(df, column, drop_first)
    source = [("labels", "labels", column, top_n, column)]
    return fit_label_vocabularies({"labels": df}, drop_first, source)["labels"]


def fit_label_vocabularies(tables: dict[str, DataFrame], drop_first: bool = True,
                           sources: list[tuple] | None = None) -> dict[str, Vocabulary]:
    """Top-N vocabularies of all label sources in one distributed job.

    Counts every (source, label) pair and collects only the top N of each source, so
    the driver receives at most sum(N) + sources rows.
    """
    sources = sources or LABEL_SOURCES
    rows = []
    for source, table, column, _, _ in sources:
        rows.append(tables[table].select(
            F.lit(source).alias("source"),
            F.when(nonempty(column), F.col(column)).alias("label")))
    labels = rows[0]
    for r in rows[1:]:
        labels = labels.unionByName(r)
    counts = labels.groupBy("source", "label").agg(F.count(F.lit(1)).alias("row_count"))
    top = top_ranked(counts.where("label is not null"), sources)
    held = counts.groupBy("source").agg(F.count("label").alias("distinct_labels"),
                                        F.count(F.when(F.col("label").isNull(), 1)).alias("blanks"))
    picked = held.join(top, "source", "left").collect()
    out = {}
    for source, _, _, top_n, _ in sources:
        mine = sorted((r for r in picked if r["source"] == source and r["label"] is not None),
                      key=lambda r: r["rank"])
        top = [r["label"] for r in mine]
        blanks = any(r["source"] == source and r["blanks"] for r in picked)
        distinct = next((r["distinct_labels"] for r in picked if r["source"] == source), 0)
        levels = sorted(set(top) | ({OTHER} if distinct > len(top) or blanks else set()))
        dropped = levels[0] if (drop_first and levels) else None
        kept = levels[1:] if drop_first else levels
        out[source] = Vocabulary(kept, dropped, top)
    return out


def fit_levels(df: DataFrame, column: str, drop_first: bool = True) -> Vocabulary:
    """Levels of a categorical column: sorted distinct non-null values minus the first."""
    rows = (df.select(F.col(column).alias("level")).where(F.col("level").isNotNull())
            .distinct().orderBy("level").collect())
    levels = [r["level"] for r in rows]
    dropped = levels[0] if (drop_first and levels) else None
    kept = levels[1:] if drop_first else levels
    return Vocabulary(kept, dropped)


def level_name(level) -> str:
    """Text of a level; integral numbers are named as integers (``7``, not ``7.0``)."""
    if isinstance(level, float) and level.is_integer():
        return str(int(level))
    return str(level)


def indicators(df: DataFrame, key: str, column: str, vocab: Vocabulary,
               names: list[str]) -> DataFrame:
    """One row per key with a 0/1 column per level: 1 if any row has that level."""
    value = vocab.bucket(F.col(column))
    aggs = [F.max(F.when(value == F.lit(level), 1).otherwise(0)).alias(name)
            for level, name in zip(vocab.levels, names)]
    if not aggs:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*aggs)


def multi_hot_long(df: DataFrame, key: str, column: str, top_n: int | None) -> DataFrame:
    """Per key and kept level of a top-N bucketed label: ``value`` 1 or 0."""
    if not top_n:
        return one_hot_long(df, key, column)
    vocab = fit_top_n(df, column, top_n)
    levels = df.sparkSession.createDataFrame([(level, level, i) for i, level in enumerate(vocab.levels)],
                                             "value string, level string, position int")
    bucketed = df.select(key, vocab.bucket(F.col(column)).alias(column))
    return dense_rows(sparse_levels(bucketed, key, column, levels), key, levels, len(vocab.levels))


def one_hot_long(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key and level but the first sorted one: 1 if any row equals it."""
    levels = level_dictionary(df, column)
    return dense_rows(sparse_levels(df, key, column, levels), key, levels)


def label_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(source, app_id, label)`` over the genre, tag and category tables."""
    parts = []
    for source, table, column, _, _ in LABEL_SOURCES:
        parts.append(tables[table].select(F.lit(source).alias("source"), "app_id",
                                          F.col(column).alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per non-null, non-empty label within each source, repeats included."""
    return (label_rows(tables).where(nonempty("label"))
            .groupBy("source", "label").agg(F.count(F.lit(1)).alias("row_count")))


def label_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per label within each source, ranked by frequency, ties by label."""
    counts = label_counts(tables).withColumn("one", F.lit(1))
    placed = running_total(counts, [F.col("source"), F.col("row_count").desc(), F.col("label")],
                           "one", "place")
    first = placed.groupBy("source").agg(F.min("place").alias("first"))
    return placed.join(first, "source").select(
        "source", "label", "row_count", (F.col("place") - F.col("first") + 1).cast("int").alias("rank"))


def top_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """The labels used for multi-hot features: the top N of each source."""
    return top_ranked(label_counts(tables), LABEL_SOURCES)


def label_app_counts(tables: dict[str, DataFrame], games: DataFrame | None = None) -> DataFrame:
    """Distinct apps carrying each label, and how many of them are games."""
    pairs = label_rows(tables).where(nonempty("label")).select("source", "label", "app_id").distinct()
    if games is None:
        return pairs.groupBy("source", "label").agg(F.count(F.lit(1)).alias("apps"))
    flagged = pairs.join(games.select("app_id", F.lit(1).alias("_game")), "app_id", "left")
    return flagged.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("apps"), F.count("_game").alias("games"))


def approx_label_app_counts(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Approximate distinct apps per label with HyperLogLog++ sketches.

    Sketches merge map-side, so no per-label id set is ever shuffled.
    """
    rows = label_rows(tables).where(nonempty("label"))
    return rows.groupBy("source", "label").agg(
        F.approx_count_distinct("app_id", rsd).cast("long").alias("apps_approx"))
