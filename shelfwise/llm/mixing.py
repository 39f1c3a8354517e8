"""Sampling documents so that sources, languages and topics meet target shares.

Tokens are counted per cell, a combination of source, language and topic. Iterative
proportional fitting scales the cells to one marginal after the other until all hold.
A cell's weight is its fitted tokens by its own tokens, and a document is drawn with a
probability in proportion to its cell's weight. The probabilities are calibrated so
that the expected sample is a given part of the corpus; a cell whose documents would be
needed more than once is taken whole.

Null sources, languages and topics are values like any other. A null text counts as one
token, as every text does at least. The draw depends on a document's id and text only:
a rerun repeats it, and rows equal in both are kept or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored, table

# A target is a power that the shares are raised to, which evens them out (1 keeps them
# and 0 makes all equal), or a share for each value; a value not named keeps its tokens.
TARGETS = {"source": 0.7, "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}, "topic": 0.9}

# The first topic with a marker in the text is the document's.
TOPICS = {"legal": ["License", "Copyright"], "tabular": [" | "], "contact": ["@"]}

SAMPLE = 0.6
TOLERANCE = 1e-6
MOST_SWEEPS = 60


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated at four bytes each."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("double")


def topic_of(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """The first topic that has a marker in the text, else ``general``."""
    out = F.lit("general")
    for topic, markers in reversed(topics.items()):
        has = F.lit(False)
        for marker in markers:
            has = has | F.contains(text, F.lit(marker))
        out = F.when(has, F.lit(topic)).otherwise(out)
    return out


def _with_target(cells: DataFrame, dim: str, target: float | dict[str, float]) -> DataFrame:
    """Add the share that each cell's value of a dimension shall have."""
    totals = cells.groupBy(dim).agg(F.sum("tokens").alias("held"))
    if isinstance(target, dict):
        named = F.lit(None).cast("double")
        for value, share in target.items():
            named = F.when(F.col(dim) == value, F.lit(float(share))).otherwise(named)
        present, held = totals.agg(F.sum(named), F.sum(F.when(named.isNotNull(), F.col("held")))).first()
        # Named values share out what they hold together; the others keep their tokens.
        goal = (F.coalesce(named * F.lit((held or 0.0) / (present or 1.0)), F.col("held")))
    else:
        goal = F.pow("held", F.lit(float(target)))
    goals = totals.select(F.col(dim).alias("value"), goal.alias("goal"))
    total = goals.agg(F.sum("goal")).first()[0]
    return (cells.join(goals, cells[dim].eqNullSafe(goals["value"]))
            .withColumn(f"{dim}_target", F.col("goal") / F.lit(total)).drop("value", "goal"))


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]]) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, fitted to the targets of each dimension."""
    cells = stored(cells, "cells")
    if not cells.take(1):
        return cells.withColumn("weight", F.lit(1.0))
    for dim, target in targets.items():
        cells = _with_target(cells, dim, target)
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumn("share", F.col("tokens") / F.lit(total)).withColumn("before", F.col("share"))
    for _ in range(MOST_SWEEPS):
        cells = cells.withColumn("before", F.col("share"))
        for dim in targets:
            held = F.sum("share").over(Window.partitionBy(dim))
            cells = cells.withColumn("share", F.col("share") * F.col(f"{dim}_target") / held)
        cells = stored(cells, "raked")
        if cells.agg(F.sum(F.abs(F.col("share") - F.col("before")))).first()[0] < TOLERANCE:
            break
    return cells.withColumn("weight", F.col("share") * F.lit(total) / F.col("tokens"))


def calibrate(cells: DataFrame, sample: float) -> DataFrame:
    """Add ``probability``, in proportion to ``weight`` and at most 1, so that the
    expected sample holds the part ``sample`` of all tokens."""
    rate = 0.0
    while True:
        whole = F.col("weight") * F.lit(rate) >= 1
        taken, rest, total = cells.agg(
            F.sum(F.when(whole, F.col("tokens")).otherwise(0.0)),
            F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("weight"))),
            F.sum("tokens")).first()
        if not rest or (sample * total - taken) / rest <= rate * (1 + 1e-9):
            break
        rate = (sample * total - taken) / rest
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.lit(rate)))


def mixed(docs: DataFrame, targets: dict[str, float | dict[str, float]] = TARGETS,
          sample: float = SAMPLE, seed: int = 11) -> DataFrame:
    """Every document as ``row``, with its cell, tokens, probability and ``sampled``."""
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       "source", "lang", topic_of(F.col("text")).alias("topic"),
                       token_count(F.col("text")).alias("n_tokens"))
    dims = list(targets)
    cells = calibrate(rake(read.groupBy(*dims).agg(F.sum("n_tokens").alias("tokens")), targets), sample)
    cells = cells.select(*[F.col(d).alias(f"cell_{d}") for d in dims], "weight", "probability")
    same = [read[d].eqNullSafe(cells[f"cell_{d}"]) for d in dims]
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (read.join(cells, same).drop(*[f"cell_{d}" for d in dims])
            .withColumn("sampled", draw < F.col("probability")))


def weighted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight, its probability and whether it is drawn."""
    return mixed(table(spark, folder, "documents")).select(
        "row.doc_id", "source", "lang", "topic", F.col("n_tokens").cast("long").alias("n_tokens"),
        "weight", "probability", "sampled")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The drawn documents, with their own columns."""
    return mixed(docs).where("sampled").select("row.*")
