"""Prepares a training corpus from the ``documents`` table, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps with
their own columns; the last adds each document's place in the shuffled shards.
Each result is written and read back, so a stage that fails is rerun from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from shelfwise.llm.common import stored, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw a sample in which sources, languages and topics meet their targets."""
    return mixing.sample_mixture(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle the documents into shards; adds ``shard`` and ``slot``."""
    return sharding.shuffled(docs)


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", balanced),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage in order to the whole ``documents`` table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
