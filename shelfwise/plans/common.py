"""Helpers shared by the jobs: loading a catalogue folder and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import configure, scratch_dir
from shelfwise.sources.tables import read_table, write_csv_table

FLAT_TABLES = ["apps", "details", "prices", "developers", "publishers", "categories",
               "genres", "dlc", "reviews", "tags", "achievements"]


# Tables whose rows carry bodies that are expensive to parse.
PARSE_HEAVY = ("responses",)


def catalogue(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read the named tables of a catalogue folder with their declared schemas."""
    configure(spark)
    out = {}
    for name in (names or FLAT_TABLES):
        df = read_table(spark, root, name)
        out[name] = spread(df) if name in PARSE_HEAVY else df
    return out


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy parsing.

    A landing folder of a few large files (one Parquet row group each) scans as
    a handful of tasks, leaving most cores idle while bodies are parsed. Such a
    scan is redistributed round-robin; a scan that already has enough splits,
    as a large landing folder does, is left alone and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def publish(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
            fmt: str = "parquet") -> DataFrame:
    """Write a new result table and return it read back from storage.

    A table that is already at ``out`` is an error and stays as it is.

    Reading the written table back cuts the lineage, so later steps and retries
    start from stored data instead of recomputing the job.
    """
    path = out or scratch_dir(spark, name)
    if fmt == "csv":
        write_csv_table(df, path)
        return df
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
