"""Catalogue tables stored by app, so that joins and counts per app need no shuffle.

The feature table joins eight tables on ``app_id``. Stored in as many buckets each, rows
of one app lie in files of one number, and every task reads its own apps from all tables.
Bucketed tables need a catalogue of tables that outlives the session, such as a Hive
metastore; in a session without one they last as long as the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(tables: dict[str, DataFrame], database: str, buckets: int) -> None:
    """Save new tables to a database, dealt by ``app_id`` to the same number of buckets.

    Choose ``buckets`` so that one of the largest table fits a task, around 200 MB. Rows
    are dealt before they are written, so a table has one file per bucket.
    """
    for name, df in tables.items():
        (df.repartition(buckets, "app_id").write.bucketBy(buckets, "app_id").sortBy("app_id")
         .saveAsTable(f"{database}.{name}"))


def read_bucketed(spark: SparkSession, database: str, *names: str) -> dict[str, DataFrame]:
    """The named tables of a database, for jobs that take a dictionary of tables."""
    return {name: spark.table(f"{database}.{name}") for name in names}
