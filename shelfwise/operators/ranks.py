"""Positions in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that sort before this one.

    Rows are dealt to partitions by ranges of ``order``, which must tell all rows apart.
    Each partition sums its own rows; what the partitions before it hold is added from a
    table of one row per partition. The dealt rows are checkpointed, so both see the same.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_range").agg(F.sum(amount).alias("_held"))
              .select("_range", F.sum("_held").over(earlier.orderBy("_range")).alias("_start")))
    within = F.sum(amount).over(earlier.partitionBy("_range").orderBy(*order))
    total = F.coalesce("_start", F.lit(0)) + F.coalesce(within, F.lit(0))
    return dealt.join(starts, "_range").withColumn(name, total).drop("_range", "_start")
