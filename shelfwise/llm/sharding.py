"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

1. Every input partition is put in random order and written with each row's rank.
2. A matrix says how many rows each partition sends to each shard. It is drawn from the
   hypergeometric distribution of a uniform shuffle, so shards fill up exactly.
3. A partition's first ranks go to shard 0, the next to shard 1, and so on.
4. Each shard is put in random order again, in blocks that are ordered apart; block
   sizes turn a row's place in its block into its place in the shard.

The driver sees row counts only: one per input partition and one per block. Equal rows
and rows with null values are shuffled like any others. An empty table gives no rows.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import free_name, stored, table

SHARDS = 8
BLOCK_ROWS = 50_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good ones, at any size."""
    total = good + bad
    if not draws or not good:
        return 0
    mean = draws * good / total
    spread = 12 * math.sqrt(mean * bad / total) + 12
    low = max(0, draws - bad, int(mean - spread))
    high = min(draws, good, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard in a uniform shuffle."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent = []
        for s in range(shards):
            taken = hypergeometric(rng, left[s], sum(left[s + 1:]), n - sum(sent))
            sent.append(taken)
        left = [a - b for a, b in zip(left, sent)]
        matrix.append(sent)
    return matrix


def shuffled(df: DataFrame, shards: int = SHARDS, seed: int = 5) -> DataFrame:
    """The rows of a table with ``shard`` and ``slot``, gapless from 0 in each shard."""
    spark = df.sparkSession
    row = free_name(df, "row")
    shard, slot = free_name(df, "shard"), free_name(df, "slot")
    ranked = stored(df.sortWithinPartitions(F.rand(seed))
                    .withColumn(row, F.monotonically_increasing_id()), "ranked")
    part, rank = F.shiftright(row, 33), F.col(row).bitwiseAND(F.lit((1 << 33) - 1))
    counts = ranked.groupBy(part.alias("part")).count().orderBy("part").collect()
    matrix = communication_matrix([c["count"] for c in counts], shards, seed)
    ends = [{"part": c["part"], "ends": np.cumsum(sent).tolist()} for c, sent in zip(counts, matrix)]
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<part:long,ends:array<long>>>")))
    part_name, ends_name, block = (free_name(df, n) for n in ("part", "ends", "block"))
    plan = plan.toDF(part_name, ends_name)
    blocks = max(1, math.ceil(sum(c["count"] for c in counts) / shards / BLOCK_ROWS))
    sent = (ranked.withColumn(part_name, part).join(plan, part_name)
            .withColumn(shard, F.size(F.filter(ends_name, lambda end: end <= rank)))
            .withColumn(block, F.pmod(F.xxhash64(F.lit(seed), row), F.lit(blocks)))
            .drop(part_name, ends_name))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    base = free_name(df, "base")
    bases = (sent.groupBy(shard, block).count()
             .select(shard, block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base)))
    order = Window.partitionBy(shard, block).orderBy(F.xxhash64(F.lit(seed + 1), row), row)
    return (sent.withColumn(slot, F.row_number().over(order)).join(bases, [shard, block])
            .select(*[F.col(f"`{c}`") for c in df.columns], shard,
                    (F.col(slot) + F.col(base) - 1).alias(slot)))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, checksum and place in one of eight shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    light = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffled(light).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                                  "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
