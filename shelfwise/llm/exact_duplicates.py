"""Exact duplicates: documents whose texts are equal apart from white space.

Texts are grouped by a 128-bit hash. The hash alone never decides: the smallest and the
largest text of every hash are compared byte by byte, and where they differ the texts
themselves tell the groups apart. Both are aggregates, so copies collapse inside each
task before anything is shuffled, however many there are.

A null text counts as empty, and blank texts equal each other. Of equal texts the one
with the most characters stays, then the smallest id (null last), then one of the rows
that repeat it. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACE_RUN, stored, table


def content_hash(text: Column) -> Column:
    """The 128-bit hash by which texts are grouped."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_classes(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every document with the one that stays for it.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the
    hash of the text without white space.
    """
    text = F.coalesce("text", F.lit(""))
    texts = (docs.select("doc_id", F.length(text).alias("chars"),
                         F.regexp_replace(text, SPACE_RUN, "").alias("solid"))
             .withColumn("hash", hashed(F.col("solid"))))
    collisions = stored(texts.groupBy("hash").agg(F.min("solid").alias("least"), F.max("solid").alias("most"))
                        .where("least <> most").select("hash", F.lit(True).alias("collides")), "collisions")
    # Rows are numbered when written, so that of rows equal in everything one stays.
    rows = stored(texts.join(collisions, "hash", "left").select(
        "doc_id", "chars", "hash", F.when(F.col("collides"), F.col("solid")).otherwise("").alias("exact"),
        F.sha2(F.col("solid").cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "hashed-texts")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("hash", "exact").agg(F.count("*").alias("group_size"), best.alias("best"))
    return rows.join(groups, ["hash", "exact"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, and which one stays of those with equal texts."""
    return exact_classes(table(spark, folder, "documents"))
