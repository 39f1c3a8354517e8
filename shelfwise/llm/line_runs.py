"""Runs of lines that an earlier document, or an earlier part of one, already has.

Every line is a number, and the suffixes of the corpus's line sequence are grouped by
prefix doubling: suffixes that share 2 lines, then 4, 8 and so on. Each pass joins the
groups of a suffix and of the one that starts where its shared lines end, and names a
group after its first suffix. Only suffixes that still share a group go on, so passes end
when the longest repeated run is covered. A suffix whose group has an earlier member
starts a repeated run of that many lines; overlapping ones make up the maximal runs.

The first copy stays, in the order of the table, and later copies of runs of 2 lines or
more are deleted. A line that is repeated alone is deleted too if it has 50 words or more or
is its document's whole text; shorter ones, such as headings, stay. Empty lines count as
lines. A null text stays null, and a text that is deleted whole becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import free_name, let, stored, table, words

LONG_LINE = 50


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``line`` and ``length`` of runs that occur earlier.

    ``lines`` has ``line``, numbered so that a document's lines follow each other, the
    document's ``last`` line and the ``name`` of the line's text.
    """
    length, found = 1, None
    while True:
        following = lines.select((F.col("line") - length).alias("line"), F.col("name").alias("next"))
        pairs = lines.where(F.col("line") + length <= F.col("last")).join(following, "line")
        groups = (pairs.groupBy("name", "next").agg(F.min("line").alias("first"), F.max("line").alias("end"))
                  .where("first <> end"))
        lines = stored(pairs.join(groups, ["name", "next"])
                       .select("line", "last", F.col("first").alias("name")), "line-groups")
        length *= 2
        runs = lines.where("line <> name").select("line", F.lit(length).alias("length"))
        found = runs if found is None else found.union(runs)
        if not lines.take(1):
            return found


def repeated_alone(lines: DataFrame) -> DataFrame:
    """``line`` and ``length`` 1 of lines marked ``alone`` whose text occurs earlier."""
    firsts = lines.groupBy("name").agg(F.min("line").alias("first"), F.max("line").alias("end")).where("first <> end")
    return (lines.where("alone").select("line", "name").join(firsts, "name").where("line <> first")
            .select("line", F.lit(1).alias("length")))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """The documents with later copies of line runs deleted, and ``n_deleted`` lines."""
    uid, gone = free_name(docs, "uid"), free_name(docs, "gone")
    deleted = free_name(docs, "n_deleted")
    rows = stored(docs.withColumn(uid, F.monotonically_increasing_id()), "documents")
    # Fewer characters cannot hold so many words, so most lines are not split.
    hashes = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("name"),
        F.when(F.length(line) >= 2 * LONG_LINE - 1, F.size(words(line)) >= LONG_LINE).otherwise(False).alias("long")))
    whole = (F.col("n") == 1) & F.col("filled")
    lines = stored(rows.select(F.col(uid).alias("uid"), (F.col("text") != "").alias("filled"), hashes.alias("names"))
                   .select("uid", "filled", F.size("names").alias("n"), F.posexplode("names").alias("at", "line"))
                   .select("uid", "n", "at", "line.name", (F.col("line.long") | whole).alias("alone"))
                   .withColumn("line", F.monotonically_increasing_id()), "lines")
    runs = repeated_runs(lines.select("line", (F.col("line") - F.col("at") + F.col("n") - 1).alias("last"),
                                      "name")).union(repeated_alone(lines))
    # Of each run only the lines past the ends of earlier ones are listed, so that every
    # deleted line is listed once, however many runs overlap there.
    longest = runs.groupBy("line").agg(F.max("length").alias("length"))
    before = Window.partitionBy("uid").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    places = (lines.join(longest, "line").select("uid", "at", (F.col("at") + F.col("length")).alias("end"))
              .withColumn("from", F.greatest("at", F.max("end").over(before))).where("end > from")
              .groupBy(F.col("uid").alias(uid))
              .agg(F.flatten(F.collect_list(F.sequence("from", F.col("end") - 1))).alias(gone)))
    # The split lines are bound once; a lambda would split the text again for each line.
    shorter = let(F.split("text", "\n", -1), lambda split: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col(gone)),
        lambda at: F.get(split, at)), "\n"))
    return (rows.join(places, uid, "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(shorter))
            .withColumn(deleted, F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)))
            .select(*[F.col(f"`{c}`") for c in docs.columns], deleted))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without line runs that occur earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_runs(docs)
