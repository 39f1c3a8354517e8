"""Small helpers the text jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import configure, scratch_dir

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, by name."""
    configure(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs a re-read, not
    a recomputation, and values that depend on row order stay as first written.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name based on ``wanted`` that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_key(text: Column) -> Column:
    """A 16-byte key that is equal for equal texts; null and empty texts differ."""
    return F.unhex(F.md5(F.when(text.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), text))
                         .cast("binary")))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN))
            .otherwise(F.array().cast("array<string>")))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is.

    Lower-casing everything is several times faster and gives the same unless the text
    has capitals beyond A-Z, so only such texts are translated letter by letter.
    """
    # Characters too new for Java's classes (Cn) may be capitals as well.
    other_capital = r"[\x{80}-\x{10FFFF}&&[\p{Lu}\p{Lt}\p{Nl}\p{So}\p{Cn}]]"
    return (F.when(text.rlike(other_capital), F.translate(text, _UPPER, _UPPER.lower()))
            .otherwise(F.lower(text)))
