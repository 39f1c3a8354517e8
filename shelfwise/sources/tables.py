"""Reading and writing catalogue tables.

Parquet is the working format; CSV is for exchange with other tools. Every read
uses a declared schema, and a projection is applied before anything else so the
scan only reads the columns a job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise import schemas

# Options that make CSV lossless for free text: quoted newlines, doubled quotes,
# leading and trailing white space, and null distinct from the empty string.
# Null is written as the conventional \N marker, because Spark's reader cannot
# tell an unquoted empty field from a quoted one.
NULL_MARKER = "\\N"
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Older exports spell the key column differently.
KEY_ALIASES = ("steam_appid", "appid")


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of a stored table: ``<root>/<name>.parquet`` or ``<root>/<name>``.

    The ``.parquet`` spelling wins when it exists. With a session the check goes
    through the Hadoop file system, so it also works for URIs such as
    ``file:/...`` or object stores; without one only local paths are checked.
    """
    single = f"{root.rstrip('/')}/{name}.parquet"
    plain = f"{root.rstrip('/')}/{name}"
    if spark is not None:
        return single if _exists(spark, single) or not _exists(spark, plain) else plain
    local = single[len("file:"):] if single.startswith("file:") else single
    if os.path.exists(local) or "://" in root:
        return single
    return plain


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Scan a stored Parquet table with its declared schema, keeping ``columns``."""
    schema = schema or schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name, spark))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   columns: list[str] | None = None) -> DataFrame:
    """Read a CSV table with a header using a declared schema.

    Integer columns are read through decimal text so values written as ``12.0``
    are kept, and a legacy key column name is renamed to ``app_id``.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    rename = {alias: "app_id" for alias in KEY_ALIASES if alias in header}
    text_schema = StructType([StructField(rename.get(c, c), StringType(), True) for c in header])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(text_schema).csv(path)
    out = []
    for field in schema.fields:
        name = field.name
        if name not in raw.columns:
            out.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        c = F.col(name)
        type_name = field.dataType.simpleString()
        if type_name in ("bigint", "int"):
            c = c.cast("decimal(38,6)").cast(field.dataType)
        elif type_name != "string":
            c = c.cast(field.dataType)
        else:
            c = F.regexp_replace(c, r"^\\(\\+N)\z", "$1")
        out.append(c.alias(name))
    df = raw.select(*out)
    if columns is not None:
        df = df.select(*columns)
    return df


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a new CSV table that :func:`read_csv_table` reads back value for value.

    Text that looks like the null marker gets one more backslash, which reading removes.
    """
    texts = {f.name: F.regexp_replace(F.col(f"`{f.name}`"), r"^(\\+N)\z", r"\\$1")
             for f in df.schema.fields if isinstance(f.dataType, StringType)}
    df.withColumns(texts).write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table, or an empty one when it does not exist yet.

    An unreadable table is an error, not an empty one: treating it as empty
    would make a resumable job redo (and duplicate) finished work.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
