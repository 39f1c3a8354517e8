"""The transform stage from CSV files to CSV files, for exchange with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import pairs as P
from shelfwise.operators import revenue as R
from shelfwise.operators.features import master_table
from shelfwise.plans.common import publish
from shelfwise.session import configure
from shelfwise.sources.tables import read_csv_table, write_csv_table

INPUTS = ["details", "prices", "developers", "publishers", "categories", "genres", "dlc", "reviews",
          "tags", "achievements"]


def transform_csv(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the revenue, master and both pair tables as CSV, from the CSV tables of a folder.

    Every input is a folder or file named as its table, with a header. Results lie under
    ``out``: ``revenue``, ``master``, ``dev_pub_pairs`` and ``cat_genre_pairs``. Returned is
    the revenue table, read back: every review row of a game with its estimates, the key
    named ``steam_appid`` as in the tools that read these files.
    """
    configure(spark)
    # Quoted line breaks keep CSV files from being split, so each is parsed just once.
    t = {name: publish(spark, read_csv_table(spark, f"{folder}/{name}", schemas.TABLES[name]), name)
         for name in INPUTS}
    revenue = R.estimate_revenue(R.estimate_units(t["reviews"], t["details"]), t["prices"])
    results = {
        "revenue": revenue.withColumnRenamed("app_id", "steam_appid"),
        "master": master_table(t).wide().withColumnRenamed("app_id", "steam_appid"),
        "dev_pub_pairs": P.developer_publisher_pairs(t["developers"], t["publishers"]),
        "cat_genre_pairs": P.category_genre_pairs(t["categories"], t["genres"]),
    }
    for name, df in results.items():
        write_csv_table(df, f"{out}/{name}")
    return (read_csv_table(spark, f"{out}/revenue", revenue.schema)
            .withColumnRenamed("app_id", "steam_appid"))
