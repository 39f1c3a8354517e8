"""Label counts from sketches of single runs equal those over all rows, within their error.

The responses are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.plans import label_sketches
from shelfwise.plans.ingest import Warehouse, ingest
from shelfwise.session import scratch_dir
from tests.test_extract import envelope, payload, responses


def test_counts_follow_new_runs_only(spark):
    def landed(first: int, last: int):
        genres = [{"id": "1", "description": "Action"}]
        return responses(spark, [("details", i, i, 200, envelope(i, payload(
            i, genres=genres + ([{"id": "2", "description": "Rare"}] if i % 50 == 0 else []))))
            for i in range(first, last)])

    wh = Warehouse(spark, scratch_dir(spark, "sketches"))
    for first, last, new_runs in [(0, 300, 1), (200, 900, 2), (0, 10, 3)]:
        ingest(landed(first, last), wh, ["details"])
        label_sketches.update(wh)
        label_sketches.update(wh)
        sketches = wh.rows("label_sketches")
        assert sketches.select("run").distinct().count() == min(new_runs, 2)
        assert sketches.count() == sketches.select("source", "label", "run").distinct().count()
        exact = wh.read("genres").groupBy(F.col("description").alias("label")).agg(F.countDistinct("app_id").alias("n"))
        both = label_sketches.label_app_counts(wh).join(exact, "label").collect()
        assert len(both) == 2 and all(abs(r["apps_approx"] - r["n"]) <= 0.05 * r["n"] for r in both)
