"""Allow and block rules for urls, applied by one sorted sweep.

A rule names a host and the start of a path. It fits that host and all its subdomains.
Of all rules that fit a url the longest decides; of equally long ones the one with the
longer host, and of equal rules a block. A url that no rule fits is allowed.

With host labels reversed, a host and its subdomains are neighbours in sort order, so a
rule's hosts are an interval. Urls and rules are sorted together by range, which also
splits a host with very many urls. A sweep then keeps a stack of the rules whose interval
is open. A partition may start inside an interval; the rules open there are those for the
first host or a parent of it, and they are looked up by an equi-join.

A url that is null or has no ``://`` has an empty host and path. Repeated rows are judged
one by one. The rules of one host, with those of its parent hosts, are held in memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored, table

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
DEFAULT = "allow"

# Sorts before every character of a host, so that subdomains follow their parent directly.
LABEL_END = "\x01"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url, as they are written."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order."""
    return F.array_join(F.reverse(F.split(host, r"\.")), LABEL_END)


class HostRules:
    """The rules of one host, added in order of their paths."""

    def __init__(self, key: str) -> None:
        self.key, self.paths, self.rules, self.parents = key, [], [], []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if self.paths and self.paths[-1] == path:
            if verdict == "block":
                self.rules[-1] = (rule, verdict)
            return
        self.parents.append(self._longest(path))
        self.paths.append(path)
        self.rules.append((rule, verdict))

    def _longest(self, path: str) -> int:
        # Every path between a prefix and the path itself starts with that prefix.
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.parents[at]
        return at

    def find(self, path: str) -> tuple[str, str] | None:
        at = self._longest(path)
        return self.rules[at] if at >= 0 else None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, stack = None, []
    for batch in batches:
        rows = batch.to_pydict()
        found = []
        for row in zip(*(rows[c] for c in ("part", "key", "is_url", "path", "rule", "verdict"))):
            if row[0] != part:
                part, stack = row[0], []
            _, key, is_url, path, rule, verdict = row
            while stack and key != stack[-1].key and not key.startswith(stack[-1].key + LABEL_END):
                stack.pop()
            if not is_url:
                if not stack or stack[-1].key != key:
                    stack.append(HostRules(key))
                stack[-1].add(path, rule, verdict)
                continue
            fits = [hit for host in reversed(stack) if (hit := host.find(path))]
            found.append(max(fits, key=lambda hit: len(hit[0])) if fits else (None, DEFAULT))
        urls = batch.filter(batch.column("is_url"))
        yield pa.RecordBatch.from_arrays(
            [*(urls.column(c) for c in ("page_id", "host", "path")),
             pa.array([rule for rule, _ in found], pa.string()),
             pa.array([verdict for _, verdict in found], pa.string())],
            ["page_id", "host", "path", "rule", "verdict"])


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict on each page's url; ``rules`` has ``host``, ``path`` and ``verdict``."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    host, path = host_and_path(F.col("url"))
    none = F.lit(None).cast("string")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_url"), "path", "host",
                    "page_id", none.alias("rule"), none.alias("verdict")))
    marks = rules.select(host_key(F.col("host")).alias("key"), F.lit(False).alias("is_url"), "path",
                         "host", F.lit(None).cast(id_type).alias("page_id"),
                         F.concat("host", "path").alias("rule"), "verdict")
    order = ["key", "is_url", "path"]
    placed = stored(urls.union(marks).repartitionByRange(*order, "page_id")
                    .withColumn("part", F.spark_partition_id()), "urls")
    labels = F.split("first", LABEL_END)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, 1, n), LABEL_END))
    starts = (placed.groupBy("part").agg(F.min("key").alias("first"))
              .select("part", F.explode(parents).alias("key")))
    opened = marks.join(starts, "key").select(*placed.columns)
    return (placed.union(opened).repartition("part").sortWithinPartitions("part", *order)
            .mapInArrow(_sweep, f"page_id {id_type}, host string, path string, rule string, "
                                 "verdict string"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, its path and the verdict of the standard rules."""
    pages = table(spark, folder, "pages")
    rules = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                      for h, p, v in RULES])
    return judge(pages, spark.range(1).select(F.inline(rules)))
