"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct 5-word shingles. Two documents are linked when
their sets' similarity (shared shingles by all shingles) is 0.75 or more, and the
documents that links lead to form one class.

1. Two fixed permutations make all 160 signature coordinates: the first scatters the
   shingles, the second is applied again and again, each time shifted by one more.
   Bands of 5 coordinates are the keys under which sets meet. A pair at similarity
   0.75 shares none of the 32 bands with a probability of about 0.0002, and a closer
   pair with much less.
2. Sets that bands lead to, directly or over others, form a cluster. Nothing outside
   a cluster can link to it, so each is settled by itself.
3. Within a cluster, blocks of about 256 sets are compared two at a time on their full
   sets. Only a spanning forest of the links leaves a task, never all pairs.

Equal sets are one node from the start, so copies cost a row each and no comparison.
The comparisons of one cluster grow with the square of its different sets.
Tables of documents and nodes are joined by sorting, so none of them passes through the driver.

A text without words has an empty set and is a class of its own; null counts as empty.
Null ids are passed over when a class takes its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import text_hash
from shelfwise.llm.common import SPACE_CHARS, free_name, stored, table, text_key
from shelfwise.llm.components import components

BANDS, ROWS = 32, 5
BLOCK = 256
# Shingles looked at together, so that their arrays stay in the processor's cache.
STRIP = 1 << 15


def signatures(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Circulant MinHash of non-empty sets laid end to end: one row per coordinate."""
    scattered = (text_hash.mix(values) >> np.uint64(32)).astype(np.uint32)
    out = np.full((BANDS * ROWS, len(begin) - 1), np.uint32(0xFFFFFFFF))
    row = 0
    while row < len(begin) - 1:
        # Whole sets up to a strip; a longer set is taken in pieces.
        last = max(row + 1, int(np.searchsorted(begin, begin[row] + STRIP, "right")) - 1)
        for at in range(begin[row], begin[last], STRIP):
            strip = scattered[at:min(at + STRIP, begin[last])]
            starts = begin[row:last] - at if last > row + 1 else np.zeros(1, np.int64)
            for k in range(BANDS * ROWS):
                x = strip + np.uint32(k)
                x ^= x >> np.uint32(16)
                x *= np.uint32(0x85EBCA6B)
                x ^= x >> np.uint32(13)
                x *= np.uint32(0xC2B2AE35)
                x ^= x >> np.uint32(16)
                np.minimum(out[k, row:last], np.minimum.reduceat(x, starts),
                           out=out[k, row:last])
        row = last
    return out


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sorted distinct shingles laid end to end, and where each row begins."""
    values, begin = text_hash.shingles(column)
    sets = [np.unique(values[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate([values[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)]))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_hash.all_pieces(batches, "text"):
        values, begin = distinct_shingles(batch.column("text"))
        sizes = np.diff(begin)
        full = np.flatnonzero(sizes)
        starts = begin[full]
        keys = np.zeros((len(sizes), 2), np.uint64)
        bands = np.zeros((len(sizes), BANDS), np.int64)
        if len(full):
            keys[full, 0] = np.add.reduceat(text_hash.mix(values ^ np.uint64(1)), starts)
            keys[full, 1] = np.add.reduceat(text_hash.mix(values ^ np.uint64(2)), starts)
            signed = signatures(values, np.append(starts, begin[-1])).astype(np.uint64)
            for band in range(BANDS):
                key = np.full(len(full), np.uint64(band))
                for row in signed[band * ROWS:(band + 1) * ROWS]:
                    key = text_hash.mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
                bands[full, band] = key.view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"), pa.array(sizes),
            pa.array([k.tobytes() for k in keys], pa.binary()),
            pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS,
                                     bands.ravel()),
        ], ["doc_id", "text_key", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_hash.all_pieces(batches, "text"):
        values, begin = distinct_shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            batch.column("node"), batch.column("cluster"), batch.column("blocks"),
            pa.array([values[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])],
                     pa.binary()),
        ], ["node", "cluster", "blocks", "shingles"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first of the sets that links among them lead to."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, term, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[term] > 1
    _, term = np.unique(term[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(term, kind="stable")
    term, owner = term[order], owner[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for low in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        a, b = np.searchsorted(term, [low, low + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], term[a:b] - low] = 1
        common += held @ held.T
    links = 100 * common >= 75 * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    root = np.arange(n)
    while True:
        lower = np.where(links, root[None, :], n).min(axis=1)
        lower = np.minimum(lower, root)[lower]
        if (lower == root).all():
            return root
        root = lower


def _link_blocks(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("node", ignore_index=True)
    root = linked([np.frombuffer(s, np.uint64) for s in group["shingles"]])
    nodes = group["node"].to_numpy()
    tied = root != np.arange(len(root))
    return pd.DataFrame({"a": nodes[tied], "b": nodes[root[tied]]})


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``root`` of every document.

    ``root`` tells classes apart also where ids are null or repeat; it is null without words.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(keyed.mapInArrow(
        _sign, f"doc_id {id_type}, text_key binary, n_shingles long, set_key binary, "
               "bands array<long>"), "signatures")
    nodes = stored(signed.where("n_shingles > 0").groupBy("set_key")
                   .agg(F.min(F.struct("text_key", "doc_id")).alias("at"),
                        F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "sets")

    buckets = nodes.select("node", F.explode("bands").alias("band"))
    leaders = (buckets.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader <> last"))
    met = buckets.join(leaders.hint("merge"), "band").where("node <> leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b"))
    clusters = components(met)
    sizes = clusters.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = (clusters.union(sizes.select("root", "root")).join(sizes.hint("merge"), "root")
               .select("node", F.col("root").alias("cluster"),
                       F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    wanted = members.join(nodes.select("node", "at.*").hint("merge"), "node")
    same = [keyed["text_key"] == wanted["text_key"], keyed["doc_id"].eqNullSafe(wanted["doc_id"])]
    sets = (keyed.join(wanted.hint("merge"), same).select("node", "cluster", "blocks", "text")
            .mapInArrow(_sets, "node long, cluster long, blocks int, shingles binary")
            .dropDuplicates(["node"]))

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    links = (sets.withColumn("block", block).withColumn("other", F.explode(others))
             .select("node", "shingles", "cluster", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .groupBy("cluster", "low", "high").applyInPandas(_link_blocks, "a long, b long"))
    roots = components(links)
    classes = (nodes.select("set_key", "node", "least_id").join(roots.hint("merge"), "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    ids = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = classes.join(ids.hint("merge"), "root").select("set_key", "component_id", "root")
    return (signed.drop("bands").join(named.hint("merge"), "set_key", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"), "root"))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it stands for the class."""
    found = near_duplicate_classes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, and every document without words.

    Rows of a class that repeat the kept id are settled by text, then by being equal: one
    stays. Rows without words count as one document only if they share an id and a text.
    """
    found = near_duplicate_classes(docs)
    key, apart = free_name(docs, "row_key"), free_name(docs, "row_apart")
    wordless = F.when(F.col("root").isNull(), F.col("text_key"))
    chosen = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("root", "doc_id", wordless.alias("wordless"))
              .agg(F.min("text_key").alias("text_key"))
              .select(F.xxhash64("doc_id", "text_key").alias(key), "doc_id", "text_key"))
    chosen = chosen.toDF(key, "kept_id", "kept_text")
    mine = text_key(F.col("text"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", mine))
    unnamed = F.col("doc_id").isNull() & (F.coalesce(F.btrim("text", F.lit(SPACE_CHARS)), F.lit("")) == "")
    return (keyed.join(chosen.hint("merge"), (keyed[key] == chosen[key]) & keyed["doc_id"].eqNullSafe(
        chosen["kept_id"]) & (mine == chosen["kept_text"]), "left_semi")
            .withColumn(apart, F.when(unnamed, F.monotonically_increasing_id()))
            .dropDuplicates([key, "doc_id", "text", apart]).drop(key, apart))
