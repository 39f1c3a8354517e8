"""Benchmark questions hidden in documents, also with other numbers and names.

Texts are read as templates: a number, a name (a capitalised word inside a sentence)
and a unit after a number become typed placeholders. Windows of 8 template words are
joined by hash between documents and benchmark items. Windows found along one offset
count when their placeholders agree: each value of the item stands for one value of
the document and the other way round. A document holds an item when half of the
item's windows or more are found so.

Items that share their whole template, and have equal values in the same places, are
compared once; a document that holds one holds them all and gets a row for each.
An item of fewer than 8 words is too short to tell from chance and matches nothing;
null and empty texts hold nothing. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import text_hash
from shelfwise.llm.common import free_name, table, text_key

WIDTH = 8
LEAST_LITERAL = 4
LEAST_SHARE = 0.5
# Bits of the filter that tells which windows occur in the benchmark: 8 MB at any size.
FILTER_BITS = 1 << 26

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "mile", "miles", "mg", "g", "kg",
         "lb", "pounds", "ml", "l", "liters", "litres", "seconds", "minutes", "hours", "days",
         "weeks", "months", "years", "percent", "dollars", "euros", "cents", "degrees", "mph"]

NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CORE = _DIGIT.copy()
_CORE[65:91] = _CORE[97:123] = _CORE[128:] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".?!:"]] = True


def _hash_words(words: list[str]) -> np.ndarray:
    data, offsets = text_hash.utf8(pa.array(words))
    return text_hash.hash_spans(data, offsets[:-1], offsets[1:])


_UNITS = np.sort(_hash_words(UNITS))


def template(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its template hash and its placeholder's value (0 for a literal word),
    and where each row's words begin."""
    data, offsets = text_hash.utf8(column)
    starts, ends = text_hash.word_spans(data, offsets)
    kept = np.concatenate([[0], np.cumsum(_CORE[data])])
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    solid = kept[ends] > kept[starts]
    starts, ends = starts[solid], ends[solid]
    begin = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), begin
    core = data[_CORE[data]]
    words = text_hash.hash_spans(core, kept[starts], kept[ends])
    number = digits[ends] - digits[starts] == kept[ends] - kept[starts]
    first = core[kept[starts]]
    after = core[np.minimum(kept[starts] + 1, len(core) - 1)]
    # A-Z, and the capitals from A with grave to Thorn in their two bytes.
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    opens = np.ones(len(starts), bool)
    opens[1:] = _STOP[data[ends[:-1] - 1]] | (data[ends[:-1]] == 10)
    opens[begin[:-1][begin[:-1] < len(starts)]] = True
    unit = np.zeros(len(starts), bool)
    at = np.minimum(np.searchsorted(_UNITS, words), len(_UNITS) - 1)
    unit[1:] = (number[:-1] & (_UNITS[at] == words)[1:])
    kind = np.select([number, unit, capital & ~opens], [NUMBER, UNIT, NAME], np.uint64(0))
    return np.where(kind > 0, kind, words), np.where(kind > 0, words, np.uint64(0)), begin


def first_places(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each placeholder, the word of its row, counted from 1, where its value first stands."""
    row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((values, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (values[order][1:] != values[order][:-1])
    first = np.zeros(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return np.where(values > 0, first - begin[row] + 1, 0).astype(np.uint64)


def _windows(key: str, bits: pa.Array | None):
    """Template windows of each row; with ``bits``, only those the filter lets pass.

    Without it the slots tell which values of the row are equal, not what they are.
    """
    present = None if bits is None else np.frombuffer(bits, np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_hash.all_pieces(batches, "text"):
            words, values, begin = template(batch.column("text"))
            if present is None:
                values = first_places(values, begin)
            n = max(0, len(words) - WIDTH + 1)
            hashes, literal = np.zeros(n, np.uint64), np.zeros(n, np.int64)
            for k in range(WIDTH):
                hashes = text_hash.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n])
                literal += values[k:k + n] == 0
            row = np.searchsorted(begin, np.arange(n), "right") - 1
            ok = (np.arange(n) + WIDTH <= begin[row + 1]) & (literal >= LEAST_LITERAL)
            if present is not None:
                bit = hashes & np.uint64(FILTER_BITS - 1)
                ok &= (present[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at = np.flatnonzero(ok)
            slots = values.view(np.int64)[at[:, None] + np.arange(WIDTH)]
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(row[at])), pa.array(at - begin[row[at]]),
                pa.array(hashes[at].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * WIDTH,
                                         slots.ravel()),
            ], [key, "at", "window", "slots"])
    return read


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """A bitmap of the windows' low bits; its size does not depend on the benchmark."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in parts:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _group_matches(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``text_key``, ``first_id`` and ``share`` for each group of like items a text holds,
    and the ``item_id`` of every item with the ``first_id`` of its group."""
    spark = docs.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    windows = "at long, window long, slots array<long>"
    every = (benchmark.select("item_id", "text").mapInArrow(
        _windows("item_id", None), f"item_id {kind}, {windows}").where("item_id is not null"))
    whole = every.groupBy("item_id").agg(
        F.count("*").alias("windows"),
        F.sum(F.xxhash64("at", "window", "slots").cast("decimal(38,0)")).alias("whole"))
    firsts = whole.groupBy("whole", "windows").agg(F.min("item_id").alias("first_id"))
    groups = whole.join(firsts, ["whole", "windows"]).select("item_id", "first_id")
    items = every.join(firsts, F.col("item_id") == F.col("first_id")).select(
        "first_id", "windows", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    bits = spark.sparkContext.broadcast(_filter_bits(items))

    def passing(batches):
        return _windows("text_key", bits.value)(batches)

    found = (docs.select("text", text_key(F.col("text")).alias("text_key"))
             .mapInArrow(passing, f"text_key binary, {windows}"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    along = (found.join(items, "window")
             .groupBy("text_key", "first_id", "windows", (F.col("at") - F.col("item_at")).alias("offset"))
             .agg(F.collect_set("item_at").alias("places"),
                  F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    one_to_one = ((F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs"))
                  & (F.size(F.array_distinct("pairs.slots")) == F.size("pairs")))
    held = (along.where(one_to_one).select("text_key", "first_id", "windows", F.explode("places"))
            .distinct().groupBy("text_key", "first_id", "windows").count()
            .select("text_key", "first_id", (F.col("count") / F.col("windows")).alias("share"))
            .where(F.col("share") >= LEAST_SHARE))
    return held, groups


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key``, ``item_id`` and ``share`` for each benchmark item a text holds."""
    held, groups = _group_matches(docs, benchmark)
    return held.join(groups, "first_id").select("text_key", "item_id", "share")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it."""
    docs = table(spark, folder, "documents")
    matches = benchmark_matches(docs, table(spark, folder, "benchmark"))
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
            .join(matches, "text_key").select("doc_id", "item_id", "share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    key = free_name(docs, "benchmark_key")
    held = _group_matches(docs, benchmark)[0].select(F.col("text_key").alias(key)).distinct()
    return docs.withColumn(key, text_key(F.col("text"))).join(held, key, "left_anti").drop(key)
