"""How the words of each source differ from those of the other sources of its language.

Documents become exact sparse count vectors over the terms that enough documents of
their language hold. Vectors are summed per source and per language, and the sums, as
shares in billionths, are compared source by source and term by term. All arithmetic is
on integers, so results do not depend on the order of rows.

A null text, language or source counts as empty. A source without any kept term still
takes part, with equal shares for all terms. Repeated rows count again; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm import text_hash
from shelfwise.llm.common import stored, table

MIN_DOCS = 10
TOP_TERMS = 10
# The bytes of terms: everything but the ASCII characters that are no letters.
IN_TERM = np.ones(256, bool)
IN_TERM[[b for b in range(128) if not chr(b).isalpha()]] = False
# Stands between a language and a term; terms never hold it.
MARK = "\n"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Terms whose shares one task compares at once; bounds its memory for any vocabulary.
BLOCK = 1024


def terms_of(texts: pa.Array) -> pa.ListArray:
    """The terms of each text in order, with A-Z lower-cased; none for null."""
    data, offsets = text_hash.utf8(texts)
    inside = IN_TERM[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    # The end of a text ends its last term too.
    first = offsets[:-1][np.diff(offsets) > 0]
    start[first] = inside[first]
    starts = np.flatnonzero(start)
    ends = np.append((np.cumsum(inside) - 1)[starts], np.count_nonzero(inside))
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)),
                                             pa.py_buffer(LOWER[data[inside]]))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), terms.cast(pa.string()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different terms of each text, marked with its language."""
    for batch in text_hash.all_pieces(batches, "text"):
        bags = terms_of(batch.column("text"))
        terms = bags.values.dictionary_encode()
        row = np.repeat(np.arange(len(bags)), np.diff(bags.offsets.to_numpy()))
        width = max(1, len(terms.dictionary))
        row, code = np.divmod(np.unique(row * width + terms.indices.to_numpy()), width)
        marked = pc.binary_join_element_wise(batch.column("lang").take(pa.array(row)),
                                             terms.dictionary.take(pa.array(code)), MARK)
        ends = np.searchsorted(row, np.arange(len(bags) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), marked)], ["terms"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All terms of a few texts of one source, marked with their language."""
    for batch in text_hash.all_pieces(batches, "text"):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        lang, source, texts = (batch.column(c) for c in ("lang", "source", "text"))
        bags = terms_of(texts)
        offsets = bags.offsets.to_numpy()
        marked = pc.binary_join_element_wise(lang.take(pa.array(np.repeat(np.arange(len(bags)), np.diff(offsets)))),
                                             bags.values, MARK)
        new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1]))
        first = np.append(0, np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1)
        joined = pa.ListArray.from_arrays(pa.array(np.append(offsets[first], offsets[-1])), marked)
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(first)), source.take(pa.array(first)), joined],
                                         ["lang", "source", "terms"])


def source_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Summed count vectors and the terms behind their places.

    The first table has ``lang``, ``source``, ``place`` and ``n`` for every term a source
    holds; the second has ``lang``, ``place`` and ``term``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"), "text")
    # Marked with their language, the terms of all languages take one fit, which counts the
    # documents of each language apart. For that it needs every term of a document once.
    sets = texts.mapInArrow(_sets, "terms array<string>")
    # The fit refuses an empty vocabulary: these rows add an empty term, which is no term.
    blank = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs,
                            vocabSize=2**31 - 1).fit(sets.union(blank))
    names = pa.array(model.vocabulary, pa.string())
    marked = F.col("marked")
    terms = stored(spark.createDataFrame(pa.table({"place": pa.array(range(len(names)), pa.int32()), "marked": names}))
                   .where("marked <> ''").select(F.regexp_extract(marked, f"(?s)^(.*){MARK}", 1).alias("lang"), "place",
                                                 F.substring_index(marked, MARK, -1).alias("term")), "terms")
    # Vectors are summed in the end, so a few texts of a source share one from the start.
    bags = texts.mapInArrow(_bags, "lang string, source string, terms array<string>")
    vector = F.unwrap_udt("vector")
    # Not inline(): Spark would look for empty vectors first and so build every vector twice.
    entries = model.transform(bags).select("lang", "source", F.inline_outer(
        F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))))
    return stored(entries.where("place is not null").groupBy("lang", "source", "place")
                  .agg(F.sum(F.col("n").cast("long")).alias("n")), "source-counts"), terms


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's share in billionths, smoothed by two occurrences of every term."""
    below = total + 2 * n_terms
    exact = F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"),
                            below.cast("decimal(19,0)"))
    # Up to nine billion occurrences the product fits a long, which is much faster.
    return F.when(n < 9 * 10**9, F.call_function("div", (n + 2) * 10**9, below)).otherwise(exact) + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of every two sources over one block of terms.

    Rows with a null place hold the share of the terms that a source lacks. Only terms a
    source has are looked at one by one; those both lack are counted.
    """
    absent = rows[rows["place"].isna()].sort_values("source")
    sources, zero = absent["source"].to_numpy(), absent["share"].to_numpy()
    held = rows[rows["place"].notna()]
    columns, column = np.unique(held["place"].to_numpy(np.int64), return_inverse=True)
    row = pd.Index(sources).get_indexer(held["source"])
    order = np.argsort(row, kind="stable")
    row, column, shares = row[order], column[order], held["share"].to_numpy()[order]
    bounds = np.searchsorted(row, np.arange(len(sources) + 1))
    values = np.zeros((len(sources), len(sources)), np.int64)
    for a in range(len(sources)):
        own = slice(bounds[a], bounds[a + 1])
        dense = np.full(len(columns), zero[a])
        dense[column[own]] = shares[own]
        # As if every other source lacked all terms, then corrected where it has them.
        lacking = (_differences(shares[own][:, None], zero[None, :]).sum(0)
                   + (len(columns) - (own.stop - own.start)) * _differences(zero[a], zero))
        theirs = dense[column]
        change = np.concatenate([[0], np.cumsum(_differences(theirs, shares) - _differences(theirs, zero[row]))])
        values[a] = lacking + change[bounds[1:]] - change[bounds[:-1]]
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[one], "item": sources[other],
                         "value": values[one, other]})


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Every source against each other one, and the terms it uses more than its language.

    Columns: ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other
    source, or the term), ``value`` and ``rank``.
    """
    counts, terms = source_counts(docs, min_docs)
    n_terms = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
        .distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "sources")
    used = stored(counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "place", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share")), "shares")

    block = F.floor(F.col("place") / BLOCK)
    blocks = terms.select("lang", block.alias("block")).distinct()
    absent = sources.join(blocks, "lang").select(
        "lang", "source", F.lit(None).cast("int").alias("place"),
        share(F.lit(0), F.col("total"), F.col("n_terms")).alias("share"), "block")
    compared = (used.withColumn("block", block).unionByName(absent).groupBy("lang", "block")
                .applyInPandas(_compare_block, "lang string, source string, item string, value long"))
    # Without kept terms there is nothing to compare, yet every other source is listed.
    no_terms = sources.where("n_terms = 0").select("lang", "source")
    level = no_terms.join(no_terms.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = (compared.union(level.select("lang", "source", "item", F.lit(0).cast("long")))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    lang_total = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_terms").alias("n_terms"))
    usual = (counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(lang_total, "lang")
             .select("lang", "place", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("usual")))
    p, q = F.col("share"), F.col("usual")
    marked = (used.join(usual, ["lang", "place"]).where(p > q)
              .select("lang", "source", "place", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
              .join(terms.withColumnRenamed("term", "item"), ["lang", "place"]))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(marked.drop("place").withColumn("rank", F.row_number().over(order))
                         .where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the folder's documents."""
    return divergence(table(spark, folder, "documents"))
