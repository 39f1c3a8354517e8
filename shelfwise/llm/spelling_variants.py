"""Spelling variants: words one edit apart, tied to the form that is far more common.

Comparing every two words is out of the question, so letters are first reduced to a few
symbols. Words one edit apart have reduced words that are equal or one edit apart, and
the reduced alphabet is small enough to write down all neighbours of a reduced word and
look them up. What is found is then verified on the words themselves.

Neighbours are numbers: a reduced word's code is a sum over its symbols, so the code of a
neighbour takes one step to compute, also for runs of a million letters.

Null and empty texts have no words; repeated rows count again. Documents without an id
count as one with an empty id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import ascii_lower, stored, table
from shelfwise.llm.text_hash import mix

MIN_LENGTH = 7
MIN_COUNT = 2
# How many times more often the usual form must occur.
DOMINANCE = 10
# Of every so many occurrences, one loses a letter: misspellings with known answers.
TYPO_EVERY = 31

# Letters count by their code point modulo this. Fewer symbols mean fewer neighbours per
# word but more words that meet without being close.
SYMBOLS = 8
# Letters whose neighbours are written down at once.
SLICE = 1 << 15

_VALUES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def with_typos(run: Column, doc_id: Column) -> Column:
    """A run of letters, or for one in ``TYPO_EVERY`` the run without one of its letters.

    Which runs and letters is settled by the document's id and the run, so the
    misspellings are the same whenever and wherever the job runs.
    """
    number = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), run).cast("binary"))
    at = (number % F.length(run)).cast("int")
    return F.when(number % TYPO_EVERY == 0,
                  F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of at least ``MIN_LENGTH`` letters that occur repeatedly."""
    # A shorter run can't become a word, as letters are only ever taken away.
    long_runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}"),
                                     F.lit(0))
    return (docs.select("doc_id", F.explode(long_runs).alias("run"))
            .select(with_typos(F.col("run"), F.col("doc_id")).alias("word"))
            .where(F.length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


class _Reduced:
    """The reduced words of an array of words, symbol by symbol."""

    def __init__(self, words: pa.Array):
        text = "".join(words.to_pylist())
        self.symbol = np.frombuffer(text.encode("utf-32-le"), np.uint32) % SYMBOLS
        lengths = np.asarray(pc.utf8_length(words), np.int64)
        ends = np.cumsum(lengths)
        self.word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(self.symbol)) - np.repeat(ends - lengths, lengths)
        powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[place]
        self.last = np.zeros(len(self.symbol), bool)
        self.last[ends - 1] = True
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.symbol] * self.power, dtype=np.uint64)])
        self.codes = sums[ends] - sums[ends - lengths]
        self.before = sums[:-1] - np.repeat(sums[ends - lengths], lengths)
        self.after = np.repeat(sums[ends], lengths) - sums[1:]


def _with_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = _Reduced(batch.column("word")).codes.view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], [*batch.schema.names, "code"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(np.asarray(pc.utf8_length(batch.column("word")), np.int64))
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + SLICE, "right")))
        yield batch.slice(i, j - i)
        i = j


def _neighbourhoods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``code`` and ``other`` for each reduced word, itself and its neighbours.

    Of two neighbours only one names the other: the longer one the shorter, and of equal
    lengths the one with the smaller symbol. An inserted symbol is one that the other
    word lacks, so together they cover every edit, each once.
    """
    for batch in batches:
        for part in _slices(batch):
            r = _Reduced(part.column("word"))
            own = r.codes[r.word]
            found = [(r.codes, r.codes)]
            # Within a run of equal symbols it makes no difference which one goes.
            ends_run = r.last | (r.symbol != np.roll(r.symbol, -1))
            found.append((own[ends_run], (r.before + r.after * _INVERSE)[ends_run]))
            for step in range(1, SYMBOLS):
                can = r.symbol + step < SYMBOLS
                symbol = r.symbol[can]
                found.append((own[can], own[can] + (_VALUES[symbol + step] - _VALUES[symbol]) * r.power[can]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["code", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` one edit apart, both ways, with both counts.

    ``words`` holds distinct words with their counts ``n``.
    """
    coded = stored(words.select("word", "n").mapInArrow(_with_codes, "word string, n long, code long"),
                   "reduced-words")
    reduced = coded.groupBy("code").agg(F.min("word").alias("word"))
    around = reduced.select("word").mapInArrow(_neighbourhoods, "code long, other long")
    met = around.join(reduced.select(F.col("code").alias("other")), "other")
    left = coded.toDF("word", "n", "code")
    right = coded.toDF("near", "near_n", "near_code")
    close = F.levenshtein("word", "near", 1) == 1
    once = (F.col("code") != F.col("near_code")) | (F.col("word") < F.col("near"))
    pairs = met.join(left, "code").join(right, (F.col("other") == F.col("near_code")) & once & close)
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                      F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word's chain of forms ends.

    Every pass doubles how far a word sees. A form is at least ten times as frequent as
    its word, so chains are short and a few passes reach every end.
    """
    chains = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if chains.where("moved").isEmpty():
            return chains.select("word", "root")
        chains = chains.select("word", "root")


def variants(words: DataFrame) -> DataFrame:
    """Every word with its usual form, the root of its chain and its near words' number.

    Columns: ``word``, ``form`` (null if no near word is ``DOMINANCE`` times as frequent),
    ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(words, "vocabulary")
    usual = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), usual.alias("usual"))
    form_n = -F.col("usual.minus_n")
    dominant = form_n >= DOMINANCE * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, F.col("usual.near")).alias("form"),
        F.when(dominant, form_n).alias("form_n")), "variants")
    ends = roots(judged.where("form is not null"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variant_words(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among all words of the folder's documents."""
    return variants(vocabulary(table(spark, folder, "documents")))
