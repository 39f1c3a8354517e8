"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and
one bit per failed rule, so that another policy, or the effect of leaving a rule
out, is a bitwise test over stored numbers and never reads a text again.

A null or blank text has no words: all its counts are 0 and it fails ``too_short``.
Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import SPACE_CHARS, let, table, words

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stutters"]

# Rules in bit order; a new rule is appended so that stored ledgers stay readable.
RULES = ["too_short", "repeated_windows", "many_symbols", "odd_word_length", "repeated_lines",
         "stuttering"]

# Which rules reject a document, by version of the policy.
POLICIES = {
    "v1": ["too_short", "repeated_windows"],
    "v2": ["too_short", "repeated_windows", "many_symbols", "odd_word_length", "repeated_lines",
           "stuttering"],
}
CURRENT = "v2"


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in 8-word windows that occur twice or more in the text.

    Windows are first compared by hash. Only a text in which two hashes agree is
    looked at again with the windows' own words, which decides exactly.
    """
    def starts(w):
        return F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))

    def joined(h, step):
        # A hash of 2 * step words from two hashes of step words; null past the end.
        return F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def repeats(w):
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        for step in (1, 2, 4):
            hashes = let(hashes, lambda h, step=step: joined(h, step))
        return let(F.slice(hashes, 1, F.size(w) - (WINDOW - 1)),
                   lambda h: F.size(F.array_distinct(h)) < F.size(h))

    def covered(w):
        windows = F.array_sort(F.transform(starts(w), lambda i: F.struct(
            F.array_join(F.slice(w, i, WINDOW), " ").alias("window"), i.alias("start"))))
        twice = let(windows, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (x["window"] == F.get(s, i + 1)["window"])
                     | ((i > 0) & (x["window"] == F.get(s, F.greatest(i - 1, F.lit(0)))["window"]))),
            lambda x: x["start"])))
        widths = let(twice, lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(widths, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(tokens) > WINDOW, let(tokens, lambda w: F.when(repeats(w), covered(w))
                                               .otherwise(0))).otherwise(0)


def _measured(text: Column) -> Column:
    """A struct of the measurements of one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1),
                     lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARS))) > 0)
    read = F.struct(words(text).alias("words"), lines.alias("lines"))

    def counts(r):
        symbols = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
        stutters = let(r["words"], lambda all_words: F.size(F.filter(
            all_words, lambda w, i: w == F.get(all_words, i - 1))))
        found = [F.size(r["words"]), F.length(F.array_join(r["words"], "")), symbols, F.size(r["lines"]),
                 F.size(r["lines"]) - F.size(F.array_distinct(r["lines"])),
                 repeated_window_words(r["words"]), stutters]
        return F.struct(*[n.cast("long").alias(name) for name, n in zip(MEASURES, found)])

    return let(read, counts)


def _failure_bits(m: Column) -> Column:
    """Bit n is set when rule n fails."""
    fails = {
        "too_short": m["n_words"] < 20,
        "repeated_windows": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "many_symbols": 10 * m["n_symbols"] > m["n_words"],
        "odd_word_length": (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
        "repeated_lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "stuttering": 100 * m["n_stutters"] > 30 * m["n_words"],
    }
    bits = F.lit(0).cast("long")
    for n, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(fails[rule], F.lit(1 << n)).otherwise(0).cast("long"))
    return bits


def entry(text: Column) -> Column:
    """The ledger entry of a text: its measurements and ``failure_bits``.

    It is one nested expression, so that a filter on it reads each text once.
    """
    return let(_measured(text), lambda m: F.struct(
        *[m[name].alias(name) for name in MEASURES], _failure_bits(m).alias("failure_bits")))


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failure_bits`` of every document."""
    return docs.select("doc_id", entry(F.col("text")).alias("entry")).select("doc_id", "entry.*")


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it rejects."""
    failed = F.col("failure_bits").bitwiseAND(F.lit(policy_mask(policy)))
    by_bits = entries.groupBy(failed.alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES.index(rule)).alias("bit"))
                      for rule in POLICIES[policy]])
    return (by_bits.select("bits", "docs", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs"))
                       .otherwise(0)).alias("failed_alone")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, failure bits and verdict."""
    base = F.col("failure_bits").bitwiseAND(F.lit(policy_mask("v1"))) != 0
    return ledger(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), passes().alias("kept"), "n_lines", "n_stutters", "failure_bits")


def rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality rule rejects over the whole corpus, in all and alone."""
    return ablation(ledger(table(spark, folder, "documents")))


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The documents that pass a policy, with their own columns only."""
    bits = entry(F.col("text"))["failure_bits"]
    return docs.where(bits.bitwiseAND(F.lit(policy_mask(policy))) == 0)
