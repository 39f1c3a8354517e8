"""Exact duplicates, spelling variants and source divergence against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import exact_duplicates, source_divergence, spelling_variants
from shelfwise.llm.common import ascii_lower

# The last three columns clash with names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n long, hash string, word string"


def folder_of(spark, tmp_path, rows, schema=SCHEMA) -> str:
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def lower_az(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def documents(seed: int = 1) -> list[tuple]:
    """Small documents over a vocabulary with misspellings, capitals and other alphabets."""
    rng = random.Random(seed)
    letters = "abcdefgàßøñ"
    base = ["".join(rng.choices(letters, k=rng.randint(6, 10))) for _ in range(40)] + ["aaaaaaaa", "aaaaaaaaa"]

    def word() -> str:
        w = base[min(int(rng.expovariate(0.15)), len(base) - 1)]
        if rng.random() < 0.2:
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice(letters) + w[i:],
                            w[:i] + rng.choice(letters) + w[i + 1:]])
        return rng.choice([w, w, w.upper().replace("SS", "ß"), w.capitalize()])

    rows = [(i, rng.choice([" ", "\n", ", ", "-3-"]).join(word() for _ in range(rng.randint(0, 90))),
             rng.choice(["en", "en", "de", None]), f"s{min(int(rng.expovariate(0.7)), 5)}") for i in range(150)]
    rows += [(150, None, "en", "s0"), (151, "", None, None), (152, " \t\r\n\x0b", "en", "only blank"),
             (153, "  日本語 日本語 Ωmega ÷×", "en", "s1"), (154, "rare words alone", "fr", "b"),
             (155, None, "fr", "a"), (156, "x" * 40_000 + " " + "y" * 40_000, "en", "s2"),
             (157, "x" * 39_999 + " " + "y" * 40_000 + " " + "x" * 39_999, "en", "s2")]
    rows += [rows[3], rows[3], (158, rows[3][1].replace(" ", "\n \n"), "en", "s1"), (None, rows[3][1], "en", "s1"),
             (None, "an unnamed document", None, "s1")]
    return [(*r, 7, "x", "y") for r in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return folder_of(spark, tmp_path_factory.mktemp("docs"), documents())


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return folder_of(spark, tmp_path_factory.mktemp("none"), [])


def test_only_a_to_z_are_lower_cased(spark):
    # Every character but the surrogates, which are no characters by themselves.
    points = [chr(i) for i in range(1, 0x1F000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(points[i:i + 7]) for i in range(0, len(points), 7)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", ascii_lower(F.col("text"))).collect()
    assert all(low == lower_az(text) for text, low in got)


def exact_by_hand(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for solid, members in groups.items():
        digest = hashlib.sha256(solid.encode()).hexdigest()
        for i, (_, missing, doc_id) in enumerate(sorted(members)):
            best = min(members)
            out.append((None if missing else doc_id, None if best[1] else best[2], len(members), i == 0, digest))
    return sorted(out, key=repr)


def test_exact_duplicates_equal_brute_force(spark, folder, nothing):
    assert rows_of(exact_duplicates.deduplicated_documents(spark, folder)) == exact_by_hand(documents())
    assert rows_of(exact_duplicates.deduplicated_documents(spark, nothing)) == []


def test_texts_with_one_hash_are_told_apart_by_their_bytes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weak = exact_duplicates.exact_classes(docs, hashed=lambda text: F.length(text) % 3)
    assert rows_of(weak) == exact_by_hand(documents())


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def variants_by_hand(docs: list[tuple]) -> list[tuple]:
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower_az(run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out, key=repr)


def test_spelling_variants_equal_brute_force(spark, folder, nothing):
    want = variants_by_hand(documents())
    assert sum(1 for row in want if row[1]) > 20 and any(len(row[0]) > 30_000 for row in want)
    assert rows_of(spelling_variants.variant_words(spark, folder)) == want
    assert rows_of(spelling_variants.variant_words(spark, nothing)) == []


def test_chains_of_forms_lead_to_their_last_word(spark):
    words = [("abcdefg" + "z" * i, 10 ** (6 - i) + (i == 6)) for i in range(7)]
    found = {r["word"]: r for r in
             spelling_variants.variants(spark.createDataFrame(words, "word string, n long")).collect()}
    assert {r["root"] for w, r in found.items() if w != words[6][0]} == {words[0][0]}
    # Its near word is less than ten times as frequent.
    assert found[words[6][0]]["form"] is None and found[words[6][0]]["n_near"] == 1


def divergence_by_hand(docs: list[tuple], min_docs: int = 10) -> list[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_az(text or ""))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        groups.add((lang, source))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        sources = [s for g, s in groups if g == lang]

        def shares(of: list[str]) -> dict[str, int]:
            n = {t: sum(counts[lang, s][t] for s in of) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n.values()) + 2 * len(kept)) for t in kept}

        whole, per_source = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            p = per_source[s]
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o.encode())
                     for o, q in per_source.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept
                     if counts[lang, s][t] and p[t] > whole[t]]
            out += [(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:10], 1)]
    return sorted(out, key=repr)


def test_source_divergence_equals_brute_force(spark, folder, nothing):
    want = divergence_by_hand(documents())
    assert {row[2] for row in want} == {"pair", "term"} and ("fr", "a", "pair", "b", 0, 1) in want
    assert rows_of(source_divergence.audited_sources(spark, folder)) == want
    assert rows_of(source_divergence.audited_sources(spark, nothing)) == []


def test_texts_of_one_source_share_a_vector():
    texts = ["Ab cÉ-d", None, "x", "e1É", "AB", "", "ab"]
    batch = pa.record_batch({"lang": ["en", "en", "de", "en", "en\nx", "fr", "en"],
                             "source": ["a", "a", "a", "b", "a", "a", "a"], "text": texts})
    found = [tuple(row.values()) for bags in source_divergence._bags([batch]) for row in bags.to_pylist()]
    assert [(lang, source, sorted(terms)) for lang, source, terms in found] == [
        ("de", "a", ["de\nx"]), ("en", "a", ["en\nab", "en\nab", "en\ncÉ", "en\nd"]), ("en", "b", ["en\ne", "en\nÉ"]),
        ("en\nx", "a", ["en\nx\nab"]), ("fr", "a", [])]


def test_terms_beyond_one_block_are_summed(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    assert rows_of(source_divergence.divergence(docs, min_docs=3)) == divergence_by_hand(documents(), 3)


def test_shares_are_exact_for_very_large_counts(spark):
    n, total, terms = 7 * 10**14 + 1, 9 * 10**16 + 3, 10**6
    row = spark.range(1).select(source_divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)
