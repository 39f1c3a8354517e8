"""Whole jobs over small tables with nulls, ties, repeats and empty input, against brute force.

All texts, urls and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import line_runs, main_text, near_duplicates, quality_rules, sharding, url_rules, warc
from tests.llm.test_vocabularies import documents, folder_of, rows_of

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[tuple]:
    """Documents with ids, among them near copies, repeated phrases, lines and symbols."""
    rng = random.Random(4)
    rows = [row for row in documents(2) if row[0] is not None]
    for i in range(200, 260):
        words = ["".join(rng.choices("abcde", k=3)) for _ in range(rng.choice([3, 7, 20, 80]))]
        rows.append((i, rng.choice([" ", "\n"]).join(words), "en", "s", 7, "x", "y"))
        for j in range(rng.randint(0, 2)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(["#$%", "Changed", "xx"])
            rows.append((1000 * (j + 1) + i, "\t".join(copy), None, None, 7, "x", "y"))
        rows.append((5000 + i, " ".join(words[:9] * rng.randint(1, 4)) + "\n#|\n#|\n \n" + words[0], "en", "s", 7, "x", "y"))
    return rows


PAGES = [(1, "http://WWW.Example.com/en/1?q", "<p>same"), (2, "https://b.example.com/en/", "<p>same"), (3, None, None),
         (4, "http://example.net/es/2#z", ""), (5, "ftp://a.NET/fr/x", "é日本" * 50), (6, "no scheme", "<p>same"),
         (7, "http://notexample.com/en/", " "), (8, "http://com?x/en/", "x" * 300_000), (9, "http://net/fr/", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = folder_of(spark, tmp_path_factory.mktemp("jobs"), texts())
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = folder_of(spark, tmp_path_factory.mktemp("nothing"), [])
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_quality_measures(spark, folder):
    want = []
    for doc_id, text, *_ in texts():
        text = text or ""
        words = SPACE.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated),
                     len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = quality_rules.judged_documents(spark, folder)
    assert rows_of(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                "base_failed")) == sorted(want, key=repr)
    assert found.where("base_failed and kept").isEmpty()


def test_near_duplicate_classes_of_all_documents(spark, folder):
    sets = {}
    for doc_id, text, *_ in texts():
        words = SPACE.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(i)
    for a, b in {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    want = [(i, len(sets[i]), root[i], i == root[i]) for i, *_ in texts()]
    assert len({r for _, _, r, _ in want}) < len(sets) - 15
    assert rows_of(near_duplicates.classified_documents(spark, folder).select(
        "doc_id", "n_shingles", "component_id", "kept")) == sorted(want, key=repr)


def test_judged_urls(spark, folder):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    want = []
    for page_id, url, _ in PAGES:
        after = (url or "").partition("://")[2]
        rest = re.split(r"[/?#]", after)[0]
        path = re.split(r"[?#]", after[len(rest):])[0]
        rest = re.sub("[A-Z]+", lambda m: m[0].lower(), rest)
        fits = [(host + start, verdict) for (host, start), verdict in rules.items()
                if (rest == host or rest.endswith("." + host)) and path.startswith(start)]
        best = max(fits, key=lambda rule: len(rule[0]), default=(None, None))
        want.append((page_id, rest, path, *best))
    got = rows_of(url_rules.judged_pages(spark, folder).select("page_id", "host", "path", "rule", "verdict"))
    assert [r if r[3] else (*r[:4], None) for r in got] == sorted(want, key=repr)


def test_archived_pages(spark, folder):
    latest = {}
    for page_id, _, html in PAGES:
        latest[html or ""] = max(page_id, latest.get(html or "", 0))
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = latest[html or ""] == page_id
        want.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if first else "revisit", None if first else latest[html or ""]))
    assert rows_of(warc.archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == sorted(want, key=repr)


def test_shards(spark, folder):
    found = sharding.sharded_documents(spark, folder).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in texts())
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_deleted_line_runs(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").coalesce(1).cache()
    order = [(r["doc_id"], r["text"]) for r in docs.collect()]
    seen, want = {}, []
    lines = [(d, at, line) for d, (_, text) in enumerate(order) if text is not None
             for at, line in enumerate(text.split("\n"))]
    pairs = [(i, (lines[i][2], lines[i + 1][2])) for i in range(len(lines) - 1) if lines[i][0] == lines[i + 1][0]]
    gone = set()
    # A run of more lines than two is made of repeated runs of two.
    for i, pair in pairs:
        if seen.setdefault(pair, i) != i:
            gone |= {i, i + 1}
    firsts = {}
    for i, (d, _, line) in enumerate(lines):
        alone = len(SPACE.findall(line)) >= 50 or (order[d][1] == line and line)
        if firsts.setdefault(line, i) != i and alone:
            gone.add(i)
    kept = defaultdict(list)
    for i, (d, _, line) in enumerate(lines):
        if i not in gone:
            kept[d].append(line)
    want = [(doc_id, None if text is None else "\n".join(kept[d])) for d, (doc_id, text) in enumerate(order)]
    got = line_runs.without_repeated_runs(docs).select("doc_id", "text")
    docs.unpersist()
    assert rows_of(got) == sorted(want, key=repr)


@pytest.mark.parametrize("job", [
    quality_rules.judged_documents, near_duplicates.classified_documents, url_rules.judged_pages, warc.archived_pages,
    sharding.sharded_documents, line_runs.deduplicated_documents, main_text.extracted_pages])
def test_empty_tables_give_empty_results(spark, nothing, job):
    assert job(spark, nothing).count() == 0
