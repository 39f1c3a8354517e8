"""Operators over documents, on small rows with nulls, repeats and clashing columns.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (decontamination, line_runs, mixing, near_duplicates, quality_rules,
                           sharding)

SCHEMA = "doc_id long, text string, lang string, source string, row int, shard string, uid string"


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n)]


def changed(words: list[str], *places: int) -> list[str]:
    return [f"changed{i}" if i in places else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    texts = {
        1: " ".join(base), 2: " ".join(base), 3: "\t".join(base).upper(),
        4: " ".join(changed(base, 30)), 5: " ".join(changed(base, *range(0, 120, 9))),
        6: " ".join(prose(2, 60) + base[20:80] + prose(3, 60)), 7: " ".join(prose(4)),
        8: None, 9: "", 10: " \n\t ", 11: "three short words", 12: "three short words",
        13: " ".join(prose(5, 6000)),
    }
    rows = [(i, t, "en", "a", 1, "x", "y") for i, t in texts.items()]
    rows += [(13, texts[13], None, None, 1, "x", "y"), (None, "text without an id", "en", None, 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def test_near_duplicates_gather_no_table_in_the_driver(docs):
    for found in (near_duplicates.near_duplicate_classes(docs), near_duplicates.keep_one_of_each(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_classes(docs):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {i: found[i]["component_id"] for i in range(1, 14)} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11, 13: 13}
    assert [found[i]["n_shingles"] for i in (1, 8, 9, 10, 11)] == [116, 0, 0, 0, 1]


def test_one_of_each_class_stays_with_its_columns(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect() if r[0]) == [1, 5, 6, 7, 8, 9, 10, 11, 13]


def test_classes_without_or_with_repeated_ids_each_keep_a_document(spark):
    texts = [" ".join(prose(seed)) for seed in range(20, 26)]
    near = " ".join(changed(prose(20), 30))
    rows = [(None, t) for t in [*texts[:3], texts[0], near, "", "", None]] + [(5, t) for t in texts[3:]]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [r["text"] for r in kept]
    assert len(found) == 9 and set(found) >= {*texts[1:], "", None}
    assert (texts[0] in found) != (near in found)


def test_a_chain_of_changes_is_one_class(spark):
    words, rows = prose(9, 200), []
    for i in range(12):
        words = changed(words, 5 + 15 * i)
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_quality_measures(spark):
    window = "one two three four five six seven eight"
    rows = [(1, f"{window} {window}"), (2, "a a a a a a a a a a"), (3, None), (4, "x|\nx|\n\n#é"), (5, "")]
    found = {r["doc_id"]: r for r in quality_rules.ledger(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["n_repeat_words"] for i in (1, 2, 3, 4)] == [16, 10, 0, 0]
    assert [found[4][m] for m in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")] == [3, 6, 3, 3, 1]
    assert found[3]["n_words"] == found[5]["n_words"] == 0
    assert found[3]["failure_bits"] & 1


def test_quality_filter_and_ablation(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted({r[0] for r in kept.select("doc_id").collect()}) == [1, 2, 3, 4, 5, 6, 7, 13]
    report = {r["rule"]: r for r in quality_rules.ablation(quality_rules.ledger(docs)).collect()}
    assert report["too_short"]["failed"] == 6
    assert report["too_short"]["failed"] >= report["too_short"]["failed_alone"]


def test_changed_numbers_and_names_do_not_hide_an_item(spark):
    item = "A farmer called Maria sells 12 eggs for 3 dollars each day and then gives 12 more to friends"
    told = item.replace("Maria", "Peter").replace("12", "40").replace("3", "7")
    mixed = item.replace("12 eggs", "40 eggs").replace("12 more", "41 more")
    rows = [(1, f"Before it. {item}. After it"), (2, told), (3, mixed), (4, " ".join(prose(1))), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("benchmark_key", F.lit(1))
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 6


def test_items_of_one_template_are_all_found(spark):
    item = "Tom has {} red apples in his bag and his sister has {} green apples in her basket at home"
    items = [(1, item.format(3, 3)), (2, item.format(3, 4)), (3, item.format(8, 9))]
    docs = spark.createDataFrame([(1, items[0][1]), (2, items[1][1]), (3, " ".join(prose(1)))],
                                 "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items)
    assert sorted(r["item_id"] for r in found.collect()) == [1, 2, 3]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()] == [3]


def test_mixture_meets_its_targets(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", "big" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mixing.mixed(docs, {"lang": {"en": 0.5, "de": 0.5}, "source": 1.0}, sample=0.4)
    tokens = found.agg(F.sum(F.col("n_tokens") * F.col("probability")), F.sum("n_tokens"),
                       F.sum(F.when(F.col("lang") == "de", F.col("n_tokens") * F.col("probability")))).first()
    assert tokens[0] == pytest.approx(0.4 * tokens[1])
    assert tokens[2] == pytest.approx(0.5 * tokens[0], rel=1e-3)
    assert abs(found.where("sampled").count() - 1600) < 150


def test_shards_are_exact_and_gapless(docs):
    found = sharding.shuffled(docs, shards=4)
    assert found.columns == docs.columns + ["shard_", "slot"]
    slots = {}
    for r in found.collect():
        slots.setdefault(r["shard_"], []).append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [3, 4, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffled(docs.limit(0)).count() == 0


def test_communication_matrix_has_the_means_of_a_uniform_shuffle():
    rows = [10, 400, 0, 90]
    drawn = [sharding.communication_matrix(rows, 4, seed) for seed in range(400)]
    assert all([sum(m) for m in matrix] == rows for matrix in drawn)
    assert all([sum(c) for c in zip(*matrix)] == [125] * 4 for matrix in drawn)
    assert sum(m[1][2] for m in drawn) / 400 == pytest.approx(100, abs=1)


def test_later_copies_of_line_runs_are_deleted(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\ny"), (4, "a\nb\nc\nd"), (5, None), (6, ""), (7, "q\nr\nq\nr\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_runs.without_repeated_runs(docs).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("b\ny", 0), 4: ("", 4), 5: (None, 0), 6: ("", 0),
                     7: ("q\nr\n", 2)}


def test_copies_of_a_document_of_very_many_lines_are_deleted(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, f"top\n{text}\nend")], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_runs.without_repeated_runs(docs).collect()}
    assert found == {1: (text, 0), 2: ("top\nend", 60_000)}


def test_long_lines_and_whole_texts_are_deleted_when_repeated_alone(spark):
    long, short = " ".join(prose(30, 50)), " ".join(prose(31, 49))
    rows = [(1, f"a\n{long}\nb\n{short}"), (2, f"c\n{long}\nd\n{short}\ne"), (3, "one line"), (4, "one line"),
            (5, "f\none line\ng"), (6, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_runs.without_repeated_runs(docs).collect()}
    assert found == {i: (text, 0) for i, text in rows} | {2: (f"c\nd\n{short}\ne", 1), 4: ("", 1)}


def test_documents_keep_their_checksums_when_sharded(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted(zlib.crc32((r["text"] or "").encode()) for r in docs.collect())
    found = sharding.sharded_documents(docs.sparkSession, str(tmp_path)).collect()
    assert sorted(r["text_crc32"] for r in found) == want
