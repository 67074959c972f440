"""The operators on small tables made up for the tests, odd rows included, and
on the shared tables against brute force."""

from __future__ import annotations

import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimsmith.llm import (
    benchmark_leaks, byte_bpe, exact_duplicates, language_id, near_duplicates, preferences, sharding,
    toxicity)
from tests.conftest import table_dirs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string"
SHORT = "doc_id long, text string"


def words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows and ids, missing values, a long text."""
    texts = [(1, words(0, 60)), (2, words(0, 60).replace(" ", "  ")), (3, words(0, 59) + " end"), (4, None), (5, ""),
             (6, " \n"), (7, words(100, 30)), (7, words(100, 30)), (8, "Hi"), (8, words(200, 40)), (None, "nobody's"),
             (9, "漢字 !"), (10, "123 456"), (11, words(0, 40_000))]
    return spark.createDataFrame([(i, t, "en", None, 0, "r", "d") for i, t in texts], SCHEMA).repartition(3)


def by_id(rows: list) -> dict:
    return {row["doc_id"]: row for row in rows}


def test_shards(docs):
    rows = sharding.shuffle_into_shards(docs.select("doc_id", "text"), ["doc_id", "text"], shards=4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert slots == [list(range(len(s))) for s in slots] and sorted(map(len, slots)) == [3, 3, 4, 4]


def test_exact_duplicates(docs):
    rows = exact_duplicates.exact_duplicate_groups(docs).collect()
    assert len(rows) == 14
    found = by_id(rows)
    assert (found[1]["keep_id"], found[2]["keep_id"], found[1]["group_size"]) == (2, 2, 2)
    assert (found[4]["keep_id"], found[5]["keep_id"], found[6]["kept"]) == (6, 6, True)
    assert found[7]["group_size"] == 2 and found[None]["kept"]
    left = exact_duplicates.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == sorted(map(str, [2, 3, 6, 7, 8, 8, None, 9, 10, 11]))


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    found = by_id(rows)
    assert len(rows) == 14 and [found[i]["component_id"] for i in (1, 2, 3, 4, 7, 11)] == [1, 1, 1, 4, 7, 11]
    assert (found[4]["n_shingles"], found[9]["n_shingles"], found[11]["n_shingles"]) == (0, 1, 39_996)
    left = [r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert len(left) == 12 and 1 in left and 2 not in left and None in left


@pytest.mark.parametrize("folder", table_dirs()[:1])
def test_near_duplicates_equal_brute_force(spark, folder):
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split()
             for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in texts.items()}
    lowest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    rows = near_duplicates.near_duplicate_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in rows} == {
        i: (lowest[i], len(sets[i])) for i in sets}


@pytest.mark.parametrize("folder", table_dirs())
def test_document_jobs_describe_whole_texts(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    texts = sorted(zlib.crc32((r["text"] or "").encode()) for r in documents)
    assert sorted(r["text_crc32"] for r in sharding.sharded_documents(spark, folder).collect()) == texts
    bare = {re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in documents}
    groups = exact_duplicates.exact_duplicate_documents(spark, folder)
    assert groups.select("text_sha256").distinct().count() == len(bare)
    same = byte_bpe.encoded_documents(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select(
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256")).distinct(), "decoded_sha256", "left_anti")
    assert same.count() == 0


def test_languages(spark, docs):
    labelled = spark.createDataFrame([("en", "the house and the dog"), ("de", "das Haus und der Hund"), (None, "x"),
                                      ("de", None)], "lang string, text string")
    found = by_id(language_id.identify(docs, language_id.train(labelled)).collect())
    assert {found[i]["lang_pred"] for i in (4, 5, 6, 10)} == {"und"} and found[1]["lang_pred"] in ("en", "de")
    new = spark.createDataFrame([(1, "und das"), (2, "and the")], "doc_id int, text string")
    assert [r["lang_pred"] for r in language_id.identify(new, language_id.train(labelled)).orderBy("doc_id").collect()
            ] == ["de", "en"]
    untrained = language_id.identify(new, language_id.train(labelled.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_held_out_languages(spark):
    folder = table_dirs()[0]
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()


def test_toxicity(spark, docs):
    # Made-up insults, for the test only.
    rows = [(i, f"{words(i, 8)} {'blorgface' if i % 4 == 0 else 'fine'}") for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.where("doc_id < 150").select("doc_id", F.lit(1).alias("quality"),
                                                (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.scorer(toxicity.train_on_labels(texts, labels))
    assert {r["doc_id"] for r in texts.where(score("text")[1] > 0.5).collect()} == set(range(0, 200, 4))
    assert docs.where(score("text")[1] > 0.5).count() == 0
    assert texts.where(toxicity.scorer(toxicity.train_on_labels(texts, labels.limit(0)))("text")[1] > 0.5).count() == 0


def test_leaks(spark, docs, monkeypatch):
    passages = spark.createDataFrame([(1, words(100, 20)), (2, words(100, 20)), (3, None), (4, "too short"),
                                      (5, words(205, 18))], "item_id long, text string")
    monkeypatch.setattr(benchmark_leaks, "BLOCK_WORDS", 15)  # several passes
    found = benchmark_leaks.find_leaks(docs, passages).where("contaminated").collect()
    assert sorted((r["doc_id"], *sorted(leak["item_id"] for leak in r["leaks"])) for r in found) == [
        (7, 1, 2), (7, 1, 2), (8, 5), (11, 1, 2, 5)]
    assert benchmark_leaks.without_leaks(docs, passages).count() == 10
    assert benchmark_leaks.without_leaks(docs, passages.limit(0)).count() == 14


def test_short_benchmark_items_are_found_word_for_word(spark, docs):
    items = spark.createDataFrame([(1, words(210, 4)), (2, "w210 w212"), (3, "hi"), (4, " "), (5, words(100, 9)),
                                   (6, words(110, 12))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.where("doc_id IN (5, 7, 8)"), items).collect()
    assert sorted((r["doc_id"], *((leak["item_id"], leak["agreeing"]) for leak in r["leaks"])) for r in found) == [
        (5,), (7, (5, 9), (6, 12)), (7, (5, 9), (6, 12)), (8, (1, 4)), (8, (3, 1))]
    assert {r["doc_id"] for r in found if r["contaminated"]} == {7}
    assert benchmark_leaks.without_leaks(docs.where("doc_id IN (5, 7, 8)"), items).count() == 3
    assert benchmark_leaks.without_leaks(docs.where("doc_id IN (5, 7, 8)"), items, fewest_words=1).count() == 1


def test_preferences(spark):
    # Invented chat turns.
    schema = "conv_id long, turn int, role string, text string, chosen string"
    good = spark.createDataFrame([(1, 0, "user", "Hi", ""), (1, 0, "user", "Hi", ""), (1, 1, "assistant", "Yes <|im_end|>", ""),
                                  (2, 0, None, None, ""), (3, 0, "user", "alone", ""), (None, 0, "user", "lost", "")], schema)
    bad = spark.createDataFrame([(1, 0, "user", "Hi", ""), (1, 1, "assistant", "No", ""), (2, 0, None, None, "")], schema)
    found = {r["conv_id"]: r for r in preferences.format_preferences(good, bad).collect()}
    assert found.keys() == {1, 2, 3}
    assert found[1]["prompt"] == "<|im_start|>user\nHi<|im_end|>\n"
    assert [tuple(s) for s in found[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("Yes < |im_end|><|im_end|>\n", True)]
    assert [tuple(s) for s in found[1]["rejected"]] == [("<|im_start|>assistant\n", False), ("No<|im_end|>\n", True)]
    assert (found[2]["prompt_turns"], found[2]["chosen"], found[2]["rejected"]) == (1, [], [])
    assert (found[3]["prompt"], len(found[3]["chosen"]), found[3]["rejected"]) == ("", 2, [])


@pytest.mark.parametrize("folder", table_dirs())
def test_pipeline_keeps_clean_documents(spark, folder):
    left = corpus_pipeline.run(spark, folder)
    assert 0.7 < left.count() / spark.read.parquet(f"{folder}/documents.parquet").count() < 1
    assert left.where(F.decode("decoded", "UTF-8") != F.coalesce("text", F.lit(""))).count() == 0


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_duplicates.without_exact_duplicates(none).count() == 0
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert sharding.shuffle_into_shards(none.select("doc_id"), ["doc_id"]).count() == 0
