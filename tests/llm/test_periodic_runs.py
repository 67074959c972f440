"""Periodic runs against a search at every distance."""

from __future__ import annotations

import hashlib
import random

from dimsmith.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    repeated = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def repetitive_text(rng: random.Random) -> list[str]:
    """Made up: passages of few words, many of them repeated up to seven times."""
    words, size = [], rng.randint(0, 150)
    while len(words) < size:
        passage = [f"w{rng.randrange(rng.choice([1, 2, 9]))}" for _ in range(rng.randint(1, 12))]
        words += (passage * rng.randint(1, 7))[:rng.randint(1, 70)]
    return words


def test_runs_equal_search_at_every_distance(spark):
    rng = random.Random(4)
    texts = [repetitive_text(rng) for _ in range(1500)]
    rows = [(i, "\t\n".join(words), "r") for i, words in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, best string").repartition(3))
    assert found.columns == ["doc_id", "text", "best", "runs", "collapsed"]
    seen = 0
    for row in found.collect():
        words = texts[row.doc_id]
        assert [tuple(run) for run in row.runs] == plain_runs(words)
        assert row.collapsed == collapsed(words)
        seen += len(row.runs)
    assert seen > 1000


def test_digests_of_odd_texts(spark):
    blank = hashlib.sha256(b"").hexdigest()
    texts = [None, "", " \n\t ", "a a a a a", "a a a a a a", "\u00a0 " * 7, "x " + "a b " * 50_000, "A a " * 3]
    rows = [(i, text) for i, text in enumerate(texts)] * 2 + [(None, "b b b b b b")]
    found = run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 17
    answers = {row.doc_id: row for row in found}
    for i in (0, 1, 2):
        assert tuple(answers[i])[1:] == (0, None, None, None, None, blank, blank)
    assert answers[3].n_runs == 0 and answers[7].n_runs == 0
    assert tuple(answers[4])[1:6] == (1, 0, 6, 1, 6000)
    assert answers[4].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert answers[4].collapsed_sha256 == hashlib.sha256(b"a").hexdigest()
    assert tuple(answers[5])[1:6] == (1, 0, 7, 1, 7000)
    assert tuple(answers[6])[1:6] == (1, 1, 100_000, 2, 50_000_000)
    assert answers[6].collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert answers[None].n_runs == 1


def test_bytes_that_are_no_text(spark):
    # Made up: a stray byte that is not valid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(unhex('FF20FF20FF20FF20FF20FF') AS string) AS text")
    assert [tuple(run) for run in periodic_runs(docs).first().runs] == [(0, 6, 1)]


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
