"""The quality rules against a plain reading of the texts, and on texts made up to be junk."""

from __future__ import annotations

import random
import re

from dimsmith.llm.quality_rules import judge_documents, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, pool string, distance string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_reading(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "x " * 300]
    for _ in range(400):
        pieces = ["é", "b", "漢字", "$1", "<p>", "a|b", "\U0001f600"][:rng.randint(1, 7)]
        texts.append("".join(rng.choice(pieces) + rng.choice([" ", " ", "\n", "\t ", "\n\n"])
                             for _ in range(rng.randint(0, 60))))
    rows = [(i, text, None, None, "p", "d") for i, text in enumerate(texts)]
    found = text_statistics(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id: tuple(row)[3:] for row in found} == {i: plain_statistics(t) for i, t in enumerate(texts)}


def prose(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(count))


def test_documents_unlike_their_source_go(spark):
    """Junk is a quarter of one source, and normal on another: there it stays."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text = prose(rng, rng.randint(30, 300))
        junk = text.replace(" ", "|$ ")
        source, text = [("a", junk if i % 8 == 0 else text), ("tables", junk)][i % 2]
        rows.append((i, text, None, source, "p", "d"))
    rows += [(1000, None, None, None, "p", "d"), (1001, prose(rng, 9), "x", "a", "p", "d"),
             (1002, prose(rng, 10), "x", "rare", "p", "d"), (1003, "a b c d e f g h " * 9, None, "a", "p", "d"),
             (None, prose(rng, 50), None, "a", "p", "d")]
    found = judge_documents(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    assert len(found) == len(rows) + 2
    dropped = {row.doc_id for row in found if not row.kept}
    assert dropped == {i for i in range(0, 400, 8)} | {1000, 1001, 1003}
    assert {row.doc_id for row in found if row.base_failed} == {1000, 1001, 1003}


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
