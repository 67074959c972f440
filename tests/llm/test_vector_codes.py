"""Vector codes against k-means written out in full."""

from __future__ import annotations

import math
import random

import pytest

from dimsmith.llm.vector_codes import compress_vectors, compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, sums string, entry int"


def _plain(rows, parts, entries, rounds):
    """Codes and errors of ``(vec_id, integer components)`` and the codebooks."""
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    codes, errors, books = {i: [] for i, _ in rows}, {i: 0 for i, _ in rows}, []
    for start in range(0, parts * width, width):
        points = [(i, v[start:start + width]) for i, v in rows]
        book = [list(v) for _, v in points[:entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, entry)), n) for n, entry in enumerate(book))

        for _ in range(rounds):
            members = {}
            for _, v in points:
                members.setdefault(nearest(v)[1], []).append(v)
            for n, held in members.items():
                book[n] = [sum(column) // len(held) for column in zip(*held)]
        for i, v in points:
            distance, n = nearest(v)
            codes[i].append(n)
            errors[i] += distance
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("count", [3, 60, 400])
def test_codes_equal_plain_k_means(spark, count):
    draw = random.Random(count)
    centres = [[draw.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    # Coarse steps make ties between entries frequent; every fifth vector is a copy.
    vectors = {}
    for i in range(count):
        near = [round(8 * (x + draw.gauss(0, 0.2))) / 8 for x in draw.choice(centres)]
        vectors[i] = vectors[i - 1] if i % 5 == 4 and i - 1 in vectors else near
    rows = [(i, v, i % 3 or None, "x", 1) for i, v in vectors.items()]
    draw.shuffle(rows)
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    whole = [(i, [math.floor(4096 * x) for x in v]) for i, v in vectors.items()]
    codes, errors, expected = _plain(whole, 8, 16, 6)
    assert books == expected
    assert {r.vec_id: (list(r.codes), r.error) for r in coded.collect()} == {i: (codes[i], errors[i]) for i in codes}


def test_vectors_that_cannot_be_coded_are_left_out(spark, tmp_path):
    good = [[0.5] * 8, [-0.5] * 8, [-0.5] * 8]
    bad = [None, [], [0.5] * 7, [None] + [0.5] * 7, [math.nan] + [0.5] * 7, [math.inf] + [0.5] * 7]
    rows = [(i, v, None, "x", 1) for i, v in enumerate(good + bad)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    coded = compressed_embeddings(spark, str(tmp_path)).collect()
    # Copies share the lower of their two equal entries.
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in coded) == [
        (0, "00" * 8, 0, 0), (1, "01" * 8, 0, 0), (2, "01" * 8, 0, 0)]


def test_no_vectors_give_no_codes(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.collect() == [] and books == []
    assert coded.columns == ["vec_id", "label", "codes", "error"]
