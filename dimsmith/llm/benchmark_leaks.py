"""Benchmark passages inside training texts, found with spaced seeds.

A seed is the hash of some of ten neighbouring words; fixed masks say which ones
count.  Where a word was replaced, a mask that ignores its position still gives
the same seed.  Seeds of the texts are joined with those of the benchmark, and
each hit fixes how passage and text lie against each other.  Compared word by
word in that position, they must agree in at least 80 % of 15 words in a row.  A passage
shorter than a seed must occur word for word; it is found by one hash of all its
words.  Passages of less than eight words are reported, but prove nothing: a
single common word would otherwise condemn most texts.

The benchmark is handled in blocks of bounded size, so any benchmark fits; each
block is broadcast and costs one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.tables import written
from dimsmith.llm.words import hash_words, prefix_hashes, split_words

# Positions that count; the others are ignored.  Any two positions are ignored
# together by some mask, so ten words with two of them replaced are always found.
MASKS = ((0, 1, 3, 4, 9), (0, 2, 5, 7, 8), (0, 5, 6, 8, 9), (1, 2, 6, 7, 9), (1, 3, 4, 5, 8), (2, 3, 4, 6, 7))
SPAN = 10            # words under a mask
STRETCH = 15         # words in a row that are compared
AGREEING = 0.8       # share of them that must be equal
FEWEST_WORDS = 8     # agreeing words that make a document contaminated; fewer can be chance
BLOCK_WORDS = 200_000  # benchmark words per pass
_FILTER_BITS = 22
_AT_ONCE = 500_000   # hits expanded at once
_LEAKS = "array<struct<item_id: long, agreeing: int>>"


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the seed at every position."""
    places = max(0, len(words) - SPAN + 1)
    for number, mask in enumerate(MASKS):
        total = np.full(places, number, np.uint64)
        for offset in mask:
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset:offset + places]
        yield total ^ (total >> np.uint64(32))


class Passages:
    """A block of benchmark passages, each with the ids of its items, and an index
    of their seeds."""

    def __init__(self, items: list[tuple[list[int], np.ndarray]]):
        self.ids = [ids for ids, _ in items]
        self.words = np.concatenate([words for _, words in items])
        self.ends = np.cumsum([len(words) for _, words in items])
        found, places = [], []
        for end, (_, words) in zip(self.ends, items):
            for of_mask in seeds(words):
                found.append(of_mask)
                places.append(np.arange(len(of_mask)) + end - len(words))
        order = np.argsort(found := np.concatenate(found), kind="stable")
        self.seeds, self.places = found[order], np.concatenate(places)[order]
        short = [(len(words), list(prefix_hashes(words, len(words)))[-1][0], i)
                 for i, (_, words) in enumerate(items) if len(words) < SPAN]
        self.short = {length: {whole: i for n, whole, i in short if n == length} for length, *_ in short}
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._short(self.seeds)] = True

    @staticmethod
    def _short(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Numbers of the passages that the text contains, and how many words agree
        there.  A passage comes once for each way it was found."""
        for length, hashes in enumerate(prefix_hashes(words, max(self.short, default=0)), start=1):
            if wanted := self.short.get(length):
                found = hashes[np.isin(hashes, np.fromiter(wanted, np.uint64, len(wanted)))]
                yield from ((wanted[whole], length) for whole in np.unique(found))
        for of_mask in seeds(words):
            at = np.flatnonzero(self.maybe[self._short(of_mask)])
            low = np.searchsorted(self.seeds, of_mask[at])
            hits = np.searchsorted(self.seeds, of_mask[at], "right") - low
            at, low, hits = at[hits > 0], low[hits > 0], hits[hits > 0]
            for part in np.array_split(np.arange(len(at)), hits.sum() // _AT_ONCE + 1):
                if len(part):
                    yield from self._compare(words, at[part], low[part], hits[part])

    def find(self, words: np.ndarray) -> list[tuple[int, int]]:
        """All items that the text contains, each with the most words that agree."""
        best = {}
        for i, agreeing in self.matches(words):
            best[i] = max(agreeing, best.get(i, 0))
        return [(item, agreeing) for i, agreeing in sorted(best.items()) for item in self.ids[i]]

    def _compare(self, words, at, low, hits) -> Iterator[tuple[int, int]]:
        within = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        place = self.places[np.repeat(low, hits) + within]
        item = np.searchsorted(self.ends, place, "right")
        for i, shift in np.unique(np.column_stack([item, np.repeat(at, hits) - place]), axis=0).tolist():
            start = self.ends[i - 1] if i else 0
            length = min(STRETCH, self.ends[i] - start)
            start, end = max(start, -shift), min(self.ends[i], len(words) - shift)
            sums = np.cumsum(np.append(0, self.words[start:end] == words[start + shift:end + shift]))
            if len(sums) > length and (sums[length:] - sums[:-length]).max() >= AGREEING * length:
                yield i, int(sums[-1])


def blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages in blocks; equal ones are compared once, and those
    without words not at all."""
    once = (benchmark.where("text IS NOT NULL").groupBy(F.col("text").cast("binary").alias("text"))
            .agg(F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias("item_ids"))
            .orderBy("item_ids", "text"))
    held, size = [], 0
    for row in once.toLocalIterator():
        words = hash_words(split_words(bytes(row["text"])))
        if len(words):
            held.append((row["item_ids"], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Passages(held)
            held, size = [], 0
    if held:
        yield Passages(held)


def leak_finder(spark: SparkSession, passages: Passages):
    """Column function: all ``(item_id, agreeing)`` of passages in the text."""
    shared = spark.sparkContext.broadcast(passages)

    @F.arrow_udf(_LEAKS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"item_id": pa.int64(), "agreeing": pa.int32()}))
        for batch in batches:
            found = [shared.value.find(hash_words(split_words(raw.as_py()))) for raw in batch]
            yield pa.array([[{"item_id": item, "agreeing": n} for item, n in one] for one in found], kind)

    return lambda text: find(text.cast("binary"))


def leak_tester(spark: SparkSession, passages: Passages, fewest_words: int = FEWEST_WORDS):
    """Column function: whether the text contains a passage, with so many agreeing
    words at least; stops at the first."""
    shared = spark.sparkContext.broadcast(passages)

    @F.arrow_udf("boolean")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (shared.value.matches(hash_words(split_words(raw.as_py()))) for raw in batch)
            yield pa.array([any(agreeing >= fewest_words for _, agreeing in one) for one in found], pa.bool_())

    return lambda text: test(text.cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """Tell for every document which benchmark passages it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    (integer) and ``text``.  Returns one row per document: ``doc_id``,
    ``contaminated`` and ``leaks``, an array with the ``item_id`` of every item
    found and ``agreeing``, its number of equal words.  A document is contaminated
    if ``fewest_words`` or more agree for one item.  Missing and empty texts contain
    nothing.
    """
    rows = docs.select("doc_id", "text", F.array().cast(_LEAKS).alias("leaks"))
    for number, passages in enumerate(blocks(benchmark)):
        if number:
            rows = written(rows, "leaks")
        rows = rows.withColumn("leaks", F.concat("leaks", leak_finder(docs.sparkSession, passages)(F.col("text"))))
    contaminated = F.exists("leaks", lambda leak: leak["agreeing"] >= fewest_words)
    return rows.select("doc_id", contaminated.alias("contaminated"), "leaks")


def without_leaks(docs: DataFrame, benchmark: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The documents, with all their columns, that are not contaminated (see :func:`find_leaks`)."""
    for number, passages in enumerate(blocks(benchmark)):
        if number:
            docs = written(docs, "clean")
        docs = docs.where(~leak_tester(docs.sparkSession, passages, fewest_words)(F.col("text")))
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the documents."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"),
                      spark.read.parquet(f"{source_dir}/benchmark.parquet"))
