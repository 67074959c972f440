"""Language of a text, by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, summed inside each task
before they are shuffled.  The result is a matrix of log-probabilities, one row
per hash bucket and one column per language, which is broadcast: 0.25 MB per
language, whatever the size of the corpus.  A text's score is the sum of its
n-grams' rows, taken for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNDETERMINED = "und"
_SMOOTHING = 0.5
_SLICE = 200_000  # characters of a text handled at once
_GATHER = 500_000  # n-grams scored at once
_letter = regex.compile(r"\p{L}").search


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all two- and three-character runs of the lower-cased
    text, which is padded with a space on both ends."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded) - 1, _SLICE):
        codes = np.frombuffer(padded[start:start + _SLICE + 2].encode("utf-32-le"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x01000193) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x01000193) + codes[2:]
        yield (np.concatenate([pairs[:_SLICE], triples]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray    # log-probability of each language
    matrix: np.ndarray   # log-probability of each bucket (rows) in each language

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text, and its posterior probability."""
        totals = np.tile(self.prior, (len(texts), 1))
        held, owners, size = [], [], 0

        def add() -> None:
            starts = np.cumsum([0] + [len(h) for h in held[:-1]])
            sums = np.add.reduceat(self.matrix[np.concatenate(held)], starts, axis=0, dtype=np.float64)
            np.add.at(totals, owners, sums)

        for i, text in enumerate(texts):
            for buckets in ngram_buckets(text):
                held.append(buckets)
                owners.append(i)
                size += len(buckets)
                if size >= _GATHER:
                    add()
                    held, owners, size = [], [], 0
        if held:
            add()
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        return [self.languages[i] for i in totals.argmax(axis=1)], 1 / odds.sum(axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of one task by language; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            total[BUCKETS] += 1
            for buckets in ngram_buckets(text.as_py()):
                total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen)), pa.array(np.where(seen == BUCKETS, -1, seen), pa.int32()),
             pa.array(total[seen])], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows that have both ``lang`` and ``text``."""
    counted = (labelled.select("lang", F.make_valid_utf8("text").alias("text")).dropna().mapInArrow(_count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    column = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[counted["bucket"].to_numpy(), column] = counted["n"]
    texts, grams = table[BUCKETS], table[:BUCKETS] + _SMOOTHING
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(grams / grams.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the column ``text`` alone.

    A missing text or one without any letter is ``und`` with score 0, as is
    every text when the model has seen no language.  Columns of these two names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            known = [i for i, text in enumerate(texts) if text and shared.value.languages and _letter(text)]
            langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known:
                langs[known], scores[known] = shared.value.classify([texts[i] for i in known])
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return (docs.withColumn("_language", predict(F.make_valid_utf8("text")))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the quarter that the model has not seen."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
