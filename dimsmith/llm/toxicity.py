"""Toxic texts, found by a chain of linear classifiers.

Categories are predicted one after the other.  Each classifier sees the words
of the text and the probabilities of the categories before it.  In training
those are out-of-fold predictions, made by models that have not seen the text:
a classifier's own training rows would look more certain than new texts do.

A feature is a word or the beginning of one, so inflected and compounded forms
of a stem count together.  Only the features that tell a category's texts from
the others are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LABELLED = 20_000   # labelled texts that the classifiers are fitted on
MAX_FEATURES = 400      # features kept per category
_STEMS = (4, 5, 6)
_FOLDS = 3
_LEAST_Z = 4.0          # how far a feature's share must differ between the classes
_letters = re.compile(r"[^\W\d_]+").findall


def features(text: str | None) -> set[str]:
    """Lower-cased words, and their first letters marked with a hyphen."""
    words = set(_letters((text or "").lower()))
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in _STEMS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the bias comes last."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights = np.zeros(x.shape[1], np.float32)
    weights[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if not 0 < y.sum() < len(y):
        return weights
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(10):  # the largest curvature sets the step
        probe = (x @ (probe / np.float32(np.linalg.norm(probe)))) @ x
    step, ahead = np.float32(1 / (np.linalg.norm(probe) * 0.3 + penalty)), weights
    for k in range(steps):
        moved = ahead - step * ((_sigmoid(x @ ahead) - y) @ x + shrink * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class Chain:
    index: dict[str, int]      # column of each feature
    weights: list[np.ndarray]  # one classifier per category

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each category (columns) for each text."""
        x = np.zeros((len(texts), len(self.index)), np.float32)
        for row, text in enumerate(texts):
            x[row, [self.index[f] for f in features(text) & self.index.keys()]] = 1
        return chained(x, self.weights)


def chained(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    seen = np.zeros((len(x), 0), np.float32)
    for w in weights:
        known = np.column_stack([x, seen])
        seen = np.column_stack([seen, _sigmoid(known @ w[:-1] + w[-1])])
    return seen


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One classifier per column of ``labels``, each fed with out-of-fold
    probabilities of the columns before it."""
    weights, fold = [], np.arange(len(x)) % _FOLDS
    for y in labels.T:
        weights.append(fit_linear(x, y))
        unseen = np.zeros(len(x), np.float32)
        if len(weights) < labels.shape[1]:
            for k in range(_FOLDS):
                w = fit_linear(x[fold != k], y[fold != k])
                unseen[fold == k] = _sigmoid(x[fold == k] @ w[:-1] + w[-1])
            x = np.column_stack([x, unseen])
    return weights


def _distinguishing(examples: DataFrame, categories: list[str]) -> list[str]:
    """Features whose share of texts differs most between a category and the rest."""

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    sums = [F.sum(c).alias(c) for c in categories]
    sizes = examples.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    counted = (examples.select(F.explode(found("text")).alias("feature"), *categories)
               .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *sums).where("n >= 3"))
    kept: set[str] = set()
    for c in categories:
        total, positive = sizes["n"], sizes[c] or 0
        if not 0 < positive < total:
            continue
        share, rest = F.col("n") / total, total - positive
        z = F.abs(F.col(c) / positive - (F.col("n") - F.col(c)) / rest) / F.sqrt(
            share * (1 - share) * (1 / positive + 1 / rest))
        best = (counted.where(share < 1).select("feature", z.alias("z")).where(F.col("z") >= _LEAST_Z)
                .orderBy(F.desc("z"), "feature").limit(MAX_FEATURES))
        kept.update(row["feature"] for row in best.collect())
    return sorted(kept)


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit the chain on at most ``MAX_LABELLED`` labelled texts.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the order of the
    chain.  Several rows for one document count as its highest label, a missing
    label as 0.  With more labelled documents than the bound, those with the
    smallest hash of ``doc_id`` are taken.
    """
    one_each = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
                .agg(*(F.coalesce(F.max(c), F.lit(0)).cast("int").alias(c) for c in categories)))
    sample = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    examples = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(F.broadcast(sample), "doc_id")
    index = {feature: i for i, feature in enumerate(_distinguishing(examples, categories))}

    @F.arrow_udf("array<int>")
    def columns(texts: pa.Array) -> pa.Array:
        return pa.array([[index[f] for f in features(t) & index.keys()] for t in texts.to_pylist()],
                        pa.list_(pa.int32()))

    rows = examples.select("doc_id", columns("text").alias("columns"), *categories).collect()
    rows.sort(key=lambda r: (r["doc_id"], sorted(r["columns"])))
    x = np.zeros((len(rows), len(index)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["columns"]] = 1
    labelled = np.array([[row[c] for c in categories] for row in rows], np.float32).reshape(len(rows), len(categories))
    return Chain(index, fit_chain(x, labelled))


def scorer(chain: Chain):
    """Column function: the categories' probabilities (``array<double>``) of a text.
    A missing text counts as empty."""

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            found = [chain.predict(texts[i:i + 1000]) for i in range(0, len(texts), 1000)]
            yield pa.array([p for part in found for p in part.tolist()], pa.list_(pa.float64()))

    return lambda text: score(F.make_valid_utf8(text))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain for the label table: low quality first, then toxic."""
    return train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"),
                 ["low_quality", "toxic"])


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for every document;
    ``toxic`` is true above one half."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    chain = train_on_labels(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return (docs.select("doc_id", scorer(chain)("text").alias("p"))
            .select("doc_id", F.col("p")[0].alias("p_low_quality"), F.col("p")[1].alias("p_toxic"),
                    (F.col("p")[1] > 0.5).alias("toxic")))
