"""Vectors as short codes: product quantisation, trained and applied on all rows.

Every vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  The codebooks come from k-means on
integer components, so results are exact and equal on every machine.

K-means spends its time on distances.  Most of them are avoided by adaptive
distance bounds (Drake and Hamerly): between rounds each part keeps its entry,
an upper bound on the distance to it, the next ``b`` entries in order with lower
bounds, and one lower bound for all others.  When entries move, the bounds
widen by as much.  Only where they no longer tell which entry is nearest are
distances computed, in integers: first to the ``b`` entries, and to all of them
if the outer bound is in doubt as well.  ``b`` shrinks to what a round needed.

The vectors and their bounds are a table that each round writes anew.  What
reaches the driver is one sum for each component of each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.tables import Rounds, written

SCALE = 4096       # integer steps in a component of 1
_LARGEST = 1 << 27  # components below this keep squared distances within 64 bits
_SLACK = 1e-6      # widens bounds by more than all rounding of their arithmetic
_STATE = "entry array<int>, upper array<float>, near array<int>, bounds array<float>, sums array<long>"


@dataclass
class Search:
    """What a round needs to know: the codebooks, how far their entries moved
    since the bounds were kept, and how many near entries to keep."""

    book: np.ndarray       # entries x components
    cuts: list[int]        # where the parts begin, and the end of the last one
    moved: np.ndarray | None  # parts x entries
    keep: int

    def parts(self) -> Iterator[tuple[int, slice]]:
        return enumerate(map(slice, self.cuts[:-1], self.cuts[1:]))


def squared(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows (n x d) to their entries (n x m x d or m x d)."""
    apart = values[:, None, :] - entries
    return (apart * apart).sum(axis=2)


class Bounds:
    """Entries and bounds of one part position for a batch of vectors."""

    def __init__(self, entry, upper, near, bounds):
        self.entry, self.upper, self.near, self.bounds = entry, upper, near, bounds

    @classmethod
    def exact(cls, values: np.ndarray, book: np.ndarray, keep: int) -> Bounds:
        """From the distances to all entries; of equally near ones the first counts."""
        distance = squared(values, book)
        order = np.argsort(distance, axis=1, kind="stable")
        far = np.sqrt(np.take_along_axis(distance, order, 1))
        outer = far[:, keep + 1:keep + 2] if keep + 1 < len(book) else np.full((len(values), 1), np.inf)
        return cls(order[:, 0], far[:, 0] * (1 + _SLACK), order[:, 1:keep + 1],
                   np.hstack([far[:, 1:keep + 1], outer]) * (1 - _SLACK))

    def put(self, at: np.ndarray, other: Bounds) -> None:
        for name in ("entry", "upper", "near", "bounds"):
            getattr(self, name)[at] = getattr(other, name)

    def follow(self, values: np.ndarray, book: np.ndarray, moved: np.ndarray, keep: int) -> int:
        """Find the nearest entries after the codebook moved.  Returns how many
        of the near entries were in doubt for the least certain part."""
        self.upper = self.upper + moved[self.entry]
        self.bounds = self.bounds - np.hstack([moved[self.near], np.full((len(values), 1), moved.max())])
        self.bounds = np.hstack([self.bounds[:, :keep], self.bounds[:, keep:].min(axis=1, keepdims=True)])
        self.near, self.entry = self.near[:, :keep].copy(), self.entry.copy()
        # From each place in the order on, all entries are at least so far away.
        beyond = np.minimum.accumulate(self.bounds[:, ::-1], axis=1)[:, ::-1]
        unsure = np.flatnonzero(self.upper >= beyond[:, 0])
        self.upper[unsure] = np.sqrt(squared(values[unsure], book[self.entry[unsure], None])[:, 0]) * (1 + _SLACK)
        depth = (self.upper[unsure, None] >= beyond[unsure]).sum(axis=1)
        everywhere = unsure[depth > keep]
        self.put(everywhere, Bounds.exact(values[everywhere], book, keep))
        nearby = unsure[(depth > 0) & (depth <= keep)]
        known = np.sort(np.column_stack([self.entry[nearby], self.near[nearby]]), axis=1)
        distance = squared(values[nearby], book[known])
        order = np.argsort(distance, axis=1, kind="stable")
        known, far = np.take_along_axis(known, order, 1), np.sqrt(np.take_along_axis(distance, order, 1))
        self.put(nearby, Bounds(known[:, 0], far[:, 0] * (1 + _SLACK), known[:, 1:],
                                np.hstack([far[:, 1:] * (1 - _SLACK), self.bounds[nearby, -1:]])))
        return int(depth[depth <= keep].max(initial=0))


def _matrix(column: pa.Array, rows: int, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, *shape)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list for each row of a matrix."""
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()),
                                    pa.array(flat.reshape(-1), kind))


def _nearest(batch: pa.RecordBatch, search: Search) -> tuple[np.ndarray, list[Bounds], int]:
    """The batch's components, and the entries and bounds of each part position."""
    rows, parts = batch.num_rows, len(search.cuts) - 1
    values = _matrix(batch.column("components"), rows, search.cuts[-1])
    if search.moved is None:
        return values, [Bounds.exact(values[:, part], search.book[:, part], search.keep)
                        for _, part in search.parts()], search.keep
    kept = [_matrix(batch.column(name), rows, parts, -1 if rows else 1) for name in ("entry", "upper", "bounds")]
    near = _matrix(batch.column("near"), rows, parts, kept[2].shape[2] - 1)
    found, depth = [], 0
    for i, part in search.parts():
        found.append(Bounds(kept[0][:, i, 0], kept[1][:, i, 0].astype(float), near[:, i],
                            kept[2][:, i].astype(float)))
        depth = max(depth, found[i].follow(values[:, part], search.book[:, part], search.moved[i], search.keep))
    return values, found, depth


def _assign(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """The vectors with their new entries and bounds, then one row with the sums
    of the task: components by entry, parts by entry, and the depth in doubt."""
    entries, width = search.book.shape
    sums = np.zeros((entries, width), np.int64)
    counts = np.zeros((entries, len(search.cuts) - 1), np.int64)
    deepest, schema = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values, found, depth = _nearest(batch, search)
        deepest = max(deepest, depth)
        for i, part in search.parts():
            chosen = found[i].entry == np.arange(entries)[:, None]
            counts[:, i] += chosen.sum(axis=1)
            sums[:, part] += chosen.astype(np.int64) @ values[:, part]
        out = pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), batch.column("components"),
             _lists(np.column_stack([f.entry for f in found]), pa.int32()),
             _lists(np.column_stack([f.upper for f in found]), pa.float32()),
             _lists(np.stack([f.near for f in found], axis=1), pa.int32()),
             _lists(np.stack([f.bounds for f in found], axis=1), pa.float32()),
             pa.nulls(batch.num_rows, pa.list_(pa.int64()))],
            ["vec_id", "label", "components", "entry", "upper", "near", "bounds", "sums"])
        schema = out.schema
        yield out
    if schema:
        row = [[*sums.reshape(-1).tolist(), *counts.reshape(-1).tolist(), deepest]]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, field.type) for field in list(schema)[:-1]),
                                          pa.array(row, pa.list_(pa.int64()))], schema=schema)


def _encode(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """The final entry of each part, and their exact squared distances together."""
    for batch in batches:
        if batch.num_rows:
            values, found, _ = _nearest(batch, search)
            error = sum(squared(values[:, part], search.book[found[i].entry, None, part])[:, 0]
                        for i, part in search.parts())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 _lists(np.column_stack([f.entry for f in found]), pa.int32()), pa.array(error, pa.int64())],
                ["vec_id", "label", "codes", "error"])


def _task_sums(state: DataFrame, search: Search) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums over all tasks; their number depends on the codebooks alone."""
    totals = (state.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "value"))
              .groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")), F.max("value")).orderBy("place"))
    rows = totals.collect()
    entries, width = search.book.shape
    values = np.array([int(row[1]) for row in rows[:-1]], object)
    return values[:entries * width].reshape(entries, width), values[entries * width:].reshape(entries, -1), rows[-1][2]


def integer_components(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the integer ``components`` of the vectors that can
    be coded: without missing or non-finite components, and of the length that
    most of them have (of equally frequent lengths, the greatest)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    usual = (valid.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), F.desc("length")).first())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (valid.where(F.size("embedding") == (usual["length"] if usual else 0))
            .select(F.col("vec_id").cast("long"), "label", scaled.alias("components")))


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16,
                     rounds: int = 6) -> tuple[DataFrame, list[list[list[int]]]]:
    """Train codebooks on all vectors and code every vector with them.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array of numbers) and
    ``label``; other columns are not read.  Components become
    ``floor(4096 * x)``.  Vectors are cut into ``parts`` as equal as can be; a
    codebook starts as that part of the ``entries`` smallest ids (a missing id
    comes last, ties by components).  Each of the ``rounds`` moves the entries to
    the mean of their parts, rounded down; an entry without parts stays.

    Returns the coded rows (``vec_id``, ``label``, ``codes``: an entry number for
    each part, ``error``: the squared distances together) and the codebooks by
    part and entry.  Rows left out by :func:`integer_components` have no code.
    With fewer vectors than entries, each vector is an entry; an empty table has
    no rows and no codebooks.  Repeated rows count repeatedly.  Components of
    32,768 or more would overflow the distances and stop the job.
    """
    rows = integer_components(vectors)
    too_large = F.exists("components", lambda x: F.abs(x) >= _LARGEST)
    rows = rows.withColumn("components", F.when(too_large, F.raise_error(F.lit("vector component of 32,768 or more")))
                           .otherwise(F.col("components")))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    label = rows.schema["label"].dataType.simpleString()
    if not first:
        return rows.sparkSession.createDataFrame([], f"vec_id long, label {label}, codes array<int>, error long"), []
    book = np.array([row[0] for row in first], np.int64)
    cuts = [book.shape[1] * i // parts for i in range(parts + 1)]
    search = Search(book, cuts, None, min(len(book) // 4, len(book) - 1))
    kept = Rounds("vector-bounds")
    state = rows
    for _ in range(rounds):
        step = search
        state = kept.write(state.mapInArrow(lambda batches: _assign(batches, step),
                                            f"vec_id long, label {label}, components array<long>, {_STATE}"))
        sums, counts, depth = _task_sums(state, search)
        state = state.where("sums IS NULL")
        moved, book = np.zeros((parts, len(book))), search.book.copy()
        for i, part in search.parts():
            used = np.flatnonzero(counts[:, i])
            book[used, part] = (sums[used, part] // counts[used, i, None]).astype(np.int64)
            moved[i] = np.sqrt(((book - search.book)[:, part] ** 2).sum(axis=1)) * (1 + _SLACK)
        search = Search(book, cuts, moved, min(search.keep, max(depth, len(book) // 8)))
    coded = written(state.mapInArrow(lambda batches: _encode(batches, search),
                                     f"vec_id long, label {label}, codes array<int>, error long"), "vector-codes")
    return coded, [search.book[:, part].tolist() for _, part in search.parts()]


def code_text(codes: Column) -> Column:
    """Two hexadecimal digits for each part."""
    return F.array_join(F.transform(codes, lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code_text(F.col("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
