"""Near-duplicate documents by SuperMinHash signatures and exact verification.

1. Every text becomes the set of its word shingles, and the set a signature
   (:mod:`dimsmith.llm.superminhash`) cut into bands.  Documents with the same
   set are represented by one of them from here on, so exact copies cost one
   signature row each and nothing more.
2. Documents that share a band are candidates.  Each is tied to the smallest
   document of the band's bucket, and the connected components of these ties
   are *families*: every candidate pair lies inside one family.
3. The shingle sets of each family are compared in full.  A large family is
   dealt into blocks, and each pair of blocks is one unit of work, so neither
   memory nor a task grows with the family.  Only the links that hold the
   linked documents together leave a task, never all pairs.
4. Connected components of the confirmed links are the groups.

Bands are numerous enough that a pair at the similarity bound shares none with
a probability of at most ``MISS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.components import connected_components
from dimsmith.llm.superminhash import band_count, bands, signature_length, signatures
from dimsmith.llm.tables import written
from dimsmith.llm.words import hash_words, mix, shingles, split_words

ROWS = 6          # signature components per band
MISS = 1e-6       # chance of overlooking a pair at the similarity bound
BLOCK = 64        # documents of a large family compared with as many others at once
_ELEMENTS = 400_000   # shingles signed at once
_COLUMNS = 16_384     # shingles compared at once


def _digest(members: np.ndarray) -> bytes:
    """128-bit digest of a shingle set."""
    if not len(members):
        return b""
    return np.array([np.bitwise_xor.reduce(mix(members + np.uint64(k))) ^ np.uint64(len(members))
                     for k in (1, 2)], np.uint64).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, set digest and bands of each text."""
    count = band_count(similarity, ROWS, MISS)
    length = signature_length(ROWS * count)

    def sketch(ids, sets):
        sizes = np.array([len(s) for s in sets])
        signed = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets), length)
        keys = bands(signed, ROWS, count).astype(np.int64, copy=False)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * count, pa.int32()), keys.reshape(-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(map(_digest, sets), pa.binary()),
             lists], ["doc_id", "n_shingles", "digest", "bands"])

    for batch in batches:
        ids, sets, held = [], [], 0
        for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            sets.append(shingles(hash_words(split_words(raw.as_py())), size))
            held += len(sets[-1])
            if held >= _ELEMENTS:
                yield sketch(ids, sets)
                ids, sets, held = [], [], 0
        if ids:
            yield sketch(ids, sets)


def _families(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets that share a band with another set."""
    banded = sketches.join(sets, "digest").where("doc_id = set_id").select(
        "set_id", F.posexplode("bands").alias("band", "value"))
    shared = written(banded.groupBy("band", "value").agg(F.min("set_id").alias("first"),
                                                         F.max("set_id").alias("last"))
                     .where("first < last").drop("last"), "buckets")
    return connected_components(banded.join(shared, ["band", "value"]).select("set_id", "first"))


def _with_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the text (last column) by its shingle set, dropping rows whose
    set is not the one their document id stands for."""
    for batch in batches:
        keep, found = [], []
        for i, (digest, raw) in enumerate(zip(batch.column("digest"), batch.column("raw"))):
            members = shingles(hash_words(split_words(raw.as_py())), size)
            if _digest(members) == digest.as_py():
                keep.append(i)
                found.append(members.tobytes())
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column("set_id"), kept.column("family"), kept.column("blocks"), pa.array(found, pa.binary())],
            ["set_id", "family", "blocks", "members"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, len(distinct), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, len(distinct) - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join each document to the smallest one it is connected with."""
    ids = np.array(table.column("set_id").to_pylist(), np.int64)
    ids, first = np.unique(ids, return_index=True)
    members = table.column("members")
    linked = linked_pairs([np.frombuffer(members[int(i)].as_py(), np.uint64) for i in first], percent)
    lowest = np.arange(len(ids))
    while True:
        reached = np.where(linked, lowest[None, :], len(ids)).min(axis=1)
        if (reached == lowest).all():
            break
        lowest = reached
    other = lowest != np.arange(len(ids))
    return pa.table({"node": ids[other], "target": ids[lowest[other]]})


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets are alike.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are not
    read.  Two documents are linked when their sets of ``size``-word shingles
    have a Jaccard similarity of ``percent`` per cent or more; groups are the
    connected components.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group, its
    own when it has no links) and ``kept`` (true for that smallest document).

    A text with fewer than ``size`` words has one shingle, the whole sequence.
    A missing or blank text has none and no links.  A row without ``doc_id``
    is never the first of a group; if all copies of a text lack one, their
    ``component_id`` is missing and ``kept`` is true.  Rows that repeat a
    ``doc_id`` and text get the same answer.
    """
    sketches = written(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(lambda batches: _sketches(batches, size, percent / 100),
                    "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    sets = written(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
                   .groupBy("digest").agg(F.min("doc_id").alias("set_id")), "sets")
    families = written(_families(sketches.select("doc_id", "digest", "bands"), sets), "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # The smallest member stands for its family but has no pointer of its own.
    members = families.select("node", "component").union(
        blocks.select(F.col("component").alias("node"), "component"))
    members = (written(members.join(blocks, "component"), "members").join(sets, F.col("node") == F.col("set_id"))
               .select("set_id", F.col("component").alias("family"), "blocks", "digest"))
    compared = (docs.select(F.col("doc_id").cast("long").alias("set_id"), F.col("text").cast("binary").alias("raw"))
                .join(members, "set_id").select("set_id", "family", "blocks", "digest", "raw")
                .mapInArrow(lambda batches: _with_sets(batches, size),
                            "set_id long, family long, blocks int, members binary"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = (compared.withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .where("blocks = 1 OR own <> other")
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    links = (pairs.select("family", "low", "high", "set_id", "members").groupBy("family", "low", "high")
             .applyInArrow(lambda table: _links(table, percent), "node long, target long"))
    groups = connected_components(links)
    named = written(sets.join(groups, F.col("set_id") == F.col("node"), "left")
                    .select("digest", F.coalesce("component", "set_id").alias("component_id")), "groups")
    return (sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are first in their
    group.  Rows that share a ``doc_id`` stay together if one of them stays."""
    dropped = (near_duplicate_groups(docs, size, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
               .where("NOT kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), size=3, percent=85)
