"""A reproducible shuffle of a data set into shards of equal row counts.

Rows are numbered in a fixed order, and a keyed permutation of the row numbers
gives every row its place in the shuffled set.  The permutation is a Feistel
network, which maps a range of ``4**k`` numbers onto itself; numbers that land
beyond the row count are permuted again until they fall inside ("cycle
walking").  Shard and slot follow from the place alone, so a reader can compute
where row ``n`` went, and the shuffle never has to sort by random keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.words import mix
from dimsmith.operators.keys import dense_ids

SHARDS = 16
_FEISTEL_ROUNDS = 6


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Places of the row ``numbers`` in a permutation of ``0..count-1``."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(_FEISTEL_ROUNDS, dtype=np.uint64) + mix(np.array([seed], np.uint64)))
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = places[walking] >> half, places[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        places[walking] = (left << half) | right
        walking = walking[places[walking] >= np.uint64(count)]
    return places.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Shard sizes differ by one row at most.  The result depends on the rows,
    ``order_by``, ``shards`` and ``seed`` only, not on files or partitions;
    rows that tie on ``order_by`` share their places in an open order, so name
    all columns that tell rows apart.  Pass narrow rows: all columns are
    sorted along.
    """
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    numbered = dense_ids(tied, [*order_by, "_tie"], id_col="_row_number", start=0).drop("_tie")
    count = numbered.count()

    @F.arrow_udf("long")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(permute(batch.to_numpy(zero_copy_only=False), count, seed))

    return (numbered.withColumn("_place", place("_row_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")})
            .drop("_row_number", "_place"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of equal row counts.

    A missing text counts as empty; ``size`` is the text's bytes plus one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
