"""Surrogate-key generation.

Two numberings:

* ``dense_ids`` numbers rows 1..n in a global order without collecting data
  in one partition: rows are range-partitioned on the order, sorted inside
  each partition and checkpointed (so the layout survives a recomputation),
  each row gets its index within its partition, and each partition is
  shifted by the number of rows in the partitions before it.  Only one count
  per partition is aggregated.  The input is persisted first so that the
  sampling pass of the range partitioner does not compute it a second time.
* ``unique_ids`` gives distinct, positive keys above a start value without
  any sort or extra pass, for warehouse keys that need not be dense (the
  fact, the time dimension).  The keys are fixed when the result is written,
  so write it before reading it again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.session import checkpoint_root, shuffle_partitions

_ROW_BITS = (1 << 33) - 1


def _order_cols(order_by) -> list[Column]:
    items = order_by if isinstance(order_by, (list, tuple)) else [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in items]


def dense_ids(df: DataFrame, order_by, id_col: str = "seq", start: int | Column = 1,
              num_partitions: int | None = None, small: bool = False) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order_by`` order.

    The numbering has no gaps or repeats.  Rows that tie on ``order_by`` get
    distinct numbers in an unspecified order, so pass a total order when the
    numbers must be reproducible.

    ``small=True`` numbers the rows in one sorted partition instead; use it
    only for inputs bounded by a catalog (categories, cities, hierarchy
    levels), never for anything that grows with the sales data.
    """
    base = F.lit(start) if isinstance(start, int) else start
    order = _order_cols(order_by)
    if small:
        w = Window.orderBy(*order)
        return df.withColumn(id_col, (base + F.row_number().over(w) - F.lit(1)).cast("long"))
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    finally:
        source.unpersist()
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by ``n``.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_off") + F.col("_row")).cast("long"))
            .drop("_part", "_row", "_off"))


def unique_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Distinct keys ``>= start`` for every row, without ordering or density.

    Uses the partition index and the row position inside the partition, so
    the keys are fixed by the job that writes the result; a re-run of the
    same job may number differently, never with repeats.
    """
    return df.withColumn(id_col, (F.lit(start) + F.monotonically_increasing_id()).cast("long"))


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest value of ``key`` in ``df`` (0 when empty or absent)."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def continue_keys(new: DataFrame, existing: DataFrame | None, key: str, order_by,
                  small: bool = False, dense: bool = True) -> DataFrame:
    """Give ``new`` rows keys above every key of ``existing``; existing keys
    are not touched.  Keys are consecutive in ``order_by`` order, or with
    ``dense=False`` merely distinct (see :func:`unique_ids`)."""
    start = max_key(existing, key) + 1
    if not dense:
        return unique_ids(new, key, start)
    return dense_ids(new, order_by, id_col=key, start=start, small=small)


def fill_missing_keys(df: DataFrame, key: str, order_by, small: bool = False) -> DataFrame:
    """Keep supplied keys and generate keys only where ``key`` is NULL, above
    the largest supplied key.  Adds ``supplied`` (true for kept keys)."""
    supplied = df.where(F.col(key).isNotNull()).withColumn("supplied", F.lit(True))
    missing = df.where(F.col(key).isNull()).drop(key)
    generated = continue_keys(missing, supplied, key, order_by, small).withColumn("supplied", F.lit(False))
    return supplied.unionByName(generated.select(*supplied.columns))
