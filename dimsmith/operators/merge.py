"""Re-runnable merges expressed as joins.

Each merge is a pure function of the current target and the new source; the
caller writes the result as a new table version.  Keys match with plain
equality, so NULL keys never match (the unknown location member, whose city
id is NULL, is never overwritten by a city).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.operators.keys import continue_keys, max_key


def _key_cond(keys: list, t: str = "t", s: str = "s"):
    """Equality of ``keys`` between the aliased sides ``t`` and ``s``.

    A key is a column name or a function from a side alias to a column, for
    matching on an expression such as an upper-cased name.
    """
    parts = []
    for k in keys:
        if callable(k):
            parts.append(k(t) == k(s))
        else:
            parts.append(F.col(f"{t}.{k}") == F.col(f"{s}.{k}"))
    return reduce(lambda a, b: a & b, parts)


def new_members(source: DataFrame, target: DataFrame, keys: list) -> DataFrame:
    """Rows of ``source`` whose key matches no row of ``target``."""
    return source.alias("s").join(target.alias("t"), _key_cond(keys), "left_anti")


def reject_repeated_keys(source: DataFrame, keys: list[str], what: str = "merge source") -> DataFrame:
    """``source`` with a check that fails the job when a non-NULL key occurs
    twice.  The check is lazy: it runs inside the job that consumes the
    result, on the partitioning by key that the merge join needs anyway."""
    counted = source.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    all_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    message = F.concat(F.lit(f"{what} repeats key "),
                       F.concat_ws(", ", *[F.col(k).cast("string") for k in keys]))
    check = F.when(all_set & (F.col("_key_rows") > 1), F.raise_error(message))
    return counted.where(check.isNull()).drop("_key_rows")


def merge_insert_only(target: DataFrame | None, source: DataFrame, keys: list,
                      surrogate: str | None = None, order_by=None, small: bool = False,
                      dense: bool = True) -> DataFrame:
    """Add source rows whose key is not in the target; leave matched rows alone.

    New rows get ``surrogate`` keys above every existing one, consecutive in
    ``order_by`` order.  Keys may be expressions, given as (target, source)
    column pairs.
    """
    if target is None:
        fresh = source
    else:
        fresh = new_members(source, target, keys)
    if surrogate is not None:
        fresh = continue_keys(fresh, target, surrogate, order_by, small, dense)
    if target is None:
        return fresh
    return target.unionByName(fresh.select(*target.columns))


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
                 update: list[str], surrogate: str | None = None, order_by=None,
                 check_source: bool = True, small: bool = False, dense: bool = True) -> DataFrame:
    """Type 1 upsert.

    Matched target rows take the ``update`` columns from the source, NULLs
    included, and keep their other columns and surrogate key.  Unmatched
    source rows are added with new surrogate keys; target-only rows stay.  A
    source that repeats a key is rejected.
    """
    if check_source:
        source = reject_repeated_keys(source, keys)
    if target is None:
        return continue_keys(source, None, surrogate, order_by, small, dense) if surrogate else source
    columns = target.columns
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, _key_cond(keys), "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()

    def pick(c: str):
        if c == surrogate:
            return F.col(f"t.{c}")
        if c in update:
            return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        if c in source.columns:
            return F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        return F.col(f"t.{c}")

    merged = joined.select(*[pick(c).alias(c) for c in columns], in_t.alias("_in_target"))
    if surrogate is None:
        return merged.drop("_in_target")
    if not dense:
        # One pass: new rows take distinct keys above every existing key.
        start = max_key(target, surrogate) + 1
        new_key = (F.lit(start) + F.monotonically_increasing_id()).cast("long")
        return merged.withColumn(
            surrogate, F.when(F.col("_in_target"), F.col(surrogate)).otherwise(new_key)
        ).drop("_in_target")
    merged = merged.persist()
    kept = merged.where("_in_target").drop("_in_target")
    added = merged.where(~F.col("_in_target")).drop("_in_target", surrogate)
    added = continue_keys(added, target, surrogate, order_by, small, dense)
    return kept.unionByName(added.select(*columns))
