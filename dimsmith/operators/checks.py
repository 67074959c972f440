"""Integrity checks that stand in for database constraints.

Each check is a scan that returns its violations as rows, so a load can
refuse to publish when there are any and a person can see which values
broke which rule.  All checks are grouped aggregates or anti-joins; none
collects data on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_unique(df: DataFrame, table: str, column: str, primary: bool = True) -> DataFrame:
    """Repeated values of ``column`` (as text) with their row counts.

    A primary key also reports NULLs (value NULL, count of NULL rows); a
    code may be NULL.  Returns ``table_name, column_name, value, occurrences``.
    """
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = (F.col("_v").isNotNull() & (F.col("occurrences") > 1))
    if primary:
        bad = bad | F.col("_v").isNull()
    return counts.where(bad).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.col("_v").cast("string").alias("value"), "occurrences")


def check_foreign_keys(child: DataFrame, parent: DataFrame, table: str, column: str,
                       parent_column: str) -> DataFrame:
    """Non-NULL references without a parent row, with the number of child
    rows holding each.  Returns ``table_name, column_name, value, child_rows``."""
    refs = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(parent_column).alias("_v")).where(F.col("_v").isNotNull())
    return (refs.join(keys, "_v", "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("_v").cast("long").alias("value"), "child_rows"))


def check_column_rules(df: DataFrame, table: str, rules: list[tuple]) -> DataFrame:
    """Count rule violations in one pass over ``df``.

    ``rules`` holds ``(column, 'not_null', None)`` or ``(column,
    'max_length', limit)``; lengths count UTF-8 bytes and NULL never breaks a
    length rule.  Returns ``table_name, column_name, rule, max_len,
    violations`` (one row per rule).
    """
    exprs = []
    for i, (column, rule, limit) in enumerate(rules):
        c = F.col(column)
        if rule == "not_null":
            cond = c.isNull()
        elif rule == "max_length":
            cond = F.octet_length(c.cast("string")) > F.lit(limit)
        else:
            raise ValueError(f"unknown rule {rule!r}")
        exprs.append(F.count_if(cond).alias(f"_r{i}"))
    counts = df.agg(*exprs)
    stacked = [F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                        F.lit(limit).cast("int").alias("max_len"),
                        F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("long").alias("violations"))
               for i, (col, rule, limit) in enumerate(rules)]
    return (counts.select(F.explode(F.array(*stacked)).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.*"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as ``table_name, row_count``."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return union_all(frames)


def count_missing(df: DataFrame, column: str, out: str = "missing") -> DataFrame:
    """Number of rows whose ``column`` is NULL, as one row."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias(out))


def orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose non-NULL ``on`` value has no parent."""
    return child.where(F.col(on).isNotNull()).join(
        parent.select(on).distinct(), on, "left_anti")
