"""The sales fact in monthly parts: a load writes the months that it changes.

Rewriting a whole fact for each load does not scale.  Here the fact consists of
one part for each month of order dates.  A load compares its rows with the
stored ones, finds the months in which a row is new, different or gone, and
writes these anew; the files of all other months stay as they are.  An order
that got another date leaves its old month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.operators.keys import max_key
from dimsmith.plans.warehouse import (
    FACT_KEYS_ORDER_PRODUCT, Star, check_star, fact_source, merged_by_order, stage_dimensions)
from dimsmith.sources.extracts import SalesSources
from dimsmith.storage import TableStore

MONTHLY_FACT = "fact_sales"
_SCHEMA = schemas.StructType([*schemas.FACT_SALES.fields, schemas.StructField("month", schemas.IntegerType())])
_VALUES = ["time_key", "location_key", "category_key", "quantity", "amount"]


def matched_rows(stored: DataFrame, rows: DataFrame, first_key: int) -> DataFrame:
    """``rows`` matched with the stored ones by product and order: they keep their
    fact key, and new ones get keys from ``first_key`` on.  ``old_month`` is the month
    in which a row was stored (as 202406), ``changed`` whether it is new or different."""
    keys = list(FACT_KEYS_ORDER_PRODUCT)
    old = stored.select(*keys, "fact_key", F.struct("month", *_VALUES).alias("old"))
    key = F.coalesce("fact_key", F.lit(first_key) + F.monotonically_increasing_id())
    return rows.join(old, keys, "left").select(
        key.alias("fact_key"), *keys, *_VALUES, "month", F.col("old.month").alias("old_month"),
        (~F.struct("month", *_VALUES).eqNullSafe(F.col("old"))).alias("changed"))


def changed_months(matched: DataFrame) -> list[int]:
    """Months (as 202406) that lose, gain or change a row."""
    months = matched.where("changed").select(F.explode(F.array("old_month", "month")).alias("month"))
    return sorted(row[0] for row in months.where("month IS NOT NULL").distinct().collect())


def merged_months(stored: DataFrame, matched: DataFrame, months: list[int]) -> DataFrame:
    """All rows of the ``months`` that are written anew: those loaded, and those of
    ``stored``, which holds these months only, that were not."""
    loaded = matched.where(F.col("old_month").isin(months)).select(*FACT_KEYS_ORDER_PRODUCT)
    others = stored.join(loaded, list(FACT_KEYS_ORDER_PRODUCT), "left_anti")
    columns = _SCHEMA.fieldNames()
    return matched.where(F.col("month").isin(months)).select(*columns).unionByName(others.select(*columns))


def load_monthly_fact(store: TableStore, sources: SalesSources) -> list[int]:
    """Load the star with its fact in monthly parts, and return the months written.

    ``sources`` may hold all orders or only new and changed ones.  Rows are matched
    on product and order; nothing is deleted, and surrogate keys stay.  Everything is
    checked, then published together.
    """
    before = store.current()
    star, staged = stage_dimensions(store, sources)
    stored = store.read(MONTHLY_FACT, _SCHEMA)
    # The new rows are shuffled by order already: the stored ones come to them.
    with merged_by_order(store.spark):
        matched = matched_rows(stored, fact_source(sources, star, monthly=True), max_key(stored, "fact_key") + 1)
        if before.get(MONTHLY_FACT):
            # Written once: the changed months are found first, and merged then.
            matched = store.spark.read.parquet(store.stage(matched, "fact_changes"))
            touched = changed_months(matched)
            # A changed order may come from one of these months and go to another.
            merged = merged_months(store.read(MONTHLY_FACT, _SCHEMA, [str(month) for month in touched]), matched, touched)
            parts = store.stage_parts(merged, MONTHLY_FACT, "month") if touched else {}
        else:
            parts = store.stage_parts(matched.select(*_SCHEMA.fieldNames()), MONTHLY_FACT, "month")
            touched = sorted(map(int, parts))
    names = [str(month) for month in touched]
    folders = [folder for month, folder in before.get(MONTHLY_FACT, {}).items() if month not in names] + [*parts.values()]
    fact = store.spark.read.schema(_SCHEMA).parquet(*folders) if folders else stored
    if touched:
        staged[MONTHLY_FACT] = parts
    check_star(sources.order_headers, star.with_(fact_sales=fact))
    store.commit(staged, removed={MONTHLY_FACT: names}, based_on=before)
    return touched


def sales_by_month(star: Star) -> DataFrame:
    """Rows, units and net amount of each calendar month with sales."""
    times = star.dim_time.select("time_key", "year", "month")
    return (star.fact_sales.drop("month").join(times, "time_key").groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("quantity").alias("quantity"),
                 F.sum("amount").cast(schemas.AMOUNT).alias("amount")))
