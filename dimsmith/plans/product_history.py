"""Product versions: every price and category a product has had, load by load.

``dim_product`` holds the current state of each product only.  The history keeps one
row per version, so that a sale counts under the price and category that were in
force on its date.  ``valid_from`` belongs to a version, ``valid_to`` is the start of
the next one; NULL bounds are open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import category_member
from dimsmith.operators.keys import max_key
from dimsmith.operators.merge import reject_repeated_keys
from dimsmith.schemas import AMOUNT
from dimsmith.storage import TableStore

HISTORY = "dim_product_history"
COLUMNS = ["version_key", "product_id", "version", "valid_from", "valid_to", "unit_price", "category"]


def next_product_history(current: DataFrame | None, products: DataFrame, day: dt.date) -> DataFrame:
    """The history after a load of ``products`` on ``day``.

    A product whose price or category (trimmed, in upper case, with the default label
    when blank) differs from its newest version gets another one, valid from midnight
    of ``day``; NULL equals NULL.  A new product gets version 1, which has no beginning.
    Products missing from the load keep their newest version.  Keys of existing versions
    stay.  A second change on the same day corrects that day's version.  A repeated
    ``product_id`` and a load older than the newest version are refused."""
    source = reject_repeated_keys(products.where("product_id IS NOT NULL").select(
        "product_id", "unit_price", F.upper(category_member("category")).alias("category")), ["product_id"])
    if current is None:
        first = source.withColumns({"version": F.lit(1).cast("long"), "valid_from": F.lit(None).cast("timestamp_ntz"),
                                    "valid_to": F.lit(None).cast("timestamp_ntz"),
                                    "version_key": F.monotonically_increasing_id() + 1})
        return first.select(COLUMNS)
    start = dt.datetime.combine(day, dt.time())
    newest = current.agg(F.max("valid_from")).first()[0]
    if newest is not None and newest > start:
        raise ValueError(f"products of {day} are older than the history, which reaches {newest}")
    load = source.select("product_id", F.struct("unit_price", "category").alias("new"))
    open_versions = F.col("valid_to").isNull()
    # Closed versions meet no row of the load and pass through unchanged.
    both = (current.withColumn("_open_id", F.when(open_versions, F.col("product_id"))).alias("c")
            .join(load.alias("l"), F.col("_open_id") == F.col("l.product_id"), "full"))
    known = F.col("c.product_id").isNotNull()
    old = F.struct(*(F.col(f"c.{c}").alias(c) for c in COLUMNS))
    differs = known & F.col("new").isNotNull() & ~F.struct("c.unit_price", "c.category").eqNullSafe(F.col("new"))
    corrected = differs & F.col("c.valid_from").eqNullSafe(F.lit(start))
    added_key = F.lit(max_key(current, "version_key") + 1) + F.monotonically_increasing_id()
    rows = both.select(known.alias("known"), differs.alias("differs"), corrected.alias("corrected"), old.alias("old"),
                       "new", F.col("l.product_id").alias("loaded_id"), added_key.alias("added_key"))
    taken = {"unit_price": F.col("new.unit_price"), "category": F.col("new.category")}

    def version(**changes):
        return F.struct(*(changes.get(c, F.col(f"old.{c}")).alias(c) for c in COLUMNS))

    none, midnight = F.lit(None).cast("timestamp_ntz"), F.lit(start).cast("timestamp_ntz")
    added = version(version_key=F.col("added_key"), product_id=F.col("loaded_id"), valid_to=none,
                    version=F.coalesce(F.col("old.version"), F.lit(0)) + 1,
                    valid_from=F.when(F.col("known"), midnight), **taken)
    after = (F.when(~F.col("known"), F.array(added)).when(F.col("corrected"), F.array(version(**taken)))
             .when(F.col("differs"), F.array(version(valid_to=midnight), added)).otherwise(F.array(version())))
    return rows.select(F.explode(after).alias("row")).select("row.*")


def load_product_history(store: TableStore, products: DataFrame, day: dt.date) -> DataFrame:
    """Publish the history after a load; see :func:`next_product_history`."""
    before = store.current()
    staged = store.stage(next_product_history(store.read(HISTORY), products, day), HISTORY)
    store.commit({HISTORY: staged}, based_on=before)
    return store.read(HISTORY)


def with_product_version(fact: DataFrame, dim_time: DataFrame, history: DataFrame) -> DataFrame:
    """The fact with the ``version_key`` of the product version in force on each row's
    date.  Versions of a product meet without gaps, so each row has exactly one."""
    versions = history.select("product_id", "version_key", "valid_from", "valid_to")
    in_force = ("(valid_from IS NULL OR date >= valid_from) AND (valid_to IS NULL OR date < valid_to)")
    return (fact.join(dim_time.select("time_key", "date"), "time_key").join(versions, "product_id")
            .where(in_force).select(*fact.columns, "version_key"))


def sales_by_product_version(fact: DataFrame, dim_time: DataFrame, history: DataFrame) -> DataFrame:
    """Every product version with the units and net amount sold while it was in force
    (NULL when nothing was).  Sales are summed per product and time before they meet
    the versions, which spares a popular product's rows the join."""
    daily = fact.groupBy("product_id", "time_key").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    sold = (with_product_version(daily, dim_time, history).groupBy("version_key")
            .agg(F.sum("quantity").alias("quantity"), F.sum("amount").cast(AMOUNT).alias("amount")))
    return history.join(sold, "version_key", "left").select(*COLUMNS[1:], "quantity", "amount")
