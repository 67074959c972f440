"""What changed between two versions of a table, and reports that follow the changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.reports import CELL, best_row, cell_of, top_product_per_cell


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, changed or removed from ``old`` to ``new``, by ``keys``, which are
    never NULL and do not repeat.

    Returns the keys, ``change``, and the other columns of ``new`` as structs ``old``
    and ``new`` (NULL where a version lacks the row).  NULL equals NULL; columns that
    ``new`` does not have are not compared."""
    values = [c for c in new.columns if c not in keys]
    both = (old.select(*keys, F.struct(*values).alias("old"))
            .join(new.select(*keys, F.struct(*values).alias("new")), keys, "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"), "old", "new")


def _same_cell(a: str, b: str) -> Column:
    return reduce(Column.__and__, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in CELL))


def _changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells in which the units of a product changed, with their best seller in ``new``
    as ``best`` (NULL where nothing is sold any more).

    The units of both versions are summed side by side, so one shuffle by cell finds the
    changes and the best sellers.  Rows that are shuffled by time key already stay where
    they are."""
    cell = cell_of(new)
    rows = [df.select(*cell, "product", "quantity", F.lit(is_new).alias("is_new")) for df, is_new in ((old, False), (new, True))]
    sums = rows[0].union(rows[1]).groupBy(*cell, "product").agg(
        F.bool_or("is_new").alias("sold"), F.bool_or(~F.col("is_new")).alias("sold_before"),
        F.sum(F.when(F.col("is_new"), F.col("quantity"))).alias("units"),
        F.sum(F.when(~F.col("is_new"), F.col("quantity"))).alias("units_before"))
    changed = (F.col("sold") != F.col("sold_before")) | ~F.col("units").eqNullSafe(F.col("units_before"))
    best = F.when(F.col("sold"), best_row("units", "product", ["product", "units"]))
    return (sums.groupBy(*cell).agg(F.bool_or(changed).alias("changed"), F.min(best).alias("best"))
            .where("changed").select(*CELL, "changed", "best"))


def renewed_top_products(stored: DataFrame | None, old: DataFrame | None, new: DataFrame, load: int) -> DataFrame:
    """The best seller of each cell after a load, renewed only where sales changed.

    ``old`` and ``new`` are the joined fact rows before and after the load numbered
    ``load``, ``stored`` is the table as it was.  Cells without sales are gone.
    ``changed_by`` is the last load that added a row or changed its product or
    units."""
    if stored is None:
        return top_product_per_cell(new).withColumn("changed_by", F.lit(load))
    both = stored.alias("s").join(_changed_cells(old, new).alias("c"), _same_cell("s", "c"), "full")
    changed, product, units = F.col("c.changed").isNotNull(), F.col("c.best._keep_product"), F.col("c.best._keep_units")
    same = product.eqNullSafe(F.col("s.product")) & units.eqNullSafe(F.col("s.units")) & F.col("s.changed_by").isNotNull()
    renewed = {"product": F.when(changed, product).otherwise(F.col("s.product")),
               "units": F.when(changed, units).otherwise(F.col("s.units")),
               "changed_by": F.when(changed & ~same, load).otherwise(F.col("s.changed_by"))}
    date, *others = (F.coalesce(f"s.{c}", f"c.{c}").alias(c) for c in CELL)
    return (both.where(~changed | F.col("c.best").isNotNull())
            .select(date, *others, *(value.alias(c) for c, value in renewed.items()))
            .withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})
            .select(*stored.columns))
