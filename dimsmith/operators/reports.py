"""Sales reports: best sellers, totals by place, top-k lists.

Winners are chosen with an ordinary grouped aggregate over an ordering key
(``min`` of a struct) instead of a window, so partial aggregation runs
map-side and a hot group never has to be sorted in one task.  Reports that
must always answer (the stored-procedure style lookups) fall back to a
literal default row when nothing matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions import UNKNOWN_PLACE

CELL = ["date", "category", "province", "city"]
# Default rows of the single-answer reports.
NO_DATA_PRODUCT = "SIN DATOS"
NO_SALES_PRODUCT = "NO HAY VENTAS"
NOT_AVAILABLE = "N/A"


def best_row(units: str, tie: str | list[str], keep: list[str]) -> Column:
    """The ``keep`` columns behind an ordering key.  Its minimum belongs to the row with
    the most ``units`` (NULL totals rank below every number), ties to the smallest
    ``tie`` values (NULLs last)."""
    order_key = [F.col(units).isNull().alias("_u_null"), (-F.col(units)).alias("_neg_units")]
    for t in [tie] if isinstance(tie, str) else tie:
        order_key += [F.col(t).isNull().alias(f"_{t}_null"), F.col(t).alias(f"_{t}_v")]
    return F.struct(*order_key, *(F.col(c).alias(f"_keep_{c}") for c in keep))


def best_by(df: DataFrame, group: list[str], units: str, tie: str | list[str],
            keep: list[str]) -> DataFrame:
    """The :func:`best_row` of each ``group``: ``group`` plus ``keep`` columns."""
    out = df.groupBy(*group).agg(F.min(best_row(units, tie, keep)).alias("_best"))
    return out.select(*group, *[F.col(f"_best._keep_{c}").alias(c) for c in keep])


def cell_of(star_rows: DataFrame) -> list[str]:
    """The columns of a cell.  The time key, one for each date, changes no group; rows
    that are shuffled by it stay where they are."""
    return ["time_key", *CELL] if "time_key" in star_rows.columns else CELL


def units_by_cell(star_rows: DataFrame) -> DataFrame:
    """Units per date, category, province, city and product description.

    ``star_rows`` holds fact rows with ``date, category, province, city,
    product, quantity`` and perhaps ``time_key``.  Products sharing a description
    pool; NULL is a value in every grouping column.
    """
    summed = star_rows.groupBy(*cell_of(star_rows), "product").agg(F.sum("quantity").alias("units"))
    return summed.select("date", F.year("date").cast("int").alias("year"),
                         F.month("date").cast("int").alias("month"),
                         "category", "province", "city", "product", "units")


def top_product_per_cell(star_rows: DataFrame) -> DataFrame:
    """The best-selling description per (date, category, province, city):
    most units, NULL totals last, ties to the smallest description, NULL
    description last."""
    cell = cell_of(star_rows)
    per_product = star_rows.groupBy(*cell, "product").agg(F.sum("quantity").alias("units"))
    best = best_by(per_product, cell, "units", "product", ["product", "units"])
    return best.select("date", F.year("date").cast("int").alias("year"),
                       F.month("date").cast("int").alias("month"),
                       "category", "province", "city", "product", "units")


def product_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (product_id, description) over de-duplicated lines of known
    products."""
    from dimsmith.operators.joins import dedup_lines
    return sum_per_product(dedup_lines(lines.select("line_id", "product_id", "quantity")), products)


def sum_per_product(lines: DataFrame, products: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Units per ``by`` columns, product_id and description.

    Lines are summed before they meet the products, so a popular product
    travels as one partial sum per task and not as all its lines.
    """
    summed = lines.groupBy(*by, "product_id").agg(F.sum("quantity").alias("units"))
    return (summed.join(products.select("product_id", "description"), "product_id")
            .groupBy(*by, "product_id", "description").agg(F.sum("units").alias("units")))


def top_products(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with most units (NULL totals last, ties to the lowest
    product id), ranked 1..k.  Plans as a bounded top-k, not a full sort."""
    ordered = units.orderBy(F.desc_nulls_last("units"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"),
                          "product_id", "description", "units")


def one_row_or_default(df: DataFrame, order: list[Column], default: tuple,
                       columns: list[str]) -> DataFrame:
    """The first row of ``df`` in ``order``, or ``default`` when ``df`` is
    empty.  Stays lazy: the default joins as a lower-priority row."""
    spark = df.sparkSession
    real = df.select(*columns).withColumn("_prio", F.lit(0))
    fallback = spark.createDataFrame([default], real.drop("_prio").schema).withColumn("_prio", F.lit(1))
    return (real.unionByName(fallback).orderBy(F.col("_prio"), *order).limit(1)
            .select(*columns))


def best_product_overall(units: DataFrame) -> DataFrame:
    """The product with most units across all lines, else (NULL, 'SIN DATOS', 0)."""
    return one_row_or_default(units, [F.desc_nulls_last("units"), F.asc("product_id")],
                              (None, NO_DATA_PRODUCT, 0), ["product_id", "description", "units"])


def city_with_most_customers(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """City name with most customers (cities sharing a name pool; ties to the
    smallest name), else ('N/A', 0)."""
    cat = cities.select("city_id", F.col("name").alias("city"))
    counts = (customers.select("city_id").join(cat, "city_id")
              .groupBy("city").agg(F.count(F.lit(1)).alias("total")))
    return one_row_or_default(counts, [F.desc("total"), F.asc("city")], (NOT_AVAILABLE, 0),
                              ["city", "total"])


def sales_by_province(rows: DataFrame) -> DataFrame:
    """Net amount per province name, largest first (NULL totals last)."""
    return (rows.groupBy("province").agg(F.sum("amount").alias("total_amount"))
            .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("province")))


def sales_by_category_month(rows: DataFrame) -> DataFrame:
    """Units and net amount per year, month and category of the fact rows
    (``date, category, quantity, amount``), in calendar then category order."""
    return (rows.groupBy(F.year("date").cast("int").alias("year"),
                         F.month("date").cast("int").alias("month"), "category")
            .agg(F.sum("quantity").alias("units"),
                 F.sum("amount").cast("decimal(38,6)").alias("amount"))
            .orderBy("year", "month", F.asc_nulls_last("category")))


def sales_by_location_level(fact: DataFrame, locations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Units and net amount per province, canton, parish and city: ``level,
    member_id, name, quantity, amount``.

    The fact is summed per location first, so one pass over it serves all
    levels.  Each row counts once at each level; where its location has no
    member, it counts under the unknown place (``member_id`` NULL)."""
    sums = fact.groupBy("location_key").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    names = provinces.select("province_id", F.col("name").alias("province"))
    placed = sums.join(locations.drop("province"), "location_key").join(names, "province_id", "left")
    levels = F.array(*(F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").alias("member_id"),
                                F.when(F.col(f"{level}_id").isNotNull(), F.col(level)).otherwise(UNKNOWN_PLACE).alias("name"))
                       for level in ("province", "canton", "parish", "city")))
    return (placed.select(F.explode(levels).alias("at"), "quantity", "amount").groupBy("at")
            .agg(F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(38,6)").alias("amount"))
            .select("at.*", "quantity", "amount"))
