"""Runnable report and lookup jobs over a folder of sales extracts.

Each job takes a session and the folder holding the extracts and returns a
DataFrame; each ``*_SQL`` constant states the same result in SQL over the
same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import category_member
from dimsmith.operators import reports
from dimsmith.operators.checks import count_missing
from dimsmith.operators.clean import calendar_attributes as _calendar_attributes
from dimsmith.operators.clean import net_line_amount as _net_line_amount
from dimsmith.operators.joins import (
    customers_with_city as _customers_with_city,
    dedup_lines,
    join_order_lines as _join_order_lines,
    lookup_scalar_key as _lookup_scalar_key,
    resolve_location as _resolve_location,
    unreferenced_cities,
)
from dimsmith.operators.keys import dense_ids as _dense_ids
from dimsmith.plans.warehouse import load_dim_category, time_members
from dimsmith.session import scratch_path
from dimsmith.sources.extracts import read_table
from dimsmith.storage import TableStore
from dimsmith.plans.warehouse_jobs import TOP_PRODUCT_PER_CELL_SQL as _TOP_PRODUCT_PER_CELL_SQL
from dimsmith.plans.warehouse_jobs import top_product_per_cell as _top_product_per_cell


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# --- best sellers from the source tables -------------------------------------

def best_product_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single best-selling product across all order lines."""
    units = reports.product_units(_t(spark, source_dir, "order_lines"), _t(spark, source_dir, "products"))
    return reports.best_product_overall(units)


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling products by units, ranked."""
    units = reports.product_units(_t(spark, source_dir, "order_lines"), _t(spark, source_dir, "products"))
    return reports.top_products(units, k)


def best_products_in_cities(lines: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame,
                            cities: DataFrame, names: list[str]) -> DataFrame:
    """For each of ``names``, the best-selling product among customers of every
    city of that name (ignoring case), or (NULL, 'NO HAY VENTAS', 0).  The
    lines are read once for all names."""
    asked = lines.sparkSession.createDataFrame([(n,) for n in dict.fromkeys(names)], "city_param string")
    wanted = (cities.join(asked, F.lower("name") == F.lower("city_param")).select("city_id", "city_param"))
    custs = customers.join(wanted, "city_id").select("customer_id", "city_param")
    ords = orders.join(custs, "customer_id").select("order_id", "city_param")
    sold = dedup_lines(lines.select("line_id", "order_id", "product_id", "quantity")).join(ords, "order_id")
    best = reports.best_by(reports.sum_per_product(sold, products, ("city_param",)), ["city_param"], "units",
                           "product_id", ["product_id", "description", "units"])
    answered = asked.join(best.withColumn("_sold", F.lit(True)), "city_param", "left")
    none = F.col("_sold").isNull()
    return answered.select("city_param", "product_id",
                           F.when(none, reports.NO_SALES_PRODUCT).otherwise(F.col("description")).alias("description"),
                           F.when(none, F.lit(0)).otherwise(F.col("units")).cast("long").alias("units"))


def best_product_in_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best seller for two cities: the upper-cased name of catalog city 7
    and a name no city has."""
    cities = _t(spark, source_dir, "cities")
    row = cities.where(F.col("city_id") == 7).select(F.upper("name")).first()
    names = ([row[0]] if row else []) + ["Ciudad Inexistente"]
    args = [_t(spark, source_dir, n) for n in ("order_lines", "products", "order_headers", "customers")]
    return best_products_in_cities(*args, cities, names)


def city_with_most_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city name with the most customers."""
    return reports.city_with_most_customers(_t(spark, source_dir, "customers"), _t(spark, source_dir, "cities"))


def top_product_lookup_for(best: DataFrame, day: dt.date, category: str, city: str) -> DataFrame:
    """One best-seller row for a calendar day, category and city (ignoring
    case), or ('N/A', 0)."""
    hits = best.where((F.to_date("date") == F.lit(day)) &
                      (F.lower("category") == F.lower(F.lit(category))) &
                      (F.lower("city") == F.lower(F.lit(city))))
    return reports.one_row_or_default(hits, [F.desc_nulls_last("units"), F.asc_nulls_last("product")],
                                      (reports.NOT_AVAILABLE, 0), ["product", "units"])


# Example calls of the lookup: call number, day, category, city.
LOOKUP_CALLS = [(1, dt.date(2023, 12, 24), "deportes", "DESCONOCIDA"),
                (2, dt.date(2023, 12, 24), "deportes", "Ninguna")]


def top_product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-seller lookups over a freshly loaded star's per-cell result."""
    best = _top_product_per_cell(spark, source_dir)
    frames = [top_product_lookup_for(best, day, cat, city).select(F.lit(no).alias("call_no"), "*")
              for no, day, cat, city in LOOKUP_CALLS]
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- the earlier star without location ---------------------------------------

def basic_star(lines: DataFrame, orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The earlier star: product, time and order dimensions and a
    line-grain quantity fact.

    Time keys number the distinct order dates (not orders), so a line counts
    once however many orders share its date.  Sale keys number the lines by
    line id.
    """
    times = _dense_ids(time_members(orders), "date", id_col="time_key")
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.col("order_date").alias("date"))
    fact = (dedup_lines(lines)
            .join(dated, "order_id")
            .join(times.select("date", "time_key"), "date")
            .select("line_id", "product_id", "time_key", "order_id", "quantity"))
    fact = _dense_ids(fact, "line_id", id_col="sale_key")
    return {
        "basic_product": products,
        "basic_time": times.select("time_key", "date", "year", "month", "quarter", "weekday"),
        "basic_order": orders,
        "basic_fact": fact.select("sale_key", "line_id", "product_id", "time_key", "order_id", "quantity"),
    }


def build_basic_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the earlier star; returns its fact."""
    tables = basic_star(_t(spark, source_dir, "order_lines"), _t(spark, source_dir, "order_headers"),
                        _t(spark, source_dir, "products"))
    store = TableStore(spark, scratch_path(spark, "basic-star"))
    store.commit({name: store.stage(df, name) for name, df in tables.items()})
    return store.read("basic_fact")


def product_sales_for_month(spark: SparkSession, source_dir: str, month: int = 1) -> DataFrame:
    """Units per product description for one month number across all years,
    largest first."""
    orders = _t(spark, source_dir, "order_headers").where(F.month("order_date") == month).select("order_id")
    lines = _t(spark, source_dir, "order_lines").select("line_id", "order_id", "product_id", "quantity")
    units = reports.sum_per_product(dedup_lines(lines).join(orders, "order_id"), _t(spark, source_dir, "products"))
    return (units.groupBy("description").agg(F.sum("units").alias("units"))
            .orderBy(F.desc_nulls_last("units"), F.asc_nulls_last("description")))


# --- customers and cities ------------------------------------------------------

def customers_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose city is in the catalog, with the city's name."""
    return _customers_with_city(_t(spark, source_dir, "customers"), _t(spark, source_dir, "cities"))


def count_missing_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of customers without a city."""
    return count_missing(_t(spark, source_dir, "customers"), "city_id")


def new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog cities no customer refers to yet."""
    return unreferenced_cities(_t(spark, source_dir, "cities"), _t(spark, source_dir, "customers"))


# --- line and order level building blocks -------------------------------------

def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of each dated order."""
    return _calendar_attributes(_t(spark, source_dir, "order_headers"))


def normalize_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's category in its warehouse form."""
    return _t(spark, source_dir, "products").select("product_id", category_member("category").alias("category"))


def lookup_scalar_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's category key in a category dimension built from all
    products (keys 1..m by upper-cased name)."""
    products = _t(spark, source_dir, "products")
    dim = load_dim_category(None, products)
    norm = products.select("product_id", category_member("category").alias("_cat"))
    return _lookup_scalar_key(norm, dim, "_cat").select("product_id", "category_key")


def join_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with their dated order and known product."""
    return _join_order_lines(_t(spark, source_dir, "order_lines"), _t(spark, source_dir, "order_headers"),
                             _t(spark, source_dir, "products"))


def resolve_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's location through its customer and city."""
    return _resolve_location(_t(spark, source_dir, "order_headers").select("order_id", "customer_id"),
                             _t(spark, source_dir, "customers"), _t(spark, source_dir, "cities")) \
        .select("order_id", "city_id", "province", "city", "unknown")


def net_line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount of each line whose order exists."""
    return _net_line_amount(_t(spark, source_dir, "order_lines"), _t(spark, source_dir, "order_headers"))


def sales_by_order_product_from(lines: DataFrame, orders: DataFrame, products: DataFrame,
                                customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Units and net amount per (product, order, date, city, category)
    before any surrogate key: dated orders and known products required, the
    customer's catalog city optional (NULL otherwise)."""
    from dimsmith.functions import discounted, gross_amount
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.col("order_date").alias("date"), "discount_pct")
    located = _resolve_location(orders.select("order_id", "customer_id"), customers, cities) \
        .select("order_id", "city_id")
    # Summed per (order, product) before any join, so neither a popular
    # product nor a large order gathers in one task; the per-order discount
    # applies exactly to the summed gross.
    per_pair = (dedup_lines(lines.select("line_id", "order_id", "product_id", "quantity", "unit_price"))
                .groupBy("order_id", "product_id")
                .agg(F.sum("quantity").alias("quantity"),
                     F.sum(gross_amount("quantity", "unit_price")).alias("_gross")))
    cats = products.select("product_id", category_member("category").alias("category"))
    return (per_pair.join(dated, "order_id").join(located, "order_id").join(cats, "product_id")
            .select("product_id", "order_id", "date", "city_id", "category", "quantity",
                    discounted("_gross", "discount_pct").alias("amount")))


def sales_by_order_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net amount per product and order, before surrogate keys."""
    return sales_by_order_product_from(*[_t(spark, source_dir, n) for n in
                                         ("order_lines", "order_headers", "products", "customers", "cities")])


def dense_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines numbered 1..n by line id."""
    ids = _t(spark, source_dir, "order_lines").select("line_id").distinct()
    return _dense_ids(ids, "line_id", id_col="seq")


# --- SQL statements of what the jobs return -------------------------------

_PRODUCT_UNITS_SQL = """
SELECT p.product_id, p.description, sum(l.quantity)::BIGINT AS units
FROM (SELECT DISTINCT line_id, product_id, quantity FROM order_lines) l
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.description
"""

BEST_PRODUCT_OVERALL_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({_PRODUCT_UNITS_SQL}) ORDER BY units DESC NULLS LAST, product_id LIMIT 1
) UNION ALL
SELECT NULL, 'SIN DATOS', 0 WHERE NOT EXISTS (SELECT 1 FROM ({_PRODUCT_UNITS_SQL}))
"""

TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY units DESC NULLS LAST, product_id)::INT AS rank,
       product_id, description, units
FROM ({_PRODUCT_UNITS_SQL}) ORDER BY rank LIMIT 10
"""

CITY_WITH_MOST_CUSTOMERS_SQL = """
WITH c AS (
  SELECT ci.name AS city, count(*)::BIGINT AS total
  FROM customers cu JOIN cities ci ON ci.city_id = cu.city_id GROUP BY ci.name
)
SELECT * FROM (SELECT * FROM c ORDER BY total DESC, city LIMIT 1)
UNION ALL SELECT 'N/A', 0 WHERE NOT EXISTS (SELECT 1 FROM c)
"""

_CITY_UNITS_SQL = """
SELECT p.product_id, p.description, sum(l.quantity)::BIGINT AS units
FROM (SELECT DISTINCT line_id, order_id, product_id, quantity FROM order_lines) l
JOIN products p ON p.product_id = l.product_id
JOIN order_headers o ON o.order_id = l.order_id
JOIN customers cu ON cu.customer_id = o.customer_id
JOIN cities ci ON ci.city_id = cu.city_id
WHERE lower(ci.name) = lower({param})
GROUP BY p.product_id, p.description
"""


def _city_call_sql(param: str) -> str:
    units = _CITY_UNITS_SQL.format(param=param)
    return f"""
SELECT {param} AS city_param, * FROM (
  SELECT * FROM (SELECT * FROM ({units}) ORDER BY units DESC NULLS LAST, product_id LIMIT 1)
  UNION ALL SELECT NULL, 'NO HAY VENTAS', 0 WHERE NOT EXISTS (SELECT 1 FROM ({units}))
)"""


BEST_PRODUCT_IN_CITY_SQL = (_city_call_sql("(SELECT upper(name) FROM cities WHERE city_id = 7)")
                            + "\nUNION ALL\n" + _city_call_sql("'Ciudad Inexistente'"))

CUSTOMERS_WITH_CITY_SQL = """
SELECT cu.customer_id, cu.first_name, ci.name AS city
FROM customers cu JOIN cities ci ON ci.city_id = cu.city_id
"""

COUNT_MISSING_CITY_SQL = "SELECT count(*) FILTER (WHERE city_id IS NULL)::BIGINT AS missing FROM customers"

NEW_MEMBERS_SQL = """
SELECT city_id, name FROM cities c
WHERE NOT EXISTS (SELECT 1 FROM customers cu WHERE cu.city_id = c.city_id)
"""

CALENDAR_ATTRIBUTES_SQL = """
SELECT order_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
       quarter(order_date)::INT AS quarter, rpad(strftime(order_date, '%A'), 9, ' ') AS weekday
FROM order_headers WHERE order_date IS NOT NULL
"""

NORMALIZE_CATEGORY_SQL = """
SELECT product_id, coalesce(nullif(trim(category), ''), 'SIN CATEGORIA') AS category FROM products
"""

LOOKUP_SCALAR_KEY_SQL = """
WITH n AS (SELECT product_id, coalesce(nullif(trim(category), ''), 'SIN CATEGORIA') AS cat FROM products),
m AS (SELECT DISTINCT upper(cat) AS ukey FROM n),
k AS (SELECT ukey, row_number() OVER (ORDER BY ukey)::BIGINT AS category_key FROM m)
SELECT n.product_id, k.category_key FROM n LEFT JOIN k ON k.ukey = upper(n.cat)
"""

JOIN_ORDER_LINES_SQL = """
SELECT l.line_id, l.order_id, l.product_id, o.order_date AS date, l.quantity, l.unit_price,
       o.discount_pct, p.category
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id AND o.order_date IS NOT NULL
JOIN products p ON p.product_id = l.product_id
"""

RESOLVE_LOCATION_SQL = """
SELECT o.order_id, ci.city_id,
       CASE WHEN ci.city_id IS NULL THEN 'DESCONOCIDA' ELSE trim(ci.province) END AS province,
       CASE WHEN ci.city_id IS NULL THEN 'DESCONOCIDA' ELSE ci.name END AS city,
       ci.city_id IS NULL AS unknown
FROM order_headers o
LEFT JOIN customers cu ON cu.customer_id = o.customer_id
LEFT JOIN cities ci ON ci.city_id = cu.city_id
"""

NET_LINE_AMOUNT_SQL = """
SELECT l.line_id,
       (l.quantity * l.unit_price * (100 - coalesce(o.discount_pct, 0)) * 0.01)::DECIMAL(38,6) AS amount
FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.order_id = l.order_id
"""

SALES_BY_ORDER_PRODUCT_SQL = """
SELECT l.product_id, l.order_id, o.order_date AS date, ci.city_id,
       coalesce(nullif(trim(p.category), ''), 'SIN CATEGORIA') AS category,
       sum(l.quantity)::BIGINT AS quantity,
       sum(l.quantity * l.unit_price * (100 - coalesce(o.discount_pct, 0)) * 0.01)::DECIMAL(38,6) AS amount
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id AND o.order_date IS NOT NULL
JOIN products p ON p.product_id = l.product_id
LEFT JOIN customers cu ON cu.customer_id = o.customer_id
LEFT JOIN cities ci ON ci.city_id = cu.city_id
GROUP BY ALL
"""

DENSE_IDS_SQL = """
SELECT line_id, row_number() OVER (ORDER BY line_id)::BIGINT AS seq
FROM (SELECT DISTINCT line_id FROM order_lines)
"""

BUILD_BASIC_STAR_SQL = """
WITH t AS (
  SELECT order_date AS date, row_number() OVER (ORDER BY order_date)::BIGINT AS time_key
  FROM (SELECT DISTINCT order_date FROM order_headers WHERE order_date IS NOT NULL)
),
f AS (
  SELECT l.line_id, l.product_id, t.time_key, l.order_id, l.quantity
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN order_headers o ON o.order_id = l.order_id
  JOIN t ON t.date = o.order_date
)
SELECT row_number() OVER (ORDER BY line_id)::BIGINT AS sale_key, * FROM f
"""

PRODUCT_SALES_FOR_MONTH_SQL = """
SELECT p.description, sum(l.quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id AND o.order_date IS NOT NULL
JOIN products p ON p.product_id = l.product_id
WHERE month(o.order_date) = 1
GROUP BY p.description
"""

# Lookups of the example calls over the best-seller result.
_TOP_PRODUCT_LOOKUP_TEMPLATE = """
WITH best AS ({best}),
calls AS (
  SELECT 1 AS call_no, DATE '2023-12-24' AS day, 'deportes' AS category, 'DESCONOCIDA' AS city
  UNION ALL SELECT 2, DATE '2023-12-24', 'deportes', 'Ninguna'
),
hits AS (
  SELECT c.call_no, b.product, b.units,
         row_number() OVER (PARTITION BY c.call_no ORDER BY b.units DESC NULLS LAST, b.product NULLS LAST) AS rn
  FROM calls c JOIN best b
    ON b.date::DATE = c.day AND lower(b.category) = lower(c.category) AND lower(b.city) = lower(c.city)
)
SELECT c.call_no::INT AS call_no, coalesce(h.product, 'N/A') AS product, coalesce(h.units, 0)::BIGINT AS units
FROM calls c LEFT JOIN hits h ON h.call_no = c.call_no AND h.rn = 1
"""
TOP_PRODUCT_LOOKUP_SQL = _TOP_PRODUCT_LOOKUP_TEMPLATE.replace("{best}", _TOP_PRODUCT_PER_CELL_SQL)
