"""Runnable warehouse jobs: each takes a session and the folder holding the
source extracts (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write do so into a fresh store under the session's checkpoint
folder (see :mod:`dimsmith.session`).  Each module-level ``*_SQL`` constant
states in plain SQL what the job beside it returns, over the same tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators import reports
from dimsmith.operators.clean import add_column_if_missing
from dimsmith.operators.joins import assign_hashed_city as _assign_hashed_city
from dimsmith.operators.joins import assign_random_city as _assign_random_city
from dimsmith.plans import warehouse as wh
from dimsmith.plans.warehouse import (
    Star,
    fact_rows,
    join_star as _join_star,
    load_warehouse,
    read_star,
)
from dimsmith.session import scratch_path
from dimsmith.sources.sinks import sink_partitioned_fact as _sink_partitioned_fact
from dimsmith.sources.extracts import SalesSources, load_sales_sources
from dimsmith.storage import TableStore


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh, empty table store under the session's checkpoint folder."""
    return TableStore(spark, scratch_path(spark, label))


def build_star(spark: SparkSession, sources: SalesSources, label: str = "warehouse",
               **load_options) -> tuple[TableStore, Star]:
    """Load the star from ``sources`` into a new store; returns the store and
    the committed star."""
    store = new_store(spark, label)
    load_warehouse(store, sources, **load_options)
    return store, read_star(store)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales star from the extracts and return its fact rows with
    date, category and location."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return fact_rows(star)


def join_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of a fresh load joined to all four dimensions."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return _join_star(star).select("product_id", "order_id", "date", "year", "month", "category",
                                   "province", "city", "product", "quantity", "amount")


def units_by_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per date, category, province, city and product description."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return reports.units_by_cell(_join_star(star, by_time=True))


def top_product_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling product description of every (date, category,
    province, city) cell of a freshly loaded star."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return reports.top_product_per_cell(_join_star(star, by_time=True))


def top_product_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`top_product_per_cell` with the time dimension at day grain."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir), grain="day")
    return reports.top_product_per_cell(_join_star(star, by_time=True))


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount per province name, unknown location included, largest first."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return reports.sales_by_province(fact_rows(star))


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net amount per category and calendar month of a fresh load:
    the monthly roll-up above the per-cell best seller."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    return reports.sales_by_category_month(fact_rows(star))


# --- SQL statements of what the jobs return -------------------------------

# Fact rows of a load, straight from the extracts: lines once per line id,
# dated orders and known products required, categories merged ignoring case,
# the customer's catalog city or the unknown location.
FACT_ROWS_SQL = """
WITH lines AS (
  SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price FROM order_lines
),
norm AS (
  SELECT product_id, coalesce(nullif(trim(category), ''), 'SIN CATEGORIA') AS cat FROM products
),
members AS (SELECT upper(cat) AS ukey, min(cat) AS name FROM norm GROUP BY 1),
prods AS (
  SELECT n.product_id, m.name AS category FROM norm n JOIN members m ON upper(n.cat) = m.ukey
),
ords AS (
  SELECT o.order_id, o.order_date, o.discount_pct, ci.city_id,
         CASE WHEN ci.city_id IS NULL THEN 'DESCONOCIDA' ELSE trim(ci.province) END AS province,
         CASE WHEN ci.city_id IS NULL THEN 'DESCONOCIDA' ELSE ci.name END AS city
  FROM order_headers o
  LEFT JOIN customers cu ON cu.customer_id = o.customer_id
  LEFT JOIN cities ci ON ci.city_id = cu.city_id
  WHERE o.order_date IS NOT NULL
)
SELECT l.product_id, l.order_id, o.order_date AS date, p.category, o.city_id, o.province, o.city,
       sum(l.quantity)::BIGINT AS quantity,
       sum(l.quantity * l.unit_price * (100 - coalesce(o.discount_pct, 0)) * 0.01)::DECIMAL(38,6)
         AS amount
FROM lines l JOIN ords o ON o.order_id = l.order_id JOIN prods p ON p.product_id = l.product_id
GROUP BY l.product_id, l.order_id, o.order_date, p.category, o.city_id, o.province, o.city
"""

# What a load publishes, as fact rows.
WAREHOUSE_LOAD_SQL = FACT_ROWS_SQL

# Units per cell and product description over the fact rows.
UNITS_BY_CELL_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT f.date, year(f.date)::INT AS year, month(f.date)::INT AS month, f.category, f.province,
       f.city, p.description AS product, sum(f.quantity)::BIGINT AS units
FROM fact f JOIN products p ON p.product_id = f.product_id
GROUP BY f.date, f.category, f.province, f.city, p.description
"""

# The winning description of each cell: most units, NULL totals last, ties
# to the smallest description, NULL description last.
TOP_PRODUCT_PER_CELL_SQL = f"""
WITH u AS ({UNITS_BY_CELL_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY date, category, province, city
                               ORDER BY units DESC NULLS LAST, product ASC NULLS LAST) AS rn
  FROM u
)
SELECT date, year, month, category, province, city, product, units FROM r WHERE rn = 1
"""

# Net amount per province name, largest first.
SALES_BY_PROVINCE_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT province, sum(amount)::DECIMAL(38,6) AS total_amount FROM fact GROUP BY province
"""

# Units and net amount per year, month and category.
SALES_BY_CATEGORY_MONTH_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT year(date)::INT AS year, month(date)::INT AS month, category,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(38,6) AS amount
FROM fact GROUP BY 1, 2, 3
"""

JOIN_STAR_SQL = f"""
WITH fact AS ({FACT_ROWS_SQL})
SELECT f.product_id, f.order_id, f.date, year(f.date)::INT AS year, month(f.date)::INT AS month,
       f.category, f.province, f.city, p.description AS product, f.quantity, f.amount
FROM fact f JOIN products p ON p.product_id = f.product_id
"""

_DAY_FACT_ROWS_SQL = FACT_ROWS_SQL.replace(
    "o.order_date AS date", "date_trunc('day', o.order_date) AS date").replace(
    "GROUP BY l.product_id, l.order_id, o.order_date,",
    "GROUP BY l.product_id, l.order_id, date_trunc('day', o.order_date),")

# Best seller per cell with orders of one day sharing a cell.
TOP_PRODUCT_PER_DAY_SQL = TOP_PRODUCT_PER_CELL_SQL.replace(FACT_ROWS_SQL, _DAY_FACT_ROWS_SQL)


# --- dimension and fact loads ------------------------------------------------

def _load_twice(spark: SparkSession, name: str, load) -> DataFrame:
    """Run a dimension load from empty, then again over its committed result,
    and return the committed table (a re-run must change nothing)."""
    store = new_store(spark, name)
    store.save(load(None), name)
    store.save(load(store.read(name)), name)
    return store.read(name)


def load_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: one member per distinct order timestamp."""
    orders = load_sales_sources(spark, source_dir).order_headers
    return _load_twice(spark, "dim_time", lambda cur: wh.load_dim_time(cur, orders))


def load_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension: one member per case-insensitive category."""
    products = load_sales_sources(spark, source_dir).products
    return _load_twice(spark, "dim_category", lambda cur: wh.load_dim_category(cur, products))


def load_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension: every catalog city plus the unknown member."""
    s = load_sales_sources(spark, source_dir)
    return _load_twice(spark, "dim_location", lambda cur: wh.load_dim_location(cur, s.cities, s.provinces))


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with each product's category member name."""
    products = load_sales_sources(spark, source_dir).products
    categories = load_dim_category(spark, source_dir)
    loaded = _load_twice(spark, "dim_product", lambda cur: wh.load_dim_product(cur, products, categories))
    cats = categories.select("category_key", F.col("name").alias("category"))
    return (loaded.join(cats, "category_key")
            .select("product_id", "description", "unit_price", "category"))


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after a load and an identical re-load."""
    sources = load_sales_sources(spark, source_dir)
    store, _ = build_star(spark, sources)
    load_warehouse(store, sources)
    return read_star(store).fact_sales


def sink_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact rows partitioned by year, rewrite the latest year, and
    summarise what reads back per year."""
    _, star = build_star(spark, load_sales_sources(spark, source_dir))
    rows = fact_rows(star).withColumn("year", F.year("date").cast("int"))
    path = scratch_path(spark, "fact-by-year")
    _sink_partitioned_fact(rows, path)
    latest = rows.agg(F.max("year")).first()[0]
    if latest is not None:
        _sink_partitioned_fact(rows.where(F.col("year") == latest), path)
    back = spark.read.parquet(path)
    return (back.groupBy(F.col("year").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("quantity").alias("quantity"),
                 F.sum("amount").cast("decimal(38,6)").alias("amount")))


def refresh_top_product(store: TableStore, star: Star, name: str = "top_product") -> DataFrame:
    """Materialise the best seller per cell as a stored table, replacing the
    previous content as a whole."""
    return store.save(reports.top_product_per_cell(_join_star(star, by_time=True)), name)


def top_product_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialise the best-seller table and refresh it once more."""
    store, star = build_star(spark, load_sales_sources(spark, source_dir))
    refresh_top_product(store, star)
    return refresh_top_product(store, star)


# --- customer cities and the whole run ---------------------------------------

def fill_customer_cities(store: TableStore, customers: DataFrame, cities: DataFrame,
                         seed: int = 42) -> DataFrame:
    """Give every customer without a city a reproducible catalog city and
    write the customers table (all its columns).  Returns the fill result
    ``customer_id, city_id, assigned``.

    A city that the store already holds for a customer stays, so a catalog
    that has grown since moves nobody and no sale changes its location."""
    with_city = add_column_if_missing(customers, "city_id", "bigint")
    published = store.read("customers")
    if published is not None:
        earlier = (published.where("city_id IS NOT NULL").groupBy("customer_id")
                   .agg(F.min("city_id").alias("_earlier")))
        with_city = (with_city.join(earlier, "customer_id", "left")
                     .withColumn("city_id", F.coalesce("city_id", "_earlier")).select(*with_city.columns))
    filled = _assign_hashed_city(with_city, cities, seed)
    staged = store.stage(filled.drop("assigned"), "customers")
    result = store.stage(filled.select("customer_id", "city_id", "assigned"), "customer_city_fill")
    store.commit({"customers": staged, "customer_city_fill": result})
    return store.read("customer_city_fill")


def customer_city_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing customer cities (seed 42) and publish the customers."""
    s = load_sales_sources(spark, source_dir)
    return fill_customer_cities(new_store(spark, "customers"), s.customers, s.cities)


def run_warehouse(store: TableStore, sources: SalesSources, seed: int = 42) -> DataFrame:
    """The whole run: fill customer cities, load, check and publish the star,
    and store the best seller per cell.  Every step is a re-runnable merge or
    a whole-table replacement, so running again over the same store after a
    stop ends with the same tables.  Sales are matched on product and order: when
    a customer moves, they move along and are not counted twice."""
    fill_customer_cities(store, sources.customers, sources.cities, seed)
    filled = sources.with_(customers=store.read("customers"))
    load_warehouse(store, filled, fact_keys=wh.FACT_KEYS_ORDER_PRODUCT)
    return refresh_top_product(store, read_star(store))


def end_to_end_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill cities, load the star and report the best seller per cell."""
    return run_warehouse(new_store(spark, "end-to-end"), load_sales_sources(spark, source_dir))


def assign_hashed_city(spark: SparkSession, source_dir: str, seed: int = 2024) -> DataFrame:
    """The reproducible city picked for each customer without one."""
    s = load_sales_sources(spark, source_dir)
    return (_assign_hashed_city(s.customers, s.cities, seed)
            .where("assigned").select("customer_id", "city_id"))


def assign_random_city(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A uniformly random catalog city for each customer without one; the
    result is stored before it is returned, since random draws depend on the
    partitioning."""
    s = load_sales_sources(spark, source_dir)
    filled = _assign_random_city(s.customers, s.cities, seed).select("customer_id", "city_id", "assigned")
    return new_store(spark, "random-city").save(filled, "customer_city")


# --- more SQL statements of what the jobs return --------------------------

LOAD_DIM_PRODUCT_SQL = """
WITH norm AS (
  SELECT product_id, coalesce(nullif(trim(category), ''), 'SIN CATEGORIA') AS cat FROM products
),
members AS (SELECT upper(cat) AS ukey, min(cat) AS name FROM norm GROUP BY 1)
SELECT p.product_id, p.description, p.unit_price, m.name AS category
FROM products p JOIN norm n USING (product_id) JOIN members m ON m.ukey = upper(n.cat)
"""

SINK_PARTITIONED_FACT_SQL = f"""
SELECT year(date)::INT AS year, count(*)::BIGINT AS fact_rows, sum(quantity)::BIGINT AS quantity,
       sum(amount)::DECIMAL(38,6) AS amount
FROM ({FACT_ROWS_SQL}) GROUP BY 1
"""

TOP_PRODUCT_REFRESH_SQL = TOP_PRODUCT_PER_CELL_SQL

# Cities numbered by id and the md5-based pick for each customer.
FILLED_CUSTOMERS_SQL = """
WITH numbered AS (SELECT city_id, row_number() OVER (ORDER BY city_id) AS no FROM cities),
n AS (SELECT count(*) AS n FROM cities),
picked AS (
  SELECT c.*, CASE WHEN c.city_id IS NULL THEN
      1 + (('0x' || substr(md5('{seed}:' || c.customer_id::VARCHAR), 1, 15))::BIGINT % (SELECT n FROM n))
    END AS pick
  FROM customers c
)
SELECT p.customer_id, p.first_name, p.last_name, p.email, p.phone,
       coalesce(p.city_id, nb.city_id) AS city_id, p.pick IS NOT NULL AS assigned
FROM picked p LEFT JOIN numbered nb ON nb.no = p.pick
"""

CUSTOMER_CITY_FILL_SQL = f"""
SELECT customer_id, city_id, assigned FROM ({FILLED_CUSTOMERS_SQL.format(seed=42)})
"""

ASSIGN_HASHED_CITY_SQL = f"""
SELECT customer_id, city_id FROM ({FILLED_CUSTOMERS_SQL.format(seed=2024)}) WHERE assigned
"""

END_TO_END_BUILD_SQL = f"""
WITH customers AS ({FILLED_CUSTOMERS_SQL.format(seed=42)})
SELECT * FROM ({TOP_PRODUCT_PER_CELL_SQL})
"""
