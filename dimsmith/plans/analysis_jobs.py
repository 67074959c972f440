"""Runnable analyses of the sales extracts: products sold together, sales around a city.

Each ``*_SQL`` constant states in SQL what the job beside it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimsmith.operators import analysis
from dimsmith.plans.warehouse_jobs import FACT_ROWS_SQL, build_star, new_store
from dimsmith.sources.extracts import load_sales_sources


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that sell in the same orders, with their lift."""
    sources = load_sales_sources(spark, source_dir)
    baskets = analysis.order_baskets(sources.order_lines, sources.order_headers, sources.products)
    return analysis.bought_together(new_store(spark, "baskets").save(baskets, "baskets"))


def sales_around_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of a fresh load within 50 km of each catalog city."""
    sources = load_sales_sources(spark, source_dir)
    _, star = build_star(spark, sources)
    return analysis.sales_around_city(star.fact_sales, star.dim_location, sources.cities)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT l.order_id, l.product_id
  FROM order_lines l JOIN order_headers o ON o.order_id = l.order_id AND o.order_date IS NOT NULL
  JOIN products p ON p.product_id = l.product_id
),
single AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n::DOUBLE) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

SALES_AROUND_CITY_SQL = f"""
WITH placed AS (
  SELECT city_id, name, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
  FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
sold AS (SELECT city_id, sum(quantity) AS quantity, sum(amount) AS amount FROM ({FACT_ROWS_SQL}) GROUP BY 1),
near AS (
  SELECT a.city_id, a.name, b.city_id AS near_id FROM placed a CROSS JOIN placed b
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
                                      + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 50
)
SELECT n.city_id, n.name AS city, count(*) AS cities_near, sum(s.quantity)::BIGINT AS quantity,
       sum(s.amount)::DECIMAL(38,6) AS amount
FROM near n LEFT JOIN sold s ON s.city_id = n.near_id GROUP BY 1, 2
"""
