"""Runnable integrity and reconciliation jobs over a folder of extracts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import discounted, gross_amount
from dimsmith.operators import checks
from dimsmith.operators.joins import dedup_lines
from dimsmith.plans.warehouse import check_warehouse as _check_warehouse
from dimsmith.plans.warehouse import Star, load_dim_location
from dimsmith.plans.warehouse_jobs import FACT_ROWS_SQL, build_star
from dimsmith.sources.extracts import load_sales_sources, read_table

# Primary keys (may not repeat or be NULL) and codes (may not repeat).
PRIMARY_KEYS = [("customers", "customer_id"), ("products", "product_id"), ("order_headers", "order_id"),
                ("order_lines", "line_id"), ("cities", "city_id"), ("provinces", "province_id")]
UNIQUE_CODES = [("provinces", "code")]

# References: (child table, column, parent table, parent column).
REFERENCES = [("order_lines", "order_id", "order_headers", "order_id"),
              ("order_lines", "product_id", "products", "product_id"),
              ("order_headers", "customer_id", "customers", "customer_id"),
              ("customers", "city_id", "cities", "city_id")]

# Column rules per table: (column, rule, limit).  Lengths are the declared
# sizes of the source columns; the product description also has the
# warehouse's smaller limit.
COLUMN_RULES = {
    "customers": [("customer_id", "not_null", None), ("first_name", "max_length", 100),
                  ("last_name", "max_length", 100), ("email", "max_length", 150),
                  ("phone", "max_length", 30)],
    "products": [("product_id", "not_null", None), ("description", "max_length", 255),
                 ("description", "max_length", 100), ("category", "max_length", 100)],
    "order_headers": [("order_id", "not_null", None), ("customer_id", "not_null", None)],
    "order_lines": [("line_id", "not_null", None), ("order_id", "not_null", None),
                    ("product_id", "not_null", None)],
    "cities": [("city_id", "not_null", None), ("name", "not_null", None),
               ("name", "max_length", 150), ("province", "max_length", 150),
               ("time_zone", "max_length", 50)],
}


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary keys and repeated codes."""
    frames = [checks.check_unique(read_table(spark, source_dir, t), t, c, primary=True)
              for t, c in PRIMARY_KEYS]
    frames += [checks.check_unique(read_table(spark, source_dir, t), t, c, primary=False)
               for t, c in UNIQUE_CODES]
    return checks.union_all(frames)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL references without a parent row."""
    return checks.union_all([
        checks.check_foreign_keys(read_table(spark, source_dir, ct), read_table(spark, source_dir, pt),
                                  ct, cc, pc)
        for ct, cc, pt, pc in REFERENCES])


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns and values over their length limits."""
    return checks.union_all([checks.check_column_rules(read_table(spark, source_dir, t), t, rules)
                             for t, rules in COLUMN_RULES.items()])


def check_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity of a freshly loaded star."""
    sources = load_sales_sources(spark, source_dir)
    _, star = build_star(spark, sources)
    return _check_warehouse(sources.order_headers, star)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the source tables and of the loaded location dimension
    and fact."""
    sources = load_sales_sources(spark, source_dir)
    _, star = build_star(spark, sources)
    tables = {name: getattr(sources, name) for name in
              ("customers", "products", "order_headers", "order_lines", "cities", "provinces")}
    tables["dim_location"] = star.dim_location
    tables["fact_sales"] = star.fact_sales
    return checks.table_counts(tables)


def reconcile(lines: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Source gross, source net and warehouse net totals on one row, with the
    net difference.

    The lines are de-duplicated and summed per order before they meet the
    orders.  Gross sums every line, net only the lines whose order exists; an
    order's discount applies exactly to its summed gross."""
    per_order = (dedup_lines(lines.select("line_id", "order_id", "quantity", "unit_price"))
                 .groupBy("order_id").agg(F.sum(gross_amount("quantity", "unit_price")).alias("_gross")))
    with_order = orders.select("order_id", "discount_pct", F.lit(True).alias("_has_order"))
    source = per_order.join(with_order, "order_id", "left").agg(
        F.sum("_gross").cast("decimal(38,2)").alias("gross_source"),
        F.sum(F.when(F.col("_has_order"), discounted("_gross", "discount_pct"))).alias("net_source"))
    row = [*source.first(), fact.agg(F.sum("amount")).first()[0]]
    totals = lines.sparkSession.createDataFrame(
        [[value or Decimal(0) for value in row]],
        "gross_source decimal(38,2), net_source decimal(38,6), warehouse_net decimal(38,6)")
    return totals.withColumn("difference", (F.col("net_source") - F.col("warehouse_net")).cast("decimal(38,6)"))


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source and warehouse sales totals after a fresh load."""
    sources = load_sales_sources(spark, source_dir)
    _, star = build_star(spark, sources)
    return reconcile(sources.order_lines, sources.order_headers, star.fact_sales)


def reconcile_by_day(lines: DataFrame, orders: DataFrame, star: Star) -> DataFrame:
    """Per order day: source units and net amount (de-duplicated lines of
    dated orders) beside the warehouse's, with the net difference, so a
    failed reconciliation can be traced to the days that differ.

    Lines are summed per order first (map-side partial sums), so only one
    row per order meets the orders; the per-order discount applies exactly
    to the order's summed gross.  Both sides end as one row per day and are
    matched with a full outer join of those small results.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.to_date("order_date").alias("day"), "discount_pct")
    per_order = (dedup_lines(lines.select("line_id", "order_id", "quantity", "unit_price"))
                 .groupBy("order_id")
                 .agg(F.sum("quantity").alias("_q"), F.sum(gross_amount("quantity", "unit_price")).alias("_g")))
    source = (per_order.join(dated, "order_id").groupBy("day")
              .agg(F.sum("_q").alias("source_units"),
                   F.sum(discounted("_g", "discount_pct")).cast("decimal(38,6)").alias("source_net")))
    days = star.dim_time.select("time_key", F.to_date("date").alias("day"))
    warehouse = (star.fact_sales.join(days, "time_key").groupBy("day")
                 .agg(F.sum("quantity").alias("warehouse_units"),
                      F.sum("amount").cast("decimal(38,6)").alias("warehouse_net")))
    zero6 = F.lit(Decimal("0.000000"))
    return (source.join(warehouse, "day", "full_outer")
            .select("day", "source_units", "source_net", "warehouse_units", "warehouse_net",
                    (F.coalesce("source_net", zero6) - F.coalesce("warehouse_net", zero6))
                    .cast("decimal(38,6)").alias("difference")))


def check_reconcile_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source and warehouse sales per order day after a fresh load."""
    sources = load_sales_sources(spark, source_dir)
    _, star = build_star(spark, sources)
    return reconcile_by_day(sources.order_lines, sources.order_headers, star)


def dim_location_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location members of the catalog (cities plus the unknown member)."""
    return load_dim_location(None, read_table(spark, source_dir, "cities"),
                             read_table(spark, source_dir, "provinces"))


# --- SQL statements of what the jobs return -------------------------------

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c}::VARCHAR AS value, count(*)::BIGINT AS occurrences "
     f"FROM {t} GROUP BY {c} HAVING count(*) > 1 OR {c} IS NULL" for t, c in PRIMARY_KEYS]
    + [f"SELECT '{t}', '{c}', {c}::VARCHAR, count(*)::BIGINT FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1" for t, c in UNIQUE_CODES])

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS table_name, '{cc}' AS column_name, c.{cc}::BIGINT AS value, count(*)::BIGINT AS child_rows "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc}) "
    f"GROUP BY c.{cc}" for ct, cc, pt, pc in REFERENCES)


def _rule_sql(t: str, c: str, rule: str, limit) -> str:
    cond = f"{c} IS NULL" if rule == "not_null" else f"strlen({c}) > {limit}"
    lim = "NULL::INT" if limit is None else f"{limit}::INT"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, {lim} AS max_len, "
            f"count(*) FILTER (WHERE {cond})::BIGINT AS violations FROM {t}")


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    _rule_sql(t, c, r, lim) for t, rules in COLUMN_RULES.items() for c, r, lim in rules)

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}"
     for t in ("customers", "products", "order_headers", "order_lines", "cities", "provinces")]
    + ["SELECT 'dim_location', count(*)::BIGINT + 1 FROM cities",
       f"SELECT 'fact_sales', count(*)::BIGINT FROM ({FACT_ROWS_SQL})"])

RECONCILE_TOTALS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS gross_source FROM l),
n AS (
  SELECT coalesce(sum(l.quantity * l.unit_price * (100 - coalesce(o.discount_pct, 0)) * 0.01), 0)
         ::DECIMAL(38,6) AS net_source
  FROM l JOIN order_headers o ON o.order_id = l.order_id
),
w AS (SELECT coalesce(sum(amount), 0)::DECIMAL(38,6) AS warehouse_net FROM ({FACT_ROWS_SQL}))
SELECT gross_source, net_source, warehouse_net, (net_source - warehouse_net)::DECIMAL(38,6) AS difference
FROM g, n, w
"""

CHECK_WAREHOUSE_SQL = f"""
SELECT 'unknown_member' AS check_name, 0::BIGINT AS violations
UNION ALL SELECT 'dates_missing', 0
UNION ALL SELECT 'undated_orders', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'fact_empty', CASE WHEN (SELECT count(*) FROM order_headers) > 0
                                     AND (SELECT count(*) FROM ({FACT_ROWS_SQL})) = 0 THEN 1 ELSE 0 END
"""

# Per order day: source and warehouse units and net amount, and the difference.
CHECK_RECONCILE_BY_DAY_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, order_id, quantity, unit_price FROM order_lines),
src AS (
  SELECT o.order_date::DATE AS day, sum(l.quantity)::BIGINT AS source_units,
         sum(l.quantity * l.unit_price * (100 - coalesce(o.discount_pct, 0)) * 0.01)::DECIMAL(38,6)
           AS source_net
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  WHERE o.order_date IS NOT NULL GROUP BY 1
),
wh AS (
  SELECT date::DATE AS day, sum(quantity)::BIGINT AS warehouse_units,
         sum(amount)::DECIMAL(38,6) AS warehouse_net
  FROM ({FACT_ROWS_SQL}) GROUP BY 1
)
SELECT coalesce(s.day, w.day) AS day, s.source_units, s.source_net, w.warehouse_units, w.warehouse_net,
       (coalesce(s.source_net, 0) - coalesce(w.warehouse_net, 0))::DECIMAL(38,6) AS difference
FROM src s FULL JOIN wh w ON s.day = w.day
"""
