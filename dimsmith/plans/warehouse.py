"""The sales star schema and its re-runnable load.

Star: ``dim_time`` (one row per distinct order timestamp, or per day),
``dim_category`` (one member per case-insensitive category), ``dim_product``
(keyed by the source product id), ``dim_location`` (one member per catalog
city plus key 0 for the unknown location) and ``fact_sales`` (one row per
product, order, time and location, with units and net amount).

Each ``load_*`` takes the current table (``None`` when there is none yet) and
returns the next version.  Loading the same input twice changes nothing, and
existing surrogate keys never change.  :func:`load_warehouse` stages all five
tables, runs the integrity checks and commits them together, so readers see
the old star or the new one.

Data flow of the fact (the only table that grows with the order lines):

* lines are shuffled once, by order: there they are de-duplicated, summed per
  product and meet their order.  A popular product is spread over its orders;
* the fact is stored in buckets by order, so that a reload and readers who look up
  something per order do not shuffle it;
* orders are resolved to a time key and a location key once per order;
* dimensions of up to ``BROADCAST_ROWS`` members go to every task, so that the
  fact is not shuffled for them; larger ones join by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith import schemas
from dimsmith.functions import (
    UNKNOWN_PLACE, calendar_columns, category_member, discounted, gross_amount, strip_ws)
from dimsmith.operators.joins import join_ci_name, lookup_scalar_key
from dimsmith.operators.merge import merge_insert_only, merge_upsert
from dimsmith.sources.extracts import SalesSources
from dimsmith.storage import TableStore

STAR_TABLES = ("dim_time", "dim_category", "dim_product", "dim_location", "fact_sales")
# Default grain of the fact's merge: a change of date or location adds a row.
FACT_KEYS_DEFAULT = ("product_id", "order_id", "time_key", "location_key")
# Alternative grain that updates an order's product row in place.
FACT_KEYS_ORDER_PRODUCT = ("product_id", "order_id")
BROADCAST_ROWS = 2_000_000
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class Star:
    dim_time: DataFrame | None = None
    dim_category: DataFrame | None = None
    dim_product: DataFrame | None = None
    dim_location: DataFrame | None = None
    fact_sales: DataFrame | None = None

    def with_(self, **changes) -> "Star":
        return replace(self, **changes)

    def tables(self) -> dict[str, DataFrame | None]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


class WarehouseCheckError(RuntimeError):
    """Raised when a staged star fails its integrity checks."""


def read_star(store: TableStore) -> Star:
    """The committed star in ``store`` (missing tables are ``None``)."""
    return Star(**{name: store.read(name) for name in STAR_TABLES})


# --- dimensions -----------------------------------------------------------

def time_members(orders: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Distinct non-NULL order dates with their calendar attributes.

    ``grain='timestamp'`` keeps the time of day; ``grain='day'`` truncates to
    midnight first.
    """
    d = F.col("order_date")
    if grain == "day":
        d = F.date_trunc("day", d).cast("timestamp_ntz")
    elif grain != "timestamp":
        raise ValueError(f"unknown time grain {grain!r}")
    dates = orders.select(d.alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select("date", *[c.alias(k) for k, c in calendar_columns("date").items()])


def load_dim_time(target: DataFrame | None, orders: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Insert unseen order dates; existing dates keep their keys and new ones
    get keys above every existing key, in no particular order."""
    out = merge_insert_only(target, time_members(orders, grain), ["date"], "time_key", "date",
                            dense=False)
    return out.select(*schemas.DIM_TIME.fieldNames())


def category_members(products: DataFrame) -> DataFrame:
    """One category member per upper-cased normalised category, named by its
    smallest spelling (code-point order)."""
    norm = products.select(category_member("category").alias("name"))
    return norm.groupBy(F.upper("name").alias("_uname")).agg(F.min("name").alias("name"))


def load_dim_category(target: DataFrame | None, products: DataFrame) -> DataFrame:
    """Insert unseen categories, matching without regard to case; a stored
    member keeps its spelling and key.  New keys follow upper-cased name order."""
    members = category_members(products)
    out = merge_insert_only(target, members.drop("_uname"),
                            [lambda side: F.upper(F.col(f"{side}.name"))],
                            "category_key", F.upper(F.col("name")), small=True)
    return out.select(*schemas.DIM_CATEGORY.fieldNames())


def product_members(products: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Products with the key of their category member."""
    norm = products.select("product_id", "description", "unit_price",
                           category_member("category").alias("_cat"))
    return lookup_scalar_key(norm, dim_category, "_cat").drop("_cat")


def load_dim_product(target: DataFrame | None, products: DataFrame,
                     dim_category: DataFrame) -> DataFrame:
    """Upsert every product by its source id: description, price and category
    key are replaced, NULLs included; products gone from the source stay."""
    source = product_members(products, dim_category)
    out = merge_upsert(target, source, ["product_id"],
                       ["description", "unit_price", "category_key"])
    return out.select(*schemas.DIM_PRODUCT.fieldNames())


def unknown_location_row(spark: SparkSession, label: str = UNKNOWN_PLACE) -> DataFrame:
    return spark.createDataFrame(
        [(0, None, None, None, None, label, None, None, label)], schemas.DIM_LOCATION)


def ensure_unknown_member(dim: DataFrame | None, spark: SparkSession | None = None,
                          label: str = UNKNOWN_PLACE) -> DataFrame:
    """Add the unknown location (key 0, province and city ``DESCONOCIDA``,
    NULL ids) unless a member with key 0 exists."""
    if dim is None:
        return unknown_location_row(spark, label)
    unknown = unknown_location_row(dim.sparkSession, label)
    missing = unknown.join(dim.select("location_key"), "location_key", "left_anti")
    return dim.unionByName(missing.select(*dim.columns))


def places_below_province(city_places: DataFrame, cantons: DataFrame, parishes: DataFrame) -> DataFrame:
    """``city_id``, ``canton_id``, ``canton``, ``parish_id`` and ``parish`` of the
    cities whose canton is known.

    The canton is looked up by its code, then the parish among that canton's:
    a parish code of another canton counts for nothing.  Codes are text, compared
    without surrounding white space."""
    codes = city_places.select("city_id", strip_ws(F.col("canton_code")).alias("_canton_code"),
                               strip_ws(F.col("parish_code")).alias("_parish_code"))
    known = cantons.select("canton_id", F.col("name").alias("canton"), F.col("code").alias("_canton_code"))
    below = parishes.select("parish_id", "canton_id", F.col("name").alias("parish"), F.col("code").alias("_parish_code"))
    return (codes.join(known, "_canton_code").join(below, ["canton_id", "_parish_code"], "left")
            .select("city_id", "canton_id", "canton", "parish_id", "parish"))


def location_members(cities: DataFrame, provinces: DataFrame, below_province: DataFrame | None = None) -> DataFrame:
    """One location member per catalog city, linked to its province by name and,
    where ``below_province`` (see :func:`places_below_province`) has the city, to
    its canton and parish."""
    linked = join_ci_name(cities.select("city_id", "name", "province"), provinces)
    if below_province is None:
        below_province = cities.sparkSession.createDataFrame(
            [], "city_id long, canton_id long, canton string, parish_id long, parish string")
    return (linked.join(below_province, "city_id", "left")
            .select("city_id", "province_id", "canton_id", "parish_id", "province", "canton", "parish",
                    F.col("name").alias("city")))


def load_dim_location(target: DataFrame | None, cities: DataFrame, provinces: DataFrame,
                      below_province: DataFrame | None = None) -> DataFrame:
    """Upsert one member per catalog city (sold to or not) by city id, plus the
    unknown member.  Matched cities are updated in place, NULLs included."""
    base = ensure_unknown_member(target, cities.sparkSession)
    source = location_members(cities, provinces, below_province)
    out = merge_upsert(base, source, ["city_id"],
                       ["province_id", "canton_id", "parish_id", "province", "canton", "parish", "city"],
                       surrogate="location_key", order_by="city_id", small=True)
    return out.select(*schemas.DIM_LOCATION.fieldNames())


# --- fact -----------------------------------------------------------------

def to_every_task(members: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``members`` marked for broadcast unless they, or the stored table ``counted``
    that they come from, have more than ``BROADCAST_ROWS`` rows."""
    return F.broadcast(members) if (counted or members).count() <= BROADCAST_ROWS else members


def order_keys(orders: DataFrame, customers: DataFrame, cities: DataFrame,
               dim_time: DataFrame, dim_location: DataFrame,
               grain: str = "timestamp") -> DataFrame:
    """Per dated order: ``order_id, time_key, month, location_key, discount_pct``, the
    month as 202406.

    The location is the customer's city when the customer exists and the
    city is in the catalog, else the unknown member (key 0).
    """
    d = F.col("order_date")
    if grain == "day":
        d = F.date_trunc("day", d).cast("timestamp_ntz")
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "discount_pct", d.alias("_date"))
    cust = customers.select("customer_id", F.col("city_id").alias("_city"))
    locs = (dim_location.where(F.col("city_id").isNotNull())
            .join(cities.select("city_id"), "city_id", "left_semi")
            .select(F.col("city_id").alias("_loc_city"), "location_key"))
    times = dim_time.select(F.col("date").alias("_date"), "time_key", (F.col("year") * 100 + F.col("month")).alias("month"))
    return (dated
            .join(cust, "customer_id", "left")
            .join(locs, F.col("_city") == F.col("_loc_city"), "left")
            .join(times, "_date")
            .select("order_id", "time_key", "month",
                    F.coalesce(F.col("location_key"), F.lit(0).cast("long")).alias("location_key"),
                    "discount_pct"))


def fact_source(sources: SalesSources, star: Star, grain: str = "timestamp", monthly: bool = False) -> DataFrame:
    """Fact rows before surrogate keys: one per (product, order) with a line
    whose order is dated and whose product exists.

    quantity sums line quantities (NULLs skipped); amount sums the exact net
    line amounts (NULL terms skipped).  ``monthly`` adds the order's ``month``.
    """
    # Copies of a line name the same order, so one shuffle by order serves the
    # de-duplication, the sums and the join.  The discount is per order, so it
    # applies exactly to the summed gross.
    lines = sources.order_lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")
    per_pair = (lines.repartition("order_id").dropDuplicates(["order_id", "line_id"])
                .groupBy("order_id", "product_id")
                .agg(F.sum("quantity").alias("quantity"),
                     F.sum(gross_amount("quantity", "unit_price")).alias("_gross")))
    orders = order_keys(sources.order_headers, sources.customers, sources.cities,
                        star.dim_time, star.dim_location, grain)
    prods = (product_members(sources.products.select("product_id", "description", "unit_price", "category"),
                             star.dim_category)
             .select(F.col("product_id").alias("_pid"), "category_key"))
    return (per_pair.join(orders, "order_id")
            .join(to_every_task(prods, sources.products), F.col("product_id") == F.col("_pid"))
            .select("order_id", "product_id", "time_key", "location_key", "category_key", "quantity",
                    discounted("_gross", "discount_pct").cast(schemas.AMOUNT).alias("amount"),
                    *(["month"] if monthly else [])))


@contextmanager
def merged_by_order(spark: SparkSession) -> Iterator[None]:
    """Let joins on the order and other keys, run inside, use rows that are shuffled or
    stored by order.  Without it both sides would be shuffled again to meet."""
    before = spark.conf.get(_ALL_KEYS)
    spark.conf.set(_ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS, before)


def load_fact_sales(target: DataFrame | None, sources: SalesSources, star: Star,
                    keys: tuple = FACT_KEYS_DEFAULT, grain: str = "timestamp") -> DataFrame:
    """Upsert the fact.  Matched rows take the new quantity, amount and
    category key (and, when matching on order and product only, the new time
    and location); nothing is deleted.  New rows get fact keys above every
    existing one."""
    source = fact_source(sources, star, grain)
    update = ["quantity", "amount", "category_key"]
    if "time_key" not in keys:
        update += ["time_key"]
    if "location_key" not in keys:
        update += ["location_key"]
    out = merge_upsert(target, source.select(*[c for c in schemas.FACT_SALES.fieldNames() if c != "fact_key"]),
                       list(keys), update, surrogate="fact_key",
                       check_source=False, dense=False)
    return out.select(*schemas.FACT_SALES.fieldNames())


def star_empty(spark: SparkSession, name: str) -> DataFrame:
    schema = {"dim_time": schemas.DIM_TIME, "dim_category": schemas.DIM_CATEGORY,
              "dim_product": schemas.DIM_PRODUCT, "dim_location": schemas.DIM_LOCATION,
              "fact_sales": schemas.FACT_SALES}[name]
    return spark.createDataFrame([], schema)


# --- checks and the whole load ---------------------------------------------

FAILING_CHECKS = ("unknown_member", "dates_missing", "fact_empty")


def check_warehouse(orders: DataFrame, star: Star, grain: str = "timestamp") -> DataFrame:
    """Integrity of a loaded star, one row per check with its violations:

    * ``unknown_member``: 1 if location key 0 is missing;
    * ``dates_missing``: distinct non-NULL order dates absent from dim_time;
    * ``undated_orders``: orders with a NULL date (reported, never loaded);
    * ``fact_empty``: 1 if there are orders but no fact rows.

    Each check is a one-row aggregate; together they form one query.
    """
    unknown = star.dim_location.agg(
        F.when(F.count_if(F.col("location_key") == 0) > 0, 0).otherwise(1).cast("long").alias("v"))
    dates = time_members(orders, grain).select("date")
    missing = (dates.join(star.dim_time.select("date"), "date", "left_anti")
               .agg(F.count(F.lit(1)).cast("long").alias("v")))
    order_counts = orders.agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col("order_date").isNull()).cast("long").alias("v"))
    fact_present = star.fact_sales.limit(1).agg(F.count(F.lit(1)).alias("f"))
    # fact_empty = max(has orders - has a fact row, 0), without joining one-row frames.
    has_orders = order_counts.select((F.col("n") > 0).alias("o"))
    rows = [unknown.select(F.lit("unknown_member").alias("check_name"), "v"),
            missing.select(F.lit("dates_missing").alias("check_name"), "v"),
            order_counts.select(F.lit("undated_orders").alias("check_name"), "v"),
            has_orders.select(F.lit("fact_empty").alias("check_name"),
                              F.col("o").cast("long").alias("v"))
            .unionByName(fact_present.select(F.lit("fact_empty").alias("check_name"),
                                             (-F.col("f")).cast("long").alias("v")))
            .groupBy("check_name").agg(F.greatest(F.sum("v"), F.lit(0)).cast("long").alias("v"))]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("check_name", F.col("v").alias("violations"))


def check_star(orders: DataFrame, star: Star, grain: str = "timestamp") -> None:
    """Raise :class:`WarehouseCheckError` if a failing check has violations."""
    problems = [r for r in check_warehouse(orders, star, grain).collect()
                if r["check_name"] in FAILING_CHECKS and r["violations"] > 0]
    if problems:
        raise WarehouseCheckError(
            "star not published: " + ", ".join(f"{r['check_name']}={r['violations']}" for r in problems))


def stage_dimensions(store: TableStore, sources: SalesSources, grain: str = "timestamp") -> tuple[Star, dict[str, str]]:
    """Stage the four dimensions, and read them back so that later steps start from
    written tables.  Returns them and their folders, not yet committed."""
    current, staged = read_star(store), {}

    def stage(df: DataFrame, name: str) -> DataFrame:
        staged[name] = store.stage(df, name)
        return store.spark.read.parquet(staged[name])

    dim_category = stage(load_dim_category(current.dim_category, sources.products), "dim_category")
    return Star(
        stage(load_dim_time(current.dim_time, sources.order_headers, grain), "dim_time"), dim_category,
        stage(load_dim_product(current.dim_product, sources.products, dim_category), "dim_product"),
        stage(load_dim_location(current.dim_location, sources.cities, sources.provinces, sources.below_province),
              "dim_location")), staged


def load_warehouse(store: TableStore, sources: SalesSources,
                   fact_keys: tuple = FACT_KEYS_DEFAULT, grain: str = "timestamp",
                   also_commit: dict[str, DataFrame] | None = None) -> Star:
    """Load (or reload) the whole star from ``sources`` into ``store``.

    The staged star is checked and committed only when no failing check has
    violations; tables in ``also_commit`` (such as a run-log entry) are committed
    with it.  If another load changed the star meanwhile, this one fails.
    """
    before = store.current()
    star, staged = stage_dimensions(store, sources, grain)
    for name, df in (also_commit or {}).items():
        staged[name] = store.stage(df, name)
    with merged_by_order(store.spark):
        staged["fact_sales"] = store.stage(
            load_fact_sales(store.read("fact_sales"), sources, star, fact_keys, grain), "fact_sales", bucket_by="order_id")
    star = star.with_(fact_sales=store.open(staged["fact_sales"]))
    check_star(sources.order_headers, star, grain)
    store.commit(staged, based_on=before)
    return star


# --- reading the star -----------------------------------------------------

def fact_rows(star: Star) -> DataFrame:
    """The fact with its date, category name and location attributes:
    ``product_id, order_id, date, category, city_id, province, city,
    quantity, amount``.

    Dates are many.  They are looked up once per order and then go to its rows, which
    stay in their buckets."""
    dates = (star.fact_sales.select("order_id", "time_key").distinct()
             .join(star.dim_time.select("time_key", "date"), "time_key").repartition("order_id")
             .groupBy("order_id").agg(F.map_from_entries(F.collect_list(F.struct("time_key", "date"))).alias("_dates")))
    cats = star.dim_category.select("category_key", F.col("name").alias("category"))
    locs = star.dim_location.select("location_key", "city_id", "province", "city")
    return (star.fact_sales
            .join(dates, "order_id")
            .where(F.map_contains_key("_dates", F.col("time_key")))
            .withColumn("date", F.try_element_at("_dates", "time_key"))
            .join(cats, "category_key")
            .join(locs, "location_key")
            .select(*schemas.FACT_ROWS.fieldNames()))


def join_star(star: Star, by_time: bool = False) -> DataFrame:
    """Fact rows joined to all four dimensions, with the product description
    and the calendar year and month.  The category is the one named by the
    fact's own category key.

    ``by_time`` shuffles the fact by time key while its rows hold keys and numbers
    only; reports that group by ``time_key`` then need not shuffle the names."""
    fact = star.fact_sales.repartition("time_key") if by_time else star.fact_sales
    prods = to_every_task(star.dim_product.select("product_id", F.col("description").alias("product")))
    times = star.dim_time.select("time_key", "date", "year", "month")
    cats = star.dim_category.select("category_key", F.col("name").alias("category"))
    locs = star.dim_location.select("location_key", "province", "city")
    return (fact
            .join(times, "time_key").join(prods, "product_id")
            .join(cats, "category_key").join(locs, "location_key")
            .select("product_id", "order_id", "time_key", "date", "year", "month", "category", "province",
                    "city", "product", "quantity", "amount"))
