"""Loads whose surrogate keys are open: the keyed content is compared with
DuckDB over the same tables, and the keys are checked for what they promise
(distinct, positive, stable across a re-load, new keys above old ones).
Key generation and merges are also checked on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.keys import continue_keys, dense_ids, fill_missing_keys
from dimsmith.operators.merge import merge_insert_only, merge_upsert
from dimsmith.operators.reports import sales_by_province, top_product_per_cell
from dimsmith.plans import catalog_jobs, report_jobs, warehouse as wh, warehouse_jobs
from dimsmith.sources.extracts import load_sales_sources
from tests.conftest import assert_same_rows, duck_views, table_dirs

FOLDERS = table_dirs()


def _keys_ok(rows, key: str) -> None:
    keys = [r[key] for r in rows]
    assert all(k is not None and k > 0 for k in keys)
    assert len(set(keys)) == len(keys)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_load_dim_time(spark, folder):
    rows = warehouse_jobs.load_dim_time(spark, folder).collect()
    _keys_ok(rows, "time_key")
    expected = duck_views(folder).execute("""
        SELECT DISTINCT order_date, year(order_date)::INT, month(order_date)::INT,
               quarter(order_date)::INT, rpad(dayname(order_date), 9, ' ')
        FROM order_headers WHERE order_date IS NOT NULL""").fetchall()
    assert_same_rows([(r["date"], r["year"], r["month"], r["quarter"], r["weekday"]) for r in rows],
                     expected, "load_dim_time")


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_load_dim_category(spark, folder):
    rows = warehouse_jobs.load_dim_category(spark, folder).collect()
    _keys_ok(rows, "category_key")
    expected = duck_views(folder).execute("""
        SELECT min(c) FROM (SELECT coalesce(nullif(trim(category), ''), 'SIN CATEGORIA') AS c FROM products)
        GROUP BY upper(c)""").fetchall()
    assert_same_rows([(r["name"],) for r in rows], expected, "load_dim_category")


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_load_dim_location(spark, folder):
    rows = warehouse_jobs.load_dim_location(spark, folder).collect()
    keys = [r["location_key"] for r in rows]
    assert keys.count(0) == 1 and len(set(keys)) == len(keys) and min(keys) == 0
    expected = duck_views(folder).execute("""
        SELECT c.city_id, p.province_id, NULL, NULL, trim(c.province), NULL, NULL, c.name
        FROM cities c LEFT JOIN provinces p ON upper(p.name) = upper(trim(c.province))
        UNION ALL SELECT NULL, NULL, NULL, NULL, 'DESCONOCIDA', NULL, NULL, 'DESCONOCIDA'""").fetchall()
    cols = ["city_id", "province_id", "canton_id", "parish_id", "province", "canton", "parish", "city"]
    assert_same_rows([tuple(r[c] for c in cols) for r in rows], expected, "load_dim_location")


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_load_fact_sales(spark, folder):
    fact = warehouse_jobs.load_fact_sales(spark, folder)
    rows = fact.collect()
    _keys_ok(rows, "fact_key")
    expected = duck_views(folder).execute(
        f"SELECT product_id, order_id, quantity, amount FROM ({warehouse_jobs.FACT_ROWS_SQL})").fetchall()
    assert_same_rows([(r["product_id"], r["order_id"], r["quantity"], r["amount"]) for r in rows],
                     expected, "load_fact_sales")


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_assign_random_city(spark, folder):
    rows = warehouse_jobs.assign_random_city(spark, folder).collect()
    con = duck_views(folder)
    customers = dict(con.execute("SELECT customer_id, city_id FROM customers").fetchall())
    cities = {r[0] for r in con.execute("SELECT city_id FROM cities").fetchall()}
    assert sorted(r["customer_id"] for r in rows) == sorted(customers)
    drawn = [r for r in rows if r["assigned"]]
    for r in rows:
        if customers[r["customer_id"]] is not None:
            assert not r["assigned"] and r["city_id"] == customers[r["customer_id"]]
    assert len(drawn) == sum(1 for v in customers.values() if v is None)
    assert all(r["city_id"] in cities for r in drawn)
    m, n = len(drawn), len(cities)
    counts = {}
    for r in drawn:
        counts[r["city_id"]] = counts.get(r["city_id"], 0) + 1
    mean = m / n
    bound = 5 * mean ** 0.5 + 5
    assert all(abs(counts.get(c, 0) - mean) <= bound for c in cities)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_preview_rows(spark, folder):
    got = catalog_jobs.preview_rows(spark, folder).collect()
    stored = duck_views(folder).execute("SELECT city_id, name, province FROM cities").fetchall()
    assert len(got) == min(10, len(stored))
    assert len({tuple(r) for r in got}) == len(got)
    assert all(tuple(r) in set(stored) for r in got)


def _expected_hierarchy(con) -> list[tuple]:
    """Plain reading of the hierarchy rules over the raw rows."""
    def strip(v):
        return (v or "").strip()

    def keep(rows, parents):
        out, seen = [], set()
        for row in sorted(rows, key=lambda r: (r["code"], r["pos"])):
            if not row["code"] or not row["name"] or (parents is not None and row["parent"] not in parents):
                continue
            if row["code"] in seen:
                continue
            seen.add(row["code"])
            out.append(row)
        return {r["code"]: (i, r) for i, r in enumerate(out, start=1)}

    def rows_of(table, parent_col):
        cols = "pos, code, name" + (f", {parent_col}" if parent_col else "")
        return [{"pos": r[0], "code": strip(r[1]), "name": strip(r[2]),
                 "parent": strip(r[3]) if parent_col else None}
                for r in con.execute(f"SELECT {cols} FROM {table}").fetchall()]

    prov = keep(rows_of("province_rows", None), None)
    cant = keep(rows_of("canton_rows", "province_code"), prov)
    par = keep(rows_of("parish_rows", "canton_code"), cant)
    out = [("province", i, None, c, r["name"]) for c, (i, r) in prov.items()]
    out += [("canton", i, prov[r["parent"]][0], c, r["name"]) for c, (i, r) in cant.items()]
    out += [("parish", i, cant[r["parent"]][0], c, r["name"]) for c, (i, r) in par.items()]
    return out


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_hierarchy_build(spark, folder):
    got = catalog_jobs.hierarchy_build(spark, folder).collect()
    assert_same_rows(got, _expected_hierarchy(duck_views(folder)), "hierarchy_build")


# --- key generation and merges on built rows ------------------------------------

def test_dense_ids_over_many_partitions(spark):
    # Made-up values with ties and NULLs, spread over several partitions.
    values = [(i % 7 if i % 11 else None, i) for i in range(500)]
    df = spark.createDataFrame(values, "v int, i int").repartition(5)
    got = dense_ids(df, [F.col("v").asc_nulls_last(), F.col("i")], id_col="seq", start=10,
                    num_partitions=4).collect()
    order = sorted(values, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert_same_rows([(r["v"], r["i"], r["seq"]) for r in got],
                     [(v, i, 10 + n) for n, (v, i) in enumerate(order)], "dense_ids")


def test_continue_and_fill_keys(spark):
    existing = spark.createDataFrame([(3, "a"), (9, "b")], "k long, name string")
    new = spark.createDataFrame([("d",), ("c",)], "name string")
    got = continue_keys(new, existing, "k", "name").collect()
    assert sorted((r["name"], r["k"]) for r in got) == [("c", 10), ("d", 11)]
    mixed = spark.createDataFrame([(5, "x"), (None, "y"), (2, "z"), (None, "w")], "k long, name string")
    filled = fill_missing_keys(mixed, "k", "name").collect()
    assert sorted((r["name"], r["k"], r["supplied"]) for r in filled) == [
        ("w", 6, False), ("x", 5, True), ("y", 7, False), ("z", 2, True)]


def test_merge_upsert_keeps_keys_and_target_rows(spark):
    target = spark.createDataFrame([(1, 100, "old"), (2, 200, "keep")], "key long, id long, v string")
    source = spark.createDataFrame([(100, None), (300, "new")], "id long, v string")
    got = merge_upsert(target, source, ["id"], ["v"], surrogate="key", order_by="id").collect()
    assert sorted(tuple(r) for r in got) == [(1, 100, None), (2, 200, "keep"), (3, 300, "new")]


def test_merge_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 100, "a")], "key long, id long, v string")
    source = spark.createDataFrame([(100, "x"), (100, "y")], "id long, v string")
    with pytest.raises(Exception, match="repeats key"):
        merge_upsert(target, source, ["id"], ["v"], surrogate="key", order_by="id").collect()


def test_merge_insert_only_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A")], "key long, name string")
    source = spark.createDataFrame([("a",), ("B",)], "name string")
    ci = [lambda side: F.upper(F.col(f"{side}.name"))]
    once = merge_insert_only(target, source, ci, "key", "name", small=True)
    rows = once.collect()
    assert sorted(tuple(r) for r in rows) == [(1, "A"), (2, "B")]
    twice = merge_insert_only(spark.createDataFrame(rows, once.schema), source, ci, "key", "name", small=True)
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "A"), (2, "B")]


def test_dim_time_reload_adds_keys_above_existing(spark):
    first = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 0),), (None,)], "order_date timestamp_ntz")
    dim = wh.load_dim_time(None, first)
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    old = {r["date"]: r["time_key"] for r in dim.collect()}
    later = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 0),), (dt.datetime(2024, 1, 1, 17, 30),)],
                                  "order_date timestamp_ntz")
    rows = wh.load_dim_time(dim, later).collect()
    assert len(rows) == 2
    by_date = {r["date"]: r for r in rows}
    assert by_date[dt.datetime(2024, 1, 1, 9, 0)]["time_key"] == old[dt.datetime(2024, 1, 1, 9, 0)]
    assert by_date[dt.datetime(2024, 1, 1, 17, 30)]["time_key"] > max(old.values())
    assert by_date[dt.datetime(2024, 1, 1, 17, 30)]["weekday"] == "Monday   "
    assert by_date[dt.datetime(2024, 1, 1, 17, 30)]["quarter"] == 1


def test_fact_rows_with_hot_keys_and_nulls(spark):
    """Fact rows on built sources where one product and one order hold most
    lines, with copied lines, NULL quantities, prices and discounts, a
    missing product and an undated order, against a per-line computation."""
    from decimal import Decimal as D

    from dimsmith import schemas
    from dimsmith.sources.extracts import SalesSources

    day = dt.datetime(2024, 3, 5, 10, 0)
    # Made-up rows: order 1 is the large order, product 7 the popular one.
    orders = [(1, 10, None, day, D("12.50")), (2, 11, None, day, None), (3, 99, None, None, D("5.00")),
              (4, 10, None, dt.datetime(2024, 3, 6), D("0.00"))]
    lines = []
    line_id = 1
    for i in range(120):
        lines.append((line_id, 1, 7, i % 5 + 1, D("3.25")))
        line_id += 1
    lines += [(line_id, 1, 8, None, D("9.99")), (line_id + 1, 1, 8, 2, None), (line_id + 2, 2, 7, 4, D("1.10")),
              (line_id + 3, 3, 7, 1, D("2.00")), (line_id + 4, 4, 99, 1, D("1.00")), (line_id + 5, 4, 7, 3, D("0.33"))]
    lines += lines[:10]  # copies of lines already present
    products = [(7, "Hot", D("3.25"), "Hogar"), (8, "Cold", D("9.99"), " hogar ")]
    customers = [(10, None, None, None, None, 100), (11, None, None, None, None, None)]
    cities = [(100, "Villa", "Norte ", None, None, None)]
    provinces = [(1, "01", "NORTE")]
    src = SalesSources(
        order_lines=spark.createDataFrame(lines, schemas.ORDER_LINES).repartition(3),
        order_headers=spark.createDataFrame(orders, schemas.ORDERS),
        products=spark.createDataFrame(products, schemas.PRODUCTS),
        customers=spark.createDataFrame(customers, schemas.CUSTOMERS),
        cities=spark.createDataFrame(cities, schemas.CITIES),
        provinces=spark.createDataFrame(provinces, schemas.PROVINCES))
    dim_time = wh.load_dim_time(None, src.order_headers)
    dim_cat = wh.load_dim_category(None, src.products)
    dim_loc = wh.load_dim_location(None, src.cities, src.provinces)
    star = wh.Star(dim_time, dim_cat, None, dim_loc)
    got = wh.fact_source(src, star).collect()

    times = {r["date"]: r["time_key"] for r in dim_time.collect()}
    locs = {r["city_id"]: r["location_key"] for r in dim_loc.collect()}
    cust_city = {c[0]: c[5] for c in customers}
    expected = {}
    for lid, oid, pid, q, price in {ln[0]: ln for ln in lines}.values():
        order = next(o for o in orders if o[0] == oid)
        if order[3] is None or pid not in (7, 8):
            continue
        key = (oid, pid, times[order[3]], locs.get(cust_city.get(order[1]), 0))
        units, amount = expected.get(key, (None, None))
        if q is not None:
            units = (units or 0) + q
        if q is not None and price is not None:
            net = (D(q) * price * (D(100) - (order[4] or D(0))) * D("0.01")).quantize(D("0.000001"))
            amount = (amount or D(0)) + net
        expected[key] = (units, amount)
    assert len({r["category_key"] for r in got}) == 1
    assert sorted(((r["order_id"], r["product_id"], r["time_key"], r["location_key"]),
                   (r["quantity"], r["amount"])) for r in got) == sorted(expected.items())


def test_reports_list_the_largest_first_and_unknown_totals_last(spark):
    sales = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", None), ("d", 1), ("d", 4)],
                                  "province string, amount int")
    assert [tuple(r) for r in sales_by_province(sales).collect()] == [
        ("d", 5), ("a", 2), ("b", 2), (None, 2), ("c", None)]
    rows = report_jobs.product_sales_for_month(spark, FOLDERS[0]).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=lambda r: (r["units"] is None, -(r["units"] or 0),
                                               r["description"] is None, r["description"] or ""))


def test_sales_are_shuffled_once_by_order_and_once_by_time(spark, capsys):
    """A shuffle by line, or by product and order, would move all sales once more."""
    sources = load_sales_sources(spark, FOLDERS[0])
    _, star = warehouse_jobs.build_star(spark, sources)

    def shuffles(df) -> set[str]:
        capsys.readouterr()
        df.explain()
        keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
        return {re.sub(r"#\d+L?", "", k) for k in keys}

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if orders were too many to broadcast
    try:
        with wh.merged_by_order(spark):
            reload = shuffles(wh.load_fact_sales(star.fact_sales, sources, star, wh.FACT_KEYS_ORDER_PRODUCT))
    finally:
        spark.conf.set(limit, before)
    assert "order_id" in reload
    assert not [k for k in reload if "line_id" in k or ("order_id" in k and "product_id" in k)]
    assert shuffles(top_product_per_cell(wh.join_star(star, by_time=True))) == {"time_key"}
