"""Changes between versions of a table, reports that follow them, and resumed runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimsmith.operators.changes import changed_rows, renewed_top_products
from dimsmith.operators.joins import suggest_province_matches
from dimsmith.operators.reports import top_product_per_cell
from dimsmith.plans.warehouse import join_star
from dimsmith.plans.warehouse_jobs import build_star
from dimsmith.session import scratch_path
from dimsmith.sources.extracts import load_sales_sources
from dimsmith.storage import TableStore
from tests.conftest import rows_of, shuffle_keys, table_dirs

SALES = "product_id long, order_id long, date timestamp_ntz, category string, province string, city string, " \
        "product string, quantity long"


def sale(product: int, order: int, day: int, city: str | None, quantity: int | None) -> tuple:
    return product, order, dt.datetime(2024, 1, day), "C", None, city, f"p{product}", quantity


def test_changes_lead_from_the_old_version_to_the_new_one(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, None, 3), (4, "d", 4)], "id long, name string, n int")
    new = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, 3), (5, None, None)], old.schema)
    changes = changed_rows(old, new, ["id"])
    assert sorted((r["id"], r["change"]) for r in changes.collect()) == [(2, "changed"), (4, "removed"), (5, "added")]
    followed = old.join(changes, "id", "left_anti").union(changes.where("new IS NOT NULL").select("id", "new.*"))
    assert rows_of(followed.collect()) == rows_of(new.collect())
    assert changed_rows(new, new, ["id"]).isEmpty()


def test_best_sellers_are_renewed_where_sales_changed(spark):
    states = [[sale(1, 1, 1, "A", 5), sale(2, 2, 1, "A", 4), sale(1, 3, 2, None, 1), sale(1, 4, 3, "B", None)],
              [sale(1, 1, 1, "A", 5), sale(2, 2, 1, "A", 6), sale(1, 3, 2, None, 1), sale(1, 4, 4, "B", None)],
              [sale(1, 1, 1, "A", 5), sale(2, 2, 1, "A", 6), sale(1, 3, 2, None, 1), sale(1, 4, 3, "B", None)]]
    store, stored, old = TableStore(spark, scratch_path(spark, "report")), None, None
    for load, rows in enumerate(states, start=1):
        new = spark.createDataFrame(rows, SALES)
        stored, old = store.save(renewed_top_products(stored, old, new, load), "top"), new
        assert rows_of(stored.drop("changed_by").collect()) == rows_of(top_product_per_cell(new).collect())
    # One cell got another winner, one never changed, one vanished and came back.
    assert {r["date"].day: r["changed_by"] for r in stored.collect()} == {1: 2, 2: 1, 3: 3}


def test_versions_are_compared_where_their_best_sellers_are_chosen(spark):
    """Matching the sales one by one would shuffle both versions once more, names and all."""
    _, star = build_star(spark, load_sales_sources(spark, table_dirs()[0]))
    old, new = (join_star(star.with_(fact_sales=star.fact_sales.where(some)), by_time=True) for some in ("order_id % 7 <> 0", "true"))
    stored = top_product_per_cell(old).withColumn("changed_by", F.lit(1))
    keys = shuffle_keys(renewed_top_products(stored, old, new, 2))
    assert "time_key" in keys and not [k for k in keys if "order_id" in k]


def test_nearest_province_ignores_case_and_accents(spark):
    provinces = spark.createDataFrame([(1, "Résara"), (2, "Ñanto"), (3, "Nanto")], "province_id long, name string")
    cities = spark.createDataFrame([(1, "resara"), (2, "\tRESARA "), (3, "NANTO"), (4, "ñánta"), (5, None), (6, " ")],
                                   "city_id long, province string")
    found = suggest_province_matches(cities, provinces).collect()
    assert sorted(map(tuple, found)) == [("RESARA", 1, 1, "Résara", 0), ("resara", 1, 1, "Résara", 0),
                                         ("ñánta", 1, 2, "Ñanto", 1)]
