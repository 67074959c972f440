"""Product versions, nearby cities, parishes by name and baskets on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from dimsmith.operators.analysis import bought_together, nearby_cities, placed_cities
from dimsmith.operators.joins import match_parishes
from dimsmith.plans.product_history import load_product_history, sales_by_product_version
from dimsmith.plans.warehouse_jobs import new_store

PRODUCTS = "product_id long, unit_price decimal(10,2), category string"


def _versions(history):
    rows = history.select("product_id", "version", "valid_from", "valid_to", "unit_price", "category").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[:2])


def test_product_history(spark):
    store = new_store(spark, "history")

    def load(day, *rows):
        return load_product_history(store, spark.createDataFrame(
            [(p, None if price is None else Decimal(price), category) for p, price, category in rows], PRODUCTS), day)

    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    load(first, (1, "1.00", "té"), (2, None, None), (3, "3.00", "pan"))
    keys = {r["product_id"]: r["version_key"] for r in store.read("dim_product_history").collect()}
    # Case, padding and a blank category are no change; product 3 is missing, 4 is new.
    history = load(second, (1, "1.50", " TÉ"), (2, None, "  "), (4, "4.00", "pan"))
    february = dt.datetime(2024, 2, 1)
    expected = [(1, 1, None, february, Decimal("1.00"), "TÉ"), (1, 2, february, None, Decimal("1.50"), "TÉ"),
                (2, 1, None, None, None, "SIN CATEGORIA"), (3, 1, None, None, Decimal("3.00"), "PAN"),
                (4, 1, None, None, Decimal("4.00"), "PAN")]
    assert _versions(history) == expected
    rows = history.collect()
    assert {r["product_id"]: r["version_key"] for r in rows if r["version"] == 1 and r["product_id"] < 4} == keys
    assert len({r["version_key"] for r in rows}) == len(rows)
    same = load(second, (1, "1.50", "té"), (2, None, None), (4, "4.00", "pan"))
    assert sorted(same.collect()) == sorted(rows)
    # A correction on the same day, then an old load.
    corrected = load(second, (1, "1.60", "té"))
    assert _versions(corrected)[1] == (1, 2, february, None, Decimal("1.60"), "TÉ")
    assert len(_versions(load(third, (1, "1.00", "té")))) == 6
    with pytest.raises(ValueError, match="older than the history"):
        load(second, (1, "9.00", "té"))
    with pytest.raises(Exception, match="repeats key"):
        load(third, (1, "1.00", "té"), (1, "2.00", "té"))

    times = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 23)), (2, february), (3, dt.datetime(2024, 3, 1))],
                                  "time_key long, date timestamp_ntz")
    fact = spark.createDataFrame([(1, 1, 5, None), (1, 2, None, Decimal(7)), (1, 2, 2, Decimal(1)), (1, 3, 9, Decimal(2))],
                                 "product_id long, time_key long, quantity long, amount decimal(38,6)")
    sales = sales_by_product_version(fact, times, store.read("dim_product_history")).collect()
    assert {(r["product_id"], r["version"]): (r["quantity"], r["amount"]) for r in sales} == {
        (1, 1): (5, None), (1, 2): (2, Decimal(8)), (1, 3): (9, Decimal(2)),
        (2, 1): (None, None), (3, 1): (None, None), (4, 1): (None, None)}


def test_nearby_cities_equal_all_distances(spark):
    rng = random.Random(5)
    points = [(90.0, 0.0), (89.8, 170.0), (89.7, -20.0), (0.0, 180.0), (0.1, -179.9), (0.0, -180.0), (-90.0, 5.0)]
    points += [(rng.uniform(-2, 2), rng.uniform(-2, 2)) for _ in range(150)]
    rows = [(i, "x", *p) for i, p in enumerate(points)]
    odd = [(900, "x", None, 1.0), (901, "x", 91.0, 0.0), (902, "x", 0.0, 181.0)]
    cities = spark.createDataFrame(rows + odd, "city_id long, name string, latitude double, longitude double")
    found = {tuple(r) for r in nearby_cities(placed_cities(cities), 50.0).collect()}

    def place(latitude, longitude):
        lat, lon = math.radians(latitude), math.radians(longitude)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    expected = {(i, j) for i, a in enumerate(points) for j, b in enumerate(points)
                if 2 * 6371 * math.asin(math.dist(place(*a), place(*b)) / 2) <= 50}
    assert found == expected
    assert {(0, 1), (3, 5), (3, 4), (1, 1)} <= found


def test_match_parishes(spark):
    parishes = spark.createDataFrame(
        [("Ávila", "01", "Norte", "0101", "San José"), ("Ávila", "01", "Norte", "0102", "El  Río"),
         ("Zamora", "02", "Sur", "0201", "San Jose"), ("Zamora", "02", "Sur", "0200", "SAN JOSÉ")],
        "province string, canton_code string, canton string, parish_code string, parish string")
    cities = spark.createDataFrame(
        [(1, " san  JOSE", "avila"), (2, "El Rio", "Zamora"), (3, "El Rio", None), (4, "san jose", "nowhere"), (5, "", "AVILA")],
        "city_id long, name string, province string")
    found = {r["city_id"]: (r["parish_code"], r["distance"]) for r in match_parishes(cities, parishes).collect()}
    assert found == {1: ("0101", 0), 2: ("0200", 7), 3: ("0102", 0), 4: ("0101", 0), 5: ("0102", 6)}
    none = match_parishes(cities, parishes.limit(0)).collect()
    assert [(r["parish"], r["canton"], r["distance"]) for r in none] == [(None, None, None)] * 5


def test_bought_together(spark):
    baskets = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (4, 9)], "order_id long, product_id long")
    found = sorted(tuple(r) for r in bought_together(baskets).collect())
    assert found == [(1, 2, 2, 3, 2, 8 / 6), (1, 3, 1, 3, 1, 4 / 3), (2, 3, 1, 2, 1, 2.0)]
    assert bought_together(baskets.limit(0)).count() == 0
