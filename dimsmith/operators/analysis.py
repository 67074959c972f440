"""Analyses over sold baskets and places: products sold together, sales around a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.schemas import AMOUNT

EARTH_RADIUS_KM = 6371.0


def order_baskets(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each product of each dated order once: ``order_id, product_id``.  Lines without
    a dated order or a known product count for nothing."""
    dated = orders.where("order_date IS NOT NULL").select("order_id")
    return (lines.select("order_id", "product_id").distinct()
            .join(dated, "order_id", "left_semi").join(products, "product_id", "left_semi"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with the number of baskets holding
    both and each, and the lift: how much more often than chance they meet.

    ``baskets`` holds distinct ``order_id, product_id`` and is read several times, so
    pass a stored table.  Pairs are formed by a join on the order, which adaptive
    execution splits for very large orders, and are summed before they are shuffled,
    so a product in a large part of all orders gathers in no task."""
    total = baskets.select("order_id").distinct().count()
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    both = (a.join(b, "order_id").where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    lift = (F.col("orders_both").cast("double") * F.lit(float(total))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return (both.join(single.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the structs ``a`` and ``b`` of ``latitude`` and
    ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude"))
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def placed_cities(cities: DataFrame) -> DataFrame:
    """``city_id, name`` and ``point`` of the cities with valid coordinates."""
    valid = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    point = F.struct(F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    return cities.where(valid).select("city_id", "name", point.alias("point"))


def nearby_cities(placed: DataFrame, km: float) -> DataFrame:
    """``city_id`` and ``near_id`` of all pairs at most ``km`` apart, each city with
    itself included.

    Space is cut into cubes with edges of ``km``.  Two points of the sphere are never
    farther apart in space than along its surface, so the partners of a city lie in its
    own cube or the 26 around it, also at the poles and across the date line.  That
    makes the search a join on the cube."""
    lat, lon = F.radians("point.latitude"), F.radians("point.longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubed = placed.select("city_id", "point", *(
        F.floor(value * EARTH_RADIUS_KM / km).alias(axis) for axis, value in axes.items()))
    around = cubed.select(F.col("city_id").alias("near_id"), F.col("point").alias("near"), "x", "y", "z")
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    return (cubed.join(around, list(axes)).where(distance_km("point", "near") <= km).select("city_id", "near_id"))


def sales_around_city(fact: DataFrame, dim_location: DataFrame, cities: DataFrame, km: float = 50.0) -> DataFrame:
    """Units and net amount sold within ``km`` of each city with coordinates, and the
    number of such cities there, itself included.  NULLs are skipped; without any sale
    the sums are NULL.  The fact is summed per location before it meets the pairs."""
    placed = placed_cities(cities)
    sold = (fact.groupBy("location_key").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
            .join(dim_location.where("city_id IS NOT NULL").select("location_key", F.col("city_id").alias("near_id")),
                  "location_key"))
    sums = (nearby_cities(placed, km).join(sold, "near_id", "left").groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("cities_near"), F.sum("quantity").alias("quantity"),
                 F.sum("amount").cast(AMOUNT).alias("amount")))
    return (placed.join(sums, "city_id")
            .select("city_id", F.col("name").alias("city"), "cities_near", "quantity", "amount"))
