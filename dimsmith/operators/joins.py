"""Lookups and joins between extracts, catalogs and dimensions.

No join here forces a strategy.  Spark broadcasts a side only when its size
is known to be under ``spark.sql.autoBroadcastJoinThreshold``: from file
statistics when planning, or from the measured shuffle output when adaptive
execution re-plans at run time.  Larger sides join by shuffle, where
adaptive execution splits skewed keys (a hot product or customer).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.functions import UNKNOWN_PLACE, category_member, hashed_pick, space_trim, strip_ws

def lookup_with_fallback(places: DataFrame, lookup: DataFrame, country: str,
                         code_col: str = "province_code", out_col: str = "province") -> DataFrame:
    """Resolve ``<country>.<code>`` through ``lookup(code, name)``.

    An unknown code stays as the raw code; an empty code gives NULL.
    """
    lk = lookup.select(F.col("code").alias("_lk_code"), F.col("name").alias("_lk_name"))
    code = F.col(code_col)
    joined = places.join(lk, F.concat(F.lit(f"{country}."), code) == F.col("_lk_code"), "left")
    resolved = F.when((code.isNull()) | (code == ""), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.col("_lk_name"), code))
    return joined.withColumn(out_col, resolved).drop("_lk_code", "_lk_name")


def province_ids_by_name(provinces: DataFrame) -> DataFrame:
    """One province id per upper-cased province name (the smallest id)."""
    return (provinces.groupBy(F.upper(F.col("name")).alias("_pname"))
            .agg(F.min("province_id").alias("province_id")))


def join_ci_name(cities: DataFrame, provinces: DataFrame) -> DataFrame:
    """Link each city to the province whose name matches its province name,
    ignoring case but not accents.

    The city side is trimmed of spaces (tabs stay); the province side is
    compared as stored.  Adds ``province`` (trimmed) and ``province_id``.
    """
    prov = province_ids_by_name(provinces)
    trimmed = cities.withColumn("province", space_trim("province"))
    return (trimmed.join(prov, F.upper(F.col("province")) == F.col("_pname"), "left")
            .drop("_pname"))


def without_accents(names: pd.Series) -> pd.Series:
    """Lower-cased names without accents and surrounding white space, each inner run of
    white space as one space."""
    letters = names.str.lower().str.normalize("NFD")
    plain = letters.map(lambda name: "".join(c for c in name if unicodedata.category(c) != "Mn"), na_action="ignore")
    return plain.map(lambda name: " ".join(name.split()), na_action="ignore")


def suggest_province_matches(cities: DataFrame, provinces: DataFrame) -> DataFrame:
    """The nearest province for each province name that :func:`join_ci_name` leaves
    unmatched: ``name, cities, province_id, suggestion, distance``.

    Names are compared by edit distance, without regard to case and accents; ties go to
    the smallest id.  Every name gets a suggestion, however far.  Each distinct name
    is compared once with the country's provinces, a list of fixed size."""
    unmatched = join_ci_name(cities.select("city_id", "province"), provinces).where("province_id IS NULL")
    names = (unmatched.groupBy(strip_ws("province").alias("name")).agg(F.count(F.lit(1)).alias("cities"))
             .where("name <> ''"))
    fold = F.pandas_udf(without_accents, "string")
    known = provinces.select("province_id", "name", fold("name").alias("folded")).collect()
    if not known:
        raise ValueError("no provinces to suggest")
    nearest = F.array_min(F.array(*(
        F.struct(F.levenshtein("folded", F.lit(p["folded"])).alias("distance"),
                 F.lit(p["province_id"]).alias("province_id"), F.lit(p["name"]).alias("suggestion")) for p in known)))
    return (names.withColumn("folded", fold("name")).withColumn("nearest", nearest)
            .select("name", "cities", "nearest.province_id", "nearest.suggestion", "nearest.distance"))


def match_parishes(cities: DataFrame, parishes: DataFrame) -> DataFrame:
    """The parish with the nearest name for each city: ``city_id, name, province,
    canton_code, canton, parish_code, parish, distance``.

    ``parishes`` holds ``province, canton_code, canton, parish_code, parish``.  Names are
    compared by edit distance, without regard to case, accents and white space; ties go
    to the smallest code.  A city is compared with the parishes of its province, or with
    all of the country when its province has none or is unknown.  Parishes travel as one
    list per province, so cities are neither multiplied nor grouped."""
    fold = F.pandas_udf(without_accents, "string")
    parish = F.struct(fold("parish").alias("folded"), "parish_code", "parish", "canton_code", "canton").alias("entry")
    # Stored hierarchies are small; the lists are bounded by the country's parishes.
    entries = parishes.select(fold("province").alias("_province"), parish)
    by_province = entries.groupBy("_province").agg(F.collect_list("entry").alias("_near"))
    country = entries.agg(F.collect_list("entry")).scalar()
    compared = (cities.select("city_id", "name", "province", fold("name").alias("_name"), fold("province").alias("_province"))
                .join(by_province, "_province", "left").withColumn("_near", F.coalesce("_near", country)))
    best = F.array_min(F.transform("_near", lambda p: F.struct(
        F.levenshtein(F.col("_name"), p["folded"]).alias("distance"), p["parish_code"].alias("parish_code"),
        p["parish"].alias("parish"), p["canton_code"].alias("canton_code"), p["canton"].alias("canton"))))
    return compared.withColumn("_best", best).select(
        "city_id", "name", "province",
        *(f"_best.{c}" for c in ("canton_code", "canton", "parish_code", "parish", "distance")))


def lookup_scalar_key(df: DataFrame, dim: DataFrame, name_col: str, dim_name: str = "name",
                      dim_key: str = "category_key") -> DataFrame:
    """Add the key of the dimension member whose name equals ``name_col``
    ignoring case.  No match gives NULL; a dimension with two members of one
    upper-cased name is rejected."""
    members = (dim.groupBy(F.upper(F.col(dim_name)).alias("_uname"))
               .agg(F.min(dim_key).alias(dim_key), F.count(F.lit(1)).alias("_members")))
    joined = df.join(members, F.upper(F.col(name_col)) == F.col("_uname"), "left")
    # Checked lazily, inside the job that uses the result.
    check = F.when(F.col("_members") > 1, F.raise_error(
        F.concat(F.lit("dimension has several members named "), F.col("_uname"))))
    return joined.where(check.isNull()).drop("_uname", "_members")


def normalize_category(products: DataFrame, col: str = "category") -> DataFrame:
    """Replace each product's category by its warehouse form: space-trimmed,
    and ``SIN CATEGORIA`` when missing or blank."""
    return products.withColumn(col, category_member(col))


def dedup_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line id.  Rows sharing a line id are copies, so any copy
    may stand for the line; copies collapse map-side before the shuffle."""
    return order_lines.dropDuplicates(["line_id"])


def join_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their order's date and discount and their product's
    category.  Lines whose order is missing or undated, or whose product is
    missing, drop out."""
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.col("order_date").alias("date"), "discount_pct")
    prods = products.select("product_id", "category")
    return (dedup_lines(lines)
            .join(dated, "order_id")
            .join(prods, "product_id")
            .select("line_id", "order_id", "product_id", "date", "quantity", "unit_price",
                    "discount_pct", "category"))


def resolve_location(orders: DataFrame, customers: DataFrame, cities: DataFrame,
                     unknown: str = UNKNOWN_PLACE) -> DataFrame:
    """Each order's city through its customer, or the unknown location.

    Returns the order columns plus ``city_id``, ``province`` (space-trimmed),
    ``city`` and ``unknown``.
    """
    cust = customers.select("customer_id", F.col("city_id").alias("_cust_city"))
    cat = cities.select(F.col("city_id").alias("_cat_city"),
                        space_trim("province").alias("_prov"),
                        F.col("name").alias("_city"))
    j = (orders.join(cust, "customer_id", "left")
         .join(cat, F.col("_cust_city") == F.col("_cat_city"), "left"))
    known = F.col("_cat_city").isNotNull()
    return (j.withColumn("city_id", F.col("_cat_city"))
            .withColumn("province", F.when(known, F.col("_prov")).otherwise(F.lit(unknown)))
            .withColumn("city", F.when(known, F.col("_city")).otherwise(F.lit(unknown)))
            .withColumn("unknown", ~known)
            .drop("_cust_city", "_cat_city", "_prov", "_city"))


def resolve_parent_key(children: DataFrame, parents: DataFrame, parent_code: str,
                       parent_key: str, parents_code: str = "code") -> tuple[DataFrame, DataFrame]:
    """Swap a child's parent code for the parent's key.

    Returns ``(matched, rejects)``: matched children carry ``parent_key``;
    rejects are the children whose parent code is blank, NULL or unknown.
    """
    par = parents.select(F.col(parents_code).alias("_pcode"), F.col(parent_key))
    joined = children.join(par, F.col(parent_code) == F.col("_pcode"), "left")
    matched = joined.where(F.col("_pcode").isNotNull()).drop("_pcode")
    rejects = (joined.where(F.col("_pcode").isNull()).drop("_pcode", parent_key)
               .withColumn("reason", F.lit("unknown parent code")))
    return matched, rejects


def snapshot_unit_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Copy each product's current unit price onto the lines; a line naming an
    unknown product fails the job."""
    prods = products.select(F.col("product_id").alias("_pid"), "unit_price",
                            F.lit(True).alias("_known"))
    joined = lines.drop("unit_price").join(prods, F.col("product_id") == F.col("_pid"), "left")
    checked = F.when(F.col("_known").isNull(),
                     F.raise_error(F.concat(F.lit("unknown product "), F.col("product_id").cast("string"))))
    return (joined.withColumn("_check", checked).where(F.col("_check").isNull())
            .drop("_pid", "_known", "_check"))


def assign_random_city(customers: DataFrame, cities: DataFrame, seed: int) -> DataFrame:
    """Give each customer without a city a uniformly random catalog city
    (with replacement).  Adds ``assigned``.  Fails when a draw is needed and
    there are no cities.

    ``rand`` depends on the partitioning, so store the result before reusing it.
    """
    numbered = _numbered_cities(cities)
    n = numbered.count()
    need = customers.where(F.col("city_id").isNull())
    if n == 0:
        if not need.isEmpty():
            raise ValueError("no cities to assign from")
        return customers.withColumn("assigned", F.lit(False))
    pick = (F.floor(F.rand(seed) * F.lit(n)) + F.lit(1)).cast("long")
    return _fill_city(customers, numbered, pick)


def assign_hashed_city(customers: DataFrame, cities: DataFrame, seed: int) -> DataFrame:
    """Give each customer without a city a reproducible catalog city: number
    the cities 1..n by id and pick ``1 + md5-hash('<seed>:<id>') mod n``.
    Adds ``assigned``.  Fails when a pick is needed and there are no cities."""
    numbered = _numbered_cities(cities)
    n = numbered.count()
    need = customers.where(F.col("city_id").isNull())
    if n == 0:
        if not need.isEmpty():
            raise ValueError("no cities to assign from")
        return customers.withColumn("assigned", F.lit(False))
    return _fill_city(customers, numbered, hashed_pick(seed, F.col("customer_id"), n))


def _numbered_cities(cities: DataFrame) -> DataFrame:
    from dimsmith.operators.keys import dense_ids
    return dense_ids(cities.select("city_id"), "city_id", id_col="_city_no", small=True)


def _fill_city(customers: DataFrame, numbered: DataFrame, pick) -> DataFrame:
    cols = customers.columns
    picked = customers.withColumn("_pick", F.when(F.col("city_id").isNull(), pick))
    lk = numbered.select(F.col("_city_no"), F.col("city_id").alias("_new_city"))
    joined = picked.join(lk, F.col("_pick") == F.col("_city_no"), "left")
    return joined.select(
        *[(F.coalesce(F.col("city_id"), F.col("_new_city")).alias("city_id") if c == "city_id"
           else F.col(c)) for c in cols],
        F.col("_pick").isNotNull().alias("assigned"))


def customers_with_city(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers whose city id names a catalog city, with the city's name."""
    cat = cities.select("city_id", F.col("name").alias("city"))
    return customers.join(cat, "city_id").select("customer_id", "first_name", "city")


def unreferenced_cities(cities: DataFrame, customers: DataFrame) -> DataFrame:
    """Catalog cities that no customer refers to yet."""
    refs = customers.select("city_id").where(F.col("city_id").isNotNull()).distinct()
    return cities.join(refs, "city_id", "left_anti").select("city_id", "name")
