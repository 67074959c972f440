"""Runnable jobs over locations below province.

The folder holds the sales extracts, the hierarchy rows (``province_rows``,
``canton_rows``, ``parish_rows``) and ``city_places``, which gives the canton and
parish code of each catalog city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators import reports
from dimsmith.operators.joins import match_parishes
from dimsmith.plans import warehouse
from dimsmith.plans.catalog_jobs import CITY_CATALOG_BUILD_SQL, HIERARCHY_LEVELS, city_catalog_build, publish_hierarchy
from dimsmith.plans.warehouse_jobs import FACT_ROWS_SQL, build_star, new_store
from dimsmith.sources.extracts import SalesSources, load_sales_sources, read_table
from dimsmith.storage import TableStore


def published_hierarchy(spark: SparkSession, source_dir: str) -> TableStore:
    """A new store with the ``provinces``, ``cantons`` and ``parishes`` of the raw rows."""
    store = new_store(spark, "hierarchy")
    publish_hierarchy(store, *(read_table(spark, source_dir, f"{level}_rows") for level in ("province", "canton", "parish")))
    return store


def sources_with_places(spark: SparkSession, source_dir: str) -> SalesSources:
    """The sales sources with the canton and parish of each city, looked up in a
    freshly published hierarchy."""
    store = published_hierarchy(spark, source_dir)
    places = warehouse.places_below_province(read_table(spark, source_dir, "city_places"), store.read("cantons"),
                                             store.read("parishes"))
    return load_sales_sources(spark, source_dir).with_(below_province=places)


def hierarchy_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension with cantons and parishes, loaded over one without them."""
    sources = sources_with_places(spark, source_dir)
    store = new_store(spark, "dim_location")
    plain = store.save(warehouse.load_dim_location(None, sources.cities, sources.provinces), "dim_location")
    filled = warehouse.load_dim_location(plain, sources.cities, sources.provinces, sources.below_province)
    return store.save(filled, "dim_location").select(
        "location_key", "city_id", "province_id", "canton_id", "parish_id", "province", "canton", "parish", "city")


def sales_by_location_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net amount of a fresh load at every geographic level."""
    sources = sources_with_places(spark, source_dir)
    _, star = build_star(spark, sources)
    return reports.sales_by_location_level(star.fact_sales, star.dim_location, sources.provinces)


def city_parish_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city of a newly built catalog with the parish of the nearest name."""
    store = published_hierarchy(spark, source_dir)
    provinces = store.read("provinces").select("province_id", F.col("name").alias("province"))
    cantons = store.read("cantons").select("canton_id", "province_id", F.col("code").alias("canton_code"),
                                           F.col("name").alias("canton"))
    parishes = store.read("parishes").select("canton_id", F.col("code").alias("parish_code"), F.col("name").alias("parish"))
    return match_parishes(city_catalog_build(spark, source_dir),
                          parishes.join(cantons, "canton_id").join(provinces, "province_id"))


# Canton and parish of each city: the parish is looked up among its canton's.
PLACES_BELOW_PROVINCE = f"""
WITH {HIERARCHY_LEVELS}
SELECT x.city_id, c.id AS canton_id, c.name AS canton, p.id AS parish_id, p.name AS parish
FROM city_places x
JOIN canton_level c ON c.code = regexp_replace(x.canton_code, '^\\s+|\\s+$', '', 'g')
LEFT JOIN parish_level p ON p.parent_id = c.id AND p.code = regexp_replace(x.parish_code, '^\\s+|\\s+$', '', 'g')
"""

# The location members without their surrogate key.
LOCATION_MEMBERS = f"""
SELECT c.city_id, p.province_id, b.canton_id, b.parish_id, trim(c.province) AS province, b.canton, b.parish, c.name AS city
FROM cities c LEFT JOIN ({PLACES_BELOW_PROVINCE}) b ON b.city_id = c.city_id
LEFT JOIN (SELECT upper(name) AS u, min(province_id) AS province_id FROM provinces GROUP BY 1) p
  ON p.u = upper(trim(c.province))
UNION ALL SELECT NULL, NULL, NULL, NULL, 'DESCONOCIDA', NULL, NULL, 'DESCONOCIDA'
"""

SALES_BY_LOCATION_LEVEL_SQL = f"""
WITH placed AS (
  SELECT f.quantity, f.amount, f.city_id, l.city, l.province_id, v.name AS province, l.canton_id, l.canton, l.parish_id, l.parish
  FROM ({FACT_ROWS_SQL}) f JOIN ({LOCATION_MEMBERS}) l ON l.city_id IS NOT DISTINCT FROM f.city_id
  LEFT JOIN provinces v ON v.province_id = l.province_id
), levels AS (
  SELECT 'province' AS level, province_id AS member_id, province AS name, quantity, amount FROM placed
  UNION ALL SELECT 'canton', canton_id, canton, quantity, amount FROM placed
  UNION ALL SELECT 'parish', parish_id, parish, quantity, amount FROM placed
  UNION ALL SELECT 'city', city_id, city, quantity, amount FROM placed
)
SELECT level, member_id, CASE WHEN member_id IS NULL THEN 'DESCONOCIDA' ELSE name END AS name,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DECIMAL(38,6) AS amount
FROM levels GROUP BY 1, 2, 3
"""

# A name in lower case, without accents and with single spaces.
_FOLDED = "trim(regexp_replace(strip_accents(lower({0})), '\\s+', ' ', 'g'))".format

# Each city with the parish of the nearest name, in its province where that has parishes.
CITY_PARISH_MATCH_SQL = f"""
WITH {HIERARCHY_LEVELS},
places AS (
  SELECT {_FOLDED("v.name")} AS folded_province, {_FOLDED("p.name")} AS folded, c.code AS canton_code, c.name AS canton,
         p.code AS parish_code, p.name AS parish
  FROM parish_level p JOIN canton_level c ON c.id = p.parent_id JOIN province_level v ON v.id = c.parent_id
),
city AS (
  SELECT city_id, name, province, {_FOLDED("name")} AS folded, {_FOLDED("province")} AS folded_province
  FROM ({CITY_CATALOG_BUILD_SQL})
),
compared AS (
  SELECT c.city_id, c.name, c.province, p.canton_code, p.canton, p.parish_code, p.parish,
         levenshtein(c.folded, p.folded)::INT AS distance
  FROM city c LEFT JOIN places p ON p.folded_province = c.folded_province
    OR coalesce(c.folded_province NOT IN (SELECT folded_province FROM places), true)
)
SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance, parish_code) = 1
"""
