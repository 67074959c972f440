"""Runnable catalog jobs over a folder of raw-catalog tables.

The folder holds ``gazetteer_lines`` (raw gazetteer text lines with file and
line number), ``admin_code_lines`` (the province-code lookup file),
``sql_dumps`` (whole hierarchy dump files), the hierarchy CSV rows
(``province_rows``, ``canton_rows``, ``parish_rows``), ``cities`` and
``provinces``.  Each ``*_SQL`` constant states in SQL what the job beside it
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.functions import space_trim
from dimsmith.operators.clean import (
    city_dedup_key,
    dedup_keep_first as _dedup_keep_first,
    distinct_members as _distinct_members,
    filter_populated_places as _filter_populated_places,
    filter_valid_rows as _filter_valid_rows,
    parse_coordinates as _parse_coordinates,
    strip_values,
)
from dimsmith.operators.joins import join_ci_name as _join_ci_name
from dimsmith.operators.joins import resolve_parent_key as _resolve_parent_key
from dimsmith.operators.joins import suggest_province_matches as _suggest_province_matches
from dimsmith.plans import catalog
from dimsmith.plans.warehouse import ensure_unknown_member as _ensure_unknown_member
from dimsmith.session import scratch_path
from dimsmith.sources import text as txt
from dimsmith.sources.extracts import read_table
from dimsmith.sources.sinks import (
    CITY_CSV_HEADER,
    CITY_SQL_COLUMNS,
    CITY_SQL_TABLE,
    sink_csv as _sink_csv,
    sink_sql_inserts as _sink_sql_inserts,
)
from dimsmith.storage import TableStore

# Expected tuple arity of each dump level.
DUMP_ARITY = {"provinces": 2, "cantons": 3, "parishes": 3}
# File names of the three hierarchy dumps.
PROVINCE_DUMP, CANTON_DUMP, PARISH_DUMP = "dump_provincias.sql", "dump_cantones.sql", "dump_parroquias.sql"
# File names and headers of the exported hierarchy CSV files.
HIERARCHY_CSV = {
    "province": ("provincias.csv", ["CODIGO", "NOMBRE"]),
    "canton": ("cantones.csv", ["CODIGO", "PROVINCIA_CODIGO", "NOMBRE"]),
    "parish": ("parroquias.csv", ["CODIGO", "CANTON_CODIGO", "NOMBRE"]),
}
# Names of their columns in the raw rows of a hierarchy.
CSV_COLUMNS = {"CODIGO": "code", "PROVINCIA_CODIGO": "province_code", "CANTON_CODIGO": "canton_code", "NOMBRE": "name"}


def _gaz(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "gazetteer_lines")


def _codes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "admin_code_lines")


def scan_gazetteer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gazetteer lines split into fields, short lines dropped."""
    return txt.scan_gazetteer(_gaz(spark, source_dir))


def scan_code_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The province-code lookup as a code-to-name map (last line wins)."""
    return txt.scan_code_lookup(_codes(spark, source_dir)).select("code", "name")


def dedup_keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup codes with their last name, at their first line number."""
    return txt.scan_code_lookup(_codes(spark, source_dir)).select("code", "name", "pos")


def filter_populated_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populated-place lines projected to the fields the catalog needs."""
    return _filter_populated_places(txt.scan_gazetteer(_gaz(spark, source_dir)))


def parse_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latitude and longitude of every full gazetteer line, both NULL when
    either does not parse."""
    g = txt.scan_gazetteer(_gaz(spark, source_dir)).select(
        "file_name", "line_no", F.col("fields")[4].alias("lat"), F.col("fields")[5].alias("lon"))
    return _parse_coordinates(g, "lat", "lon").select("file_name", "line_no", "latitude", "longitude")


def lookup_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each populated place's province name, or its raw code when unknown."""
    places = catalog.populated_places(_gaz(spark, source_dir), _codes(spark, source_dir))
    return places.select("file_name", "line_no", "province_code", "province")


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first populated place per lower-cased name and province."""
    places = catalog.populated_places(_gaz(spark, source_dir), _codes(spark, source_dir))
    first = _dedup_keep_first(places, city_dedup_key(), ["file_name", "line_no"])
    return first.select("file_name", "line_no", "name", "province")


def city_catalog_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the numbered city catalog, export it as CSV and SQL, and replace
    the stored catalog with it."""
    cities = catalog.build_city_catalog(_gaz(spark, source_dir), _codes(spark, source_dir))
    out = scratch_path(spark, "city-catalog")
    store = TableStore(spark, out)
    stored = store.save(cities, "cities")
    _sink_csv(stored, f"{out}/export/ciudades_csv", CITY_CSV_HEADER)
    _sink_sql_inserts(stored, CITY_SQL_TABLE, CITY_SQL_COLUMNS, "city_id", f"{out}/export/ciudades_sql")
    return stored


def load_zip_lines(store: TableStore, path: str) -> DataFrame:
    """Store what all archives hold as ``zip_rows``, and those without a text
    member as ``zip_errors``.  Returns the numbered text lines."""
    read = store.save(txt.scan_zip_text(store.spark, path), "zip_rows")
    store.save(read.where("error IS NOT NULL").select("archive", "error"), "zip_errors")
    return read.where("error IS NULL").drop("error")


def load_dump_values(store: TableStore, dumps: DataFrame) -> DataFrame:
    """Store the dumps' value tuples as ``dump_values``, and the dumps without
    a VALUES clause as ``dump_errors``."""
    store.commit({"dump_values": store.stage(txt.scan_sql_values(dumps, DUMP_ARITY), "dump_values"),
                  "dump_errors": store.stage(txt.dumps_without_values(dumps), "dump_errors")})
    return store.read("dump_values")


def scan_sql_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value tuples of every SQL dump as text fields."""
    return load_dump_values(TableStore(spark, scratch_path(spark, "dumps")), read_table(spark, source_dir, "sql_dumps"))


def dump_tuples(dumps: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Value tuples of the province, canton and parish dump."""
    rows = txt.scan_sql_values(dumps, DUMP_ARITY)
    return tuple(rows.where(F.col("file_name") == name) for name in (PROVINCE_DUMP, CANTON_DUMP, PARISH_DUMP))


def hierarchy_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positional canton and parish codes derived from the dumps."""
    _, cantons, parishes = dump_tuples(read_table(spark, source_dir, "sql_dumps"))
    return catalog.hierarchy_codes(cantons, parishes)


def hierarchy_from_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded hierarchy rows from the dumps, also written as the three
    hierarchy CSV files."""
    rows = catalog.hierarchy_from_dumps(*dump_tuples(read_table(spark, source_dir, "sql_dumps")))
    out = scratch_path(spark, "hierarchy-csv")
    stored = TableStore(spark, out).save(rows, "hierarchy_rows")
    for level, (file_name, header) in HIERARCHY_CSV.items():
        cols = ["code", "name"] if level == "province" else ["code", "parent_code", "name"]
        _sink_csv(stored.where(F.col("level") == level).orderBy("seq").select(*cols),
                  f"{out}/{file_name}", header, single_file=True)
    return stored


def publish_hierarchy(store: TableStore, province_rows: DataFrame, canton_rows: DataFrame,
                      parish_rows: DataFrame) -> DataFrame:
    """Write keyed province, canton and parish tables that replace the previous
    hierarchy together, and the rejected rows with their reason.  Returns the
    three levels as one table."""
    provinces, cantons, parishes, rejects = catalog.build_hierarchy(province_rows, canton_rows, parish_rows)
    tables = {"provinces": provinces.drop("pos"), "cantons": cantons.drop("pos"), "parishes": parishes.drop("pos"),
              "hierarchy_rejects": rejects}
    store.commit({name: store.stage(rows, name) for name, rows in tables.items()})
    return catalog.hierarchy_rows(store.read("provinces"), store.read("cantons"), store.read("parishes"))


def hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed province, canton and parish tables from the raw CSV rows."""
    return publish_hierarchy(TableStore(spark, scratch_path(spark, "hierarchy")),
                             *(read_table(spark, source_dir, f"{level}_rows") for level in ("province", "canton", "parish")))


def load_hierarchy_csv(store: TableStore, folder: str) -> DataFrame:
    """Publish the hierarchy from its three CSV files (see ``HIERARCHY_CSV``)."""
    rows = []
    for file_name, header in HIERARCHY_CSV.values():
        found = txt.scan_csv_checked(store.spark, f"{folder}/{file_name}", header)
        rows.append(found.select(F.col("row_no").alias("pos"), *(F.col(c.lower()).alias(CSV_COLUMNS[c]) for c in header)))
    return publish_hierarchy(store, *rows)


def load_canton_parents(store: TableStore, cantons: DataFrame, provinces: DataFrame) -> DataFrame:
    """Store the cantons with their province's id as ``canton_parents``, and
    those whose province code matches no province as ``canton_rejects``."""
    rows = strip_values(cantons, ["code", "province_code", "name"])
    matched, rejects = _resolve_parent_key(rows, provinces, "province_code", "province_id")
    store.commit({
        "canton_parents": store.stage(matched.select("pos", "code", "name", "province_id"), "canton_parents"),
        "canton_rejects": store.stage(rejects.select("pos", "code", "province_code", "name", "reason"),
                                      "canton_rejects")})
    return store.read("canton_parents")


def resolve_parent_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cantons with their province id; orphans are listed in a table of their own."""
    return load_canton_parents(TableStore(spark, scratch_path(spark, "cantons")),
                               read_table(spark, source_dir, "canton_rows"), read_table(spark, source_dir, "provinces"))


def filter_valid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parish rows that have both a code and a name, values stripped."""
    rows = strip_values(read_table(spark, source_dir, "parish_rows"), ["code", "canton_code", "name"])
    return _filter_valid_rows(rows, ["code", "name"]).select("pos", "code", "canton_code", "name")


def join_ci_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog city linked to a province by name, ignoring case but not
    accents."""
    linked = _join_ci_name(read_table(spark, source_dir, "cities"), read_table(spark, source_dir, "provinces"))
    return linked.select("city_id", "province", "province_id")


def suggest_province_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest province for each province name of the catalog that matches none."""
    return _suggest_province_matches(read_table(spark, source_dir, "cities"), read_table(spark, source_dir, "provinces"))


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (province, city) location members of the city catalog."""
    cities = read_table(spark, source_dir, "cities")
    return _distinct_members(cities, [space_trim("province").alias("province"), F.col("name").alias("city")])


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """A handful of catalog rows for inspection."""
    return read_table(spark, source_dir, "cities").select("city_id", "name", "province").limit(n)


def ensure_unknown_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """A location dimension over the catalog with the unknown member added
    (applying the step twice adds it once)."""
    cities = read_table(spark, source_dir, "cities")
    dim = cities.select(F.col("city_id").alias("location_key"), F.lit(None).cast("long").alias("province_id"),
                        F.lit(None).cast("long").alias("canton_id"), F.lit(None).cast("long").alias("parish_id"),
                        "city_id", "province", F.lit(None).cast("string").alias("canton"),
                        F.lit(None).cast("string").alias("parish"), F.col("name").alias("city"))
    once = _ensure_unknown_member(dim)
    twice = _ensure_unknown_member(once)
    return twice.select("location_key", "city_id", "province", "city")


def sink_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the city catalog as CSV and read the files back as text."""
    cities = read_table(spark, source_dir, "cities")
    out = scratch_path(spark, "cities-csv")
    _sink_csv(cities, out, CITY_CSV_HEADER)
    schema = ", ".join(f"{h} string" for h in CITY_CSV_HEADER)
    back = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", None).csv(out))
    return back.select(*[F.coalesce(F.col(h), F.lit("")).alias(h) for h in CITY_CSV_HEADER])


def sink_sql_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the city catalog as an SQL insert script; returns the
    statements."""
    cities = read_table(spark, source_dir, "cities")
    return _sink_sql_inserts(cities.select("city_id", "name", "province", "latitude", "longitude", "time_zone"),
                             CITY_SQL_TABLE, CITY_SQL_COLUMNS, "city_id", scratch_path(spark, "cities-sql"))


# --- SQL statements of what the jobs return -------------------------------

# Gazetteer lines stripped and split on tab, at least 19 fields.
_GAZ_FIELDS = """
  SELECT file_name, line_no,
         string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), chr(9)) AS fields
  FROM gazetteer_lines
"""

SCAN_GAZETTEER_SQL = f"SELECT * FROM ({_GAZ_FIELDS}) WHERE len(fields) >= 19"

# Populated places with stripped name, code and time zone.
FILTER_POPULATED_PLACES_SQL = f"""
SELECT file_name, line_no,
       regexp_replace(fields[2], '^\\s+|\\s+$', '', 'g') AS name,
       fields[5] AS latitude_text, fields[6] AS longitude_text,
       regexp_replace(fields[11], '^\\s+|\\s+$', '', 'g') AS province_code,
       nullif(regexp_replace(fields[18], '^\\s+|\\s+$', '', 'g'), '') AS time_zone
FROM ({SCAN_GAZETTEER_SQL}) WHERE fields[7] = 'P'
"""

_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

PARSE_COORDINATES_SQL = f"""
WITH p AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_matches(trim(fields[5]), {_NUM}) THEN TRY_CAST(trim(fields[5]) AS DOUBLE) END AS la,
    CASE WHEN regexp_matches(trim(fields[6]), {_NUM}) THEN TRY_CAST(trim(fields[6]) AS DOUBLE) END AS lo
  FROM ({SCAN_GAZETTEER_SQL})
)
SELECT file_name, line_no,
       CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN la END AS latitude,
       CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN lo END AS longitude
FROM p
"""

# Lookup code -> last name, first position.
SCAN_CODE_LOOKUP_FULL_SQL = """
WITH f AS (
  SELECT line_no, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), chr(9)) AS f
  FROM admin_code_lines
)
SELECT f[1] AS code, arg_max(f[2], line_no) AS name, min(line_no) AS pos
FROM f WHERE len(f) >= 2 GROUP BY f[1]
"""
SCAN_CODE_LOOKUP_SQL = f"SELECT code, name FROM ({SCAN_CODE_LOOKUP_FULL_SQL})"
DEDUP_KEEP_LAST_SQL = SCAN_CODE_LOOKUP_FULL_SQL

LOOKUP_WITH_FALLBACK_SQL = f"""
SELECT p.file_name, p.line_no, p.province_code,
       CASE WHEN p.province_code = '' THEN NULL ELSE coalesce(l.name, p.province_code) END AS province
FROM ({FILTER_POPULATED_PLACES_SQL}) p
LEFT JOIN ({SCAN_CODE_LOOKUP_SQL}) l ON l.code = 'QZ.' || p.province_code
"""

_PLACES_SQL = f"""
SELECT p.file_name, p.line_no, p.name,
       CASE WHEN p.province_code = '' THEN NULL ELSE coalesce(l.name, p.province_code) END AS province,
       c.latitude, c.longitude, p.time_zone
FROM ({FILTER_POPULATED_PLACES_SQL}) p
LEFT JOIN ({SCAN_CODE_LOOKUP_SQL}) l ON l.code = 'QZ.' || p.province_code
JOIN ({PARSE_COORDINATES_SQL}) c USING (file_name, line_no)
"""

_FIRST_PLACES_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(name), coalesce(lower(province), '')
                               ORDER BY file_name, line_no) AS rn
  FROM ({_PLACES_SQL})
) WHERE rn = 1
"""

DEDUP_KEEP_FIRST_SQL = f"SELECT file_name, line_no, name, province FROM ({_FIRST_PLACES_SQL})"

# The numbered city catalog.
CITY_CATALOG_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(province, ''), name)::BIGINT AS city_id,
       name, province, latitude, longitude, time_zone
FROM ({_FIRST_PLACES_SQL})
"""

JOIN_CI_NAME_SQL = """
SELECT c.city_id, trim(c.province) AS province, p.province_id
FROM cities c
LEFT JOIN (SELECT upper(name) AS u, min(province_id) AS province_id FROM provinces GROUP BY 1) p
  ON p.u = upper(trim(c.province))
"""

SUGGEST_PROVINCE_MATCHES_SQL = f"""
WITH names AS (
  SELECT regexp_replace(province, '^\\s+|\\s+$', '', 'g') AS name, count(*) AS cities
  FROM ({JOIN_CI_NAME_SQL}) WHERE province_id IS NULL GROUP BY 1
),
compared AS (
  SELECT n.name, n.cities, p.province_id, p.name AS suggestion,
         levenshtein(strip_accents(lower(n.name)), strip_accents(lower(trim(p.name))))::INT AS distance
  FROM names n CROSS JOIN provinces p WHERE n.name <> ''
)
SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, province_id) = 1
"""

DISTINCT_MEMBERS_SQL = "SELECT DISTINCT trim(province) AS province, name AS city FROM cities"



def _level_sql(rows: str, parent: str | None = None) -> str:
    """Kept rows of one level, numbered: with a code, a name and a known parent, the first of each code."""
    strip = "coalesce(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '') AS {0}".format
    columns = ", ".join(map(strip, ["code", "name"] + ([f"{parent}_code"] if parent else [])))
    known = f"JOIN {parent}_level p ON p.code = r.{parent}_code" if parent else ""
    return f"""
  SELECT row_number() OVER (ORDER BY code, pos) AS id, parent_id, code, name FROM (
    SELECT r.pos, r.code, r.name, {'p.id' if parent else 'NULL::BIGINT'} AS parent_id,
           row_number() OVER (PARTITION BY r.code ORDER BY r.pos) AS nth
    FROM (SELECT pos, {columns} FROM {rows}) r {known} WHERE r.code <> '' AND r.name <> ''
  ) WHERE nth = 1"""


# The three levels of the hierarchy as common table expressions.
HIERARCHY_LEVELS = f"""province_level AS ({_level_sql("province_rows")}),
canton_level AS ({_level_sql("canton_rows", "province")}),
parish_level AS ({_level_sql("parish_rows", "canton")})"""

HIERARCHY_BUILD_SQL = f"""
WITH {HIERARCHY_LEVELS}
SELECT 'province' AS level, * FROM province_level
UNION ALL SELECT 'canton', * FROM canton_level UNION ALL SELECT 'parish', * FROM parish_level
"""

FILTER_VALID_ROWS_SQL = """
SELECT pos, s_code AS code, s_canton AS canton_code, s_name AS name FROM (
  SELECT pos,
         coalesce(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), '') AS s_code,
         coalesce(regexp_replace(canton_code, '^\\s+|\\s+$', '', 'g'), '') AS s_canton,
         coalesce(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '') AS s_name
  FROM parish_rows
) WHERE s_code <> '' AND s_name <> ''
"""

RESOLVE_PARENT_KEY_SQL = """
SELECT c.pos, c.code, c.name, p.province_id FROM (
  SELECT pos,
         coalesce(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), '') AS code,
         coalesce(regexp_replace(province_code, '^\\s+|\\s+$', '', 'g'), '') AS pcode,
         coalesce(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '') AS name
  FROM canton_rows
) c JOIN provinces p ON p.code = c.pcode
"""

ENSURE_UNKNOWN_MEMBER_SQL = """
SELECT city_id AS location_key, city_id, province, name AS city FROM cities
UNION ALL SELECT 0, NULL, 'DESCONOCIDA', 'DESCONOCIDA'
"""


SINK_SQL_INSERTS_SQL = """
SELECT city_id,
  'INSERT INTO CIUDAD (CIUDADID, NOMBRE, PROVINCIA, LATITUD, LONGITUD, ZONA_HORARIA) VALUES ('
  || city_id::VARCHAR || ', '
  || CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END || ', '
  || CASE WHEN province IS NULL THEN 'NULL' ELSE '''' || replace(province, '''', '''''') || '''' END || ', '
  || coalesce(latitude::VARCHAR, 'NULL') || ', ' || coalesce(longitude::VARCHAR, 'NULL') || ', '
  || CASE WHEN time_zone IS NULL THEN 'NULL' ELSE '''' || replace(time_zone, '''', '''''') || '''' END
  || ');' AS statement
FROM cities
"""

SINK_CSV_SQL = """
SELECT city_id::VARCHAR AS ciudadid, coalesce(name, '') AS nombre, coalesce(province, '') AS provincia,
       coalesce(latitude::VARCHAR, '') AS latitud, coalesce(longitude::VARCHAR, '') AS longitud,
       coalesce(time_zone, '') AS zona_horaria
FROM cities
"""
