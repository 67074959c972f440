"""Cleaning and de-duplication of raw catalog rows and extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dimsmith.functions import calendar_columns, net_amount, parse_decimal_text, strip_ws

# Feature class of a populated place in the gazetteer.
POPULATED_PLACE = "P"
# 0-based gazetteer fields the catalog reads.
GAZ_NAME, GAZ_LAT, GAZ_LON, GAZ_CLASS, GAZ_PROVINCE, GAZ_TZ = 1, 4, 5, 6, 10, 17


def filter_populated_places(gazetteer: DataFrame) -> DataFrame:
    """Keep populated places (field 6 exactly ``P``) of scanned gazetteer rows
    and project name, coordinate texts, province code and time zone.

    ``gazetteer`` holds ``file_name, line_no, fields``; names, codes and time
    zones are stripped, and a blank time zone is NULL.
    """
    f = F.col("fields")
    return (gazetteer.where(f[GAZ_CLASS] == F.lit(POPULATED_PLACE))
            .select("file_name", "line_no",
                    strip_ws(f[GAZ_NAME]).alias("name"),
                    f[GAZ_LAT].alias("latitude_text"),
                    f[GAZ_LON].alias("longitude_text"),
                    strip_ws(f[GAZ_PROVINCE]).alias("province_code"),
                    F.nullif(strip_ws(f[GAZ_TZ]), F.lit("")).alias("time_zone")))


def parse_coordinates(df: DataFrame, lat: str = "latitude_text", lon: str = "longitude_text",
                      out_lat: str = "latitude", out_lon: str = "longitude") -> DataFrame:
    """Parse two decimal texts; when either fails both are NULL and the row
    stays.  No range check."""
    la, lo = parse_decimal_text(lat), parse_decimal_text(lon)
    both = la.isNotNull() & lo.isNotNull()
    return (df.withColumn(out_lat, F.when(both, la))
            .withColumn(out_lon, F.when(both, lo)))


def dedup_keep_first(df: DataFrame, keys: list[Column], order: list[str]) -> DataFrame:
    """The first row per key in ``order`` (input order).

    ``min_by`` runs as a grouped aggregate with map-side partial results, so
    a key held by many rows costs no more than a small one.
    """
    named = [k.alias(f"_k{i}") for i, k in enumerate(keys)]
    row = F.struct(*[F.col(c) for c in df.columns])
    first = F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*named).agg(first).select("_row.*")


def dedup_keep_last(df: DataFrame, key: str, value: str, pos: str) -> DataFrame:
    """The last ``value`` per ``key`` in ``pos`` order, placed at the key's
    first position.  Returns ``key, value, pos``."""
    return df.groupBy(key).agg(F.max_by(value, pos).alias(value), F.min(pos).alias(pos))


def city_dedup_key(name: str = "name", province: str = "province") -> list[Column]:
    """Catalog identity of a city: lower-cased name and lower-cased province,
    NULL province as ''."""
    return [F.lower(F.col(name)), F.coalesce(F.lower(F.col(province)), F.lit(""))]


def strip_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip surrounding white space from ``cols``; NULL becomes ''."""
    return df.select(*[F.coalesce(strip_ws(c), F.lit("")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def filter_valid_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows whose ``required`` values are NULL or blank after stripping."""
    cond = None
    for c in required:
        ok = F.col(c).isNotNull() & (strip_ws(c) != F.lit(""))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def add_column_if_missing(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Add a NULL column of ``dtype`` unless ``df`` already has ``name``."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def distinct_members(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is a value)."""
    return df.select(*cols).distinct()


def calendar_attributes(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Dated orders with year, month, quarter and padded weekday name."""
    cal = calendar_columns(date_col)
    return orders.where(F.col(date_col).isNotNull()).select(
        "order_id", *[c.alias(k) for k, c in cal.items()])


def net_line_amount(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Net amount of each line whose order exists, exact and unrounded."""
    from dimsmith.operators.joins import dedup_lines
    return (dedup_lines(lines)
            .join(orders.select("order_id", "discount_pct"), "order_id")
            .select("line_id", net_amount("quantity", "unit_price", "discount_pct").alias("amount")))
