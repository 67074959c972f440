"""Readers of the sales extracts and catalog tables.

Source tables are Parquet folders or files named after the table under one
root (``<root>/<name>.parquet``).  ``scan_conformed`` binds any extract to a
declared schema by column name.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_conformed(df: DataFrame, schema: StructType,
                   defaults: dict | None = None) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name (ignoring case).

    Columns of ``df`` that the schema does not declare are dropped; declared
    columns the input lacks take their default from ``defaults`` or NULL.
    """
    defaults = defaults or {}
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is not None:
            value = F.col(source)
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class SalesSources:
    """The source extracts one warehouse load reads.

    ``below_province`` is optional: the canton and parish of each city."""

    order_lines: DataFrame
    order_headers: DataFrame
    products: DataFrame
    customers: DataFrame
    cities: DataFrame
    provinces: DataFrame
    below_province: DataFrame | None = None

    def with_(self, **changes) -> "SalesSources":
        return replace(self, **changes)

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]


def load_sales_sources(spark: SparkSession, root: str) -> SalesSources:
    """Bind the six tables a warehouse load reads from ``root``."""
    return SalesSources(
        order_lines=read_table(spark, root, "order_lines"),
        order_headers=read_table(spark, root, "order_headers"),
        products=read_table(spark, root, "products"),
        customers=read_table(spark, root, "customers"),
        cities=read_table(spark, root, "cities"),
        provinces=read_table(spark, root, "provinces"),
    )
