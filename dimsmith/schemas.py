"""Declared schemas of the source extracts and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = DecimalType(10, 2)
DISCOUNT = DecimalType(5, 2)
AMOUNT = DecimalType(38, 6)
COORD = DecimalType(9, 6)

CUSTOMERS = _schema(("customer_id", LongType()), ("first_name", StringType()),
                    ("last_name", StringType()), ("email", StringType()),
                    ("phone", StringType()), ("city_id", LongType()))
PRODUCTS = _schema(("product_id", LongType()), ("description", StringType()),
                   ("unit_price", PRICE), ("category", StringType()))
ORDERS = _schema(("order_id", LongType()), ("customer_id", LongType()),
                 ("employee_id", LongType()), ("order_date", TimestampNTZType()),
                 ("discount_pct", DISCOUNT))
ORDER_LINES = _schema(("line_id", LongType()), ("order_id", LongType()),
                      ("product_id", LongType()), ("quantity", LongType()),
                      ("unit_price", PRICE))
CITIES = _schema(("city_id", LongType()), ("name", StringType()),
                 ("province", StringType()), ("latitude", COORD),
                 ("longitude", COORD), ("time_zone", StringType()))
PROVINCES = _schema(("province_id", LongType()), ("code", StringType()),
                    ("name", StringType()))

DIM_TIME = _schema(("time_key", LongType()), ("date", TimestampNTZType()),
                   ("year", IntegerType()), ("month", IntegerType()),
                   ("quarter", IntegerType()), ("weekday", StringType()))
DIM_CATEGORY = _schema(("category_key", LongType()), ("name", StringType()))
DIM_PRODUCT = _schema(("product_id", LongType()), ("category_key", LongType()),
                      ("description", StringType()), ("unit_price", PRICE))
DIM_LOCATION = _schema(("location_key", LongType()), ("province_id", LongType()),
                       ("canton_id", LongType()), ("parish_id", LongType()),
                       ("city_id", LongType()), ("province", StringType()),
                       ("canton", StringType()), ("parish", StringType()),
                       ("city", StringType()))
FACT_SALES = _schema(("fact_key", LongType()), ("product_id", LongType()),
                     ("time_key", LongType()), ("location_key", LongType()),
                     ("order_id", LongType()), ("category_key", LongType()),
                     ("quantity", LongType()), ("amount", AMOUNT))
RUN_LOG = _schema(("process", StringType()), ("last_run", TimestampNTZType()),
                  ("notes", StringType()))

# The denormalised fact rows most reports start from.
FACT_ROWS = _schema(("product_id", LongType()), ("order_id", LongType()),
                    ("date", TimestampNTZType()), ("category", StringType()),
                    ("city_id", LongType()), ("province", StringType()),
                    ("city", StringType()), ("quantity", LongType()),
                    ("amount", AMOUNT))

BEST_SELLER = _schema(("date", TimestampNTZType()), ("year", IntegerType()),
                      ("month", IntegerType()), ("category", StringType()),
                      ("province", StringType()), ("city", StringType()),
                      ("product", StringType()), ("units", LongType()))

CHECK_RESULT = _schema(("check_name", StringType()), ("violations", LongType()))
FLAG = BooleanType()
