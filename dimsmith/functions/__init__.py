"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from dimsmith.functions.columns import (
    DEFAULT_CATEGORY,
    UNKNOWN_PLACE,
    calendar_columns,
    category_member,
    discounted,
    gross_amount,
    hashed_pick,
    net_amount,
    pad_number,
    parse_decimal_text,
    plain_number,
    space_trim,
    sql_literal,
    strip_ws,
    weekday_name,
)

__all__ = [
    "DEFAULT_CATEGORY",
    "UNKNOWN_PLACE",
    "calendar_columns",
    "category_member",
    "discounted",
    "gross_amount",
    "hashed_pick",
    "net_amount",
    "pad_number",
    "parse_decimal_text",
    "plain_number",
    "space_trim",
    "sql_literal",
    "strip_ws",
    "weekday_name",
]
