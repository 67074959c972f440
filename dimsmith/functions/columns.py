"""Scalar column expressions.

Each helper returns a ``Column`` made only of built-in Spark functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a product whose category is missing or blank.
DEFAULT_CATEGORY = "SIN CATEGORIA"
# Province and city label of the unknown location member.
UNKNOWN_PLACE = "DESCONOCIDA"

# White space as Python's ``str.strip`` sees it: Unicode white space plus the
# four ASCII information separators.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A plain decimal number: optional sign, digits with an optional '.', and an
# optional exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR, NBSP)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def space_trim(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def category_member(c: Column | str, default: str = DEFAULT_CATEGORY) -> Column:
    """A product category as stored in the warehouse: space-trimmed, and the
    default label when NULL or blank."""
    return F.coalesce(F.nullif(space_trim(c), F.lit("")), F.lit(default))


def weekday_name(c: Column | str) -> Column:
    """English day name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def calendar_columns(c: Column | str) -> dict[str, Column]:
    """Year, month, quarter and padded weekday name of a date or timestamp."""
    d = _col(c)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "weekday": weekday_name(d),
    }


def net_amount(quantity: Column | str, unit_price: Column | str,
               discount_pct: Column | str) -> Column:
    """quantity x unit price x (100 - discount) / 100, exact, as decimal(38,6).

    A NULL discount counts as 0; a NULL quantity or price gives NULL.  The
    division by 100 is a multiplication by 0.01 so the arithmetic stays in
    exact decimals.
    """
    q = _col(quantity).cast("decimal(20,0)")
    factor = F.lit(Decimal(100)) - F.coalesce(_col(discount_pct), F.lit(Decimal("0.00")))
    return (q * _col(unit_price) * factor * F.lit(Decimal("0.01"))).cast("decimal(38,6)")


def discounted(gross: Column | str, discount_pct: Column | str) -> Column:
    """A gross amount (sum of quantity x unit price over one order's lines)
    after the order's percentage discount, exact, as decimal(38,6).

    The discount is per order, so applying it to the order's summed gross
    gives exactly the sum of the per-line :func:`net_amount` values.
    """
    factor = F.lit(Decimal(100)) - F.coalesce(_col(discount_pct), F.lit(Decimal("0.00")))
    return (_col(gross) * factor * F.lit(Decimal("0.01"))).cast("decimal(38,6)")


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit price, exact (NULL when either is NULL)."""
    return _col(quantity).cast("decimal(20,0)") * _col(unit_price)


def hashed_pick(seed: int | str, key: Column | str, n: Column | int) -> Column:
    """A reproducible number in 1..n chosen by hashing ``'<seed>:<key>'``.

    The hash is the first 15 hex digits of the MD5 digest read as an integer;
    the pick is ``1 + hash mod n``.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    n_col = F.lit(n) if isinstance(n, int) else n
    return (F.pmod(h, n_col.cast("long")) + F.lit(1)).cast("long")


def pad_number(n: Column | str, width: int = 2) -> Column:
    """Zero-padded decimal text of an integer, never truncated (100 stays 100)."""
    return F.format_string(f"%0{width}d", _col(n).cast("long"))


def parse_decimal_text(c: Column | str) -> Column:
    """Parse decimal text as double; NULL when it is not a plain number."""
    text = strip_ws(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def plain_number(c: Column | str) -> Column:
    """A number as decimal text, all digits kept and never with an exponent."""
    text = _col(c).cast("string")
    digits = F.format_string("%.330f", text.try_cast("double"))
    return F.when(text.contains("E"), F.regexp_replace(digits, r"(\.\d+?)0*$", "$1")).otherwise(text)


def sql_literal(c: Column | str, numeric: bool = False) -> Column:
    """A value as an SQL literal: NULL bare, numbers bare, text single-quoted
    with inner quotes doubled."""
    col = _col(c)
    if numeric:
        body = plain_number(col)
    else:
        body = F.concat(F.lit("'"), F.replace(col.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.when(col.isNull(), F.lit("NULL")).otherwise(body)
