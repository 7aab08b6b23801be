"""Text helpers used by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal numeral: optional minus, digits, optional point and digits.
PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?$"


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def plain_number(c: Column) -> Column:
    """``c`` as a double when it is a plain decimal numeral, else NULL."""
    return F.when(c.rlike(PLAIN_NUMERAL), c.cast("double"))


def norm_upper(c: Column) -> Column:
    """Trim spaces at both ends, then upper-case (Unicode aware)."""
    return F.upper(F.trim(c))


def norm_lower(c: Column) -> Column:
    return F.lower(F.trim(c))


#: Credits per hour of each warehouse size, after removing '-' and upper-casing.
WAREHOUSE_SIZE_FACTORS = {
    "XSMALL": 1, "SMALL": 2, "MEDIUM": 4, "LARGE": 8, "XLARGE": 16,
    "2XLARGE": 32, "3XLARGE": 64, "4XLARGE": 128, "5XLARGE": 256, "6XLARGE": 512,
}


def size_factor(size: Column) -> Column:
    """Credits per hour for a size spelled in any of its forms; 0 when unknown."""
    key = F.upper(F.regexp_replace(size, "-", ""))
    expr = F.lit(0)
    for name, factor in reversed(list(WAREHOUSE_SIZE_FACTORS.items())):
        expr = F.when(key == F.lit(name), F.lit(factor)).otherwise(expr)
    return expr
