"""Report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_PREFIX = "Total order value is: "


def format_fixed2(x: Column) -> Column:
    """A double in fixed-point notation with exactly two decimals, no grouping.

    Rounds the exact binary value, as ``f"{x:.2f}"`` does (2.675 gives 2.67).
    The whole part is printed as an integer, since number formats keep 17 digits only.
    """
    size = F.abs(x)
    whole = F.floor(size)
    cents = F.call_function("format_number", size - whole, F.lit("0.00"))
    carried = F.when(cents == "1.00", whole + 1).otherwise(whole)
    exact = F.concat(F.when(x < 0, "-").otherwise(""), carried.cast("string"), F.substring(cents, -3, 3))
    return F.when(size < 9e18, exact).otherwise(F.call_function("format_number", x, F.lit("0.00")))


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def format_total(total: Column, prefix: str = TOTAL_PREFIX) -> Column:
    """``'Total order value is: 1236.70'`` for a total column."""
    return F.concat(F.lit(prefix), format_fixed2(total))
