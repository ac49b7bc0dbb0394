"""Exact, order-independent sums of double values.

A plain ``sum(double)`` depends on the order in which partial sums meet, so
two runs over differently split input can disagree in the last bits. Values
are accumulated as DECIMAL(38,10) instead. What that type can't hold is summed
as doubles on the side and added at the end: values of 1e17 and more, so that no
sum overflows, and what a value has beyond ten decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.schemas import SUM_TYPE

DEC = "_sum_dec"
DBL = "_sum_dbl"
# Values from here on are summed as doubles: 1e11 smaller ones fit the decimal.
LARGE = 1e17


def value_parts(v: Column) -> tuple[Column, Column]:
    """What of ``v`` is summed as a decimal, and what as a double."""
    dec = F.when(F.abs(v) < LARGE, v.try_cast(SUM_TYPE))
    rest = v - F.coalesce(dec.cast("double"), F.lit(0.0))
    return dec, F.when(rest != 0, rest)


def sum_parts(value, prefix: str = "") -> list[Column]:
    """Aggregate expressions holding the exact sum of ``value`` in two parts."""
    dec, rest = value_parts(F.col(value) if isinstance(value, str) else value)
    return [F.sum(dec).alias(prefix + DEC), F.sum(rest).alias(prefix + DBL)]


def add_parts(prefix: str = "") -> list[Column]:
    """Aggregate expressions that re-add already summed parts."""
    return [
        F.sum(F.col(prefix + DEC)).alias(prefix + DEC),
        F.sum(F.col(prefix + DBL)).alias(prefix + DBL),
    ]


def parts_to_double(prefix: str = "") -> Column:
    """Collapse the two parts into the double total; null when both are null."""
    dec = F.col(prefix + DEC)
    dbl = F.col(prefix + DBL)
    return F.when(
        dec.isNotNull() | dbl.isNotNull(),
        F.coalesce(dec.cast("double"), F.lit(0.0)) + F.coalesce(dbl, F.lit(0.0)),
    )


def exact_sum(a: Column, b: Column) -> Column:
    """The sum of two decimal parts, null as 0, with all ten decimals.

    A plain ``+`` of two such columns would give up the last decimal for a wider range.
    """
    narrow = lambda part: F.coalesce(part, F.lit(0)).cast("decimal(37,10)")
    return narrow(a) + narrow(b)
