"""Exact arithmetic on amounts, which are integers in base units and often exceed 64 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(38,0)"
COIN = 10**18


def exact_sum(col: ColumnOrName) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(as_column(col).cast(AMOUNT))


def or_zero(col: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(col, F.lit(0))


def sum_if(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over rows matching ``condition``, returning zero if none match."""
    return or_zero(F.sum(F.when(condition, as_column(col))))


def true_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers as doubles, returning null if the divisor is zero.

    Decimal division and ``avg`` would limit the quotient to a few decimal places.
    """
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
