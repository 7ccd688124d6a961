"""Operators for time series with one row per day or month.

The row count is bounded by the date range regardless of ledger size, so a single task can sort it.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir.functions import months_apart

_DATE_DIFF_AND_ADD_BY_UNIT = {
    "day": (F.datediff, F.date_add),
    "month": (months_apart, F.add_months),
}


def date_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by date. Range frames are measured in days."""
    return Window.orderBy(F.unix_date(date_col))


def unbounded_date_window(date_col: str) -> WindowSpec:
    return date_window(date_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def forward_fill_gaps(
    df: DataFrame, date_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add missing periods between the first and last dates, forward-filling their values."""
    date_diff, date_add = _DATE_DIFF_AND_ADD_BY_UNIT[unit]
    periods_to_next = F.coalesce(
        date_diff(F.lead(date_col).over(date_window(date_col)), date_col), F.lit(1)
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("_span") - 1))
    exploded = df.withColumn("_span", periods_to_next).withColumn("_offset", offsets)
    return exploded.withColumn(date_col, date_add(date_col, F.col("_offset"))).select(
        *df.columns
    )


def zero_fill_gaps(
    df: DataFrame, date_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add missing periods between the first and last dates, with zero in all other columns."""
    is_observed = F.col("_given") == F.col(date_col)
    measures = [name for name in df.columns if name != date_col]
    return forward_fill_gaps(
        df.withColumn("_given", F.col(date_col)), date_col, unit
    ).select(
        date_col,
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        )
    )
