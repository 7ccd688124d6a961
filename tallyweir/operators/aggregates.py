"""Counts, exact sums and means. Each uses map-side partial aggregation and a single shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import true_divide
from tallyweir.functions.columns import ColumnOrName


def count_by_key(
    df: DataFrame, key: ColumnOrName, output_col: str = "row_count"
) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def sum_by_key(
    df: DataFrame, key: ColumnOrName, measure: ColumnOrName, output_col: str = "total"
) -> DataFrame:
    return df.groupBy(key).agg(F.sum(measure).alias(output_col))


def mean_by_key(
    df: DataFrame, key: ColumnOrName, measure: ColumnOrName, output_col: str = "mean"
) -> DataFrame:
    """Compute the mean per key as the exact sum divided by the count, in one pass."""
    return df.groupBy(key).agg(
        true_divide(F.sum(measure), F.count(measure)).alias(output_col)
    )


def sum_and_count(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return one row with each measure's sum and the ``row_count``, or no rows for empty input."""
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return df.agg(*sums, F.count("*").alias("row_count")).filter("row_count > 0")
