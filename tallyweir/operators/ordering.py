"""Sorting and top-k selection. Ties are always broken, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnOrName


def ranking_order(key: str, measure: str) -> list[Column]:
    """Return the sort order used by all rankings: measure descending, then key ascending."""
    return [F.desc(measure), F.asc(key)]


def sort_by_measure(df: DataFrame, key: str, measure: str) -> DataFrame:
    return df.orderBy(ranking_order(key, measure))


def sort_by_key(df: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Sort by ``key`` with an optional row limit. Strings sort by code point."""
    return df.orderBy(key) if limit is None else first_n(df, [key], limit)


def first_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    number_as: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows, optionally numbered from 1. Each task emits at most ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    if number_as is None:
        return top_rows
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(number_as), "*"
    )


def add_ordered_id(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a non-consecutive ID in ``order_by`` order as a surrogate for wide sort or join keys.

    ``order_by`` must be unique per row. Materialize the result, as IDs vary between evaluations.
    """
    return df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())


def top_k(df: DataFrame, key: str, measure: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, in descending order."""
    return first_n(df, ranking_order(key, measure), k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
    number_as: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, optionally numbered from 1.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a skewed group
    shuffles at most ``k`` rows from each task.
    """
    rank_col = number_as or "_place"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top_rows = df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
    return top_rows if number_as else top_rows.drop(rank_col)


def get_earliest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest delivered record for each key."""
    return top_per_group(df, keys, ["delivered_at", "line_id"])


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the most recently delivered record for each key."""
    return top_per_group(df, [key], [F.desc("delivered_at"), F.desc("line_id")])
