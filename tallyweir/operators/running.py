"""Ranks, running totals and as-of joins over ordered groups of any size.

A window function sorts each group in a single task. These operators instead split the rows into
range partitions of roughly equal size. Each partition is aggregated independently, and groups that
span several partitions are then adjusted with the carry-over from their earlier partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.storage.scratch import save

_SLICE, _OPENER = "_slice", "_opener"
_PREVIOUS_ROW, _NEXT_ROW = -1, 1
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate from a group's first row up to the frame boundary ``until``."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    until: int = Window.currentRow


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(value, F.sum, _add)


def running_count() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum that includes the current row."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for a group's first row."""
    return RunningAggregate(value, F.max, F.greatest, _PREVIOUS_ROW)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the whole group, repeated on each of its rows."""
    return RunningAggregate(value, F.sum, _add, Window.unboundedFollowing)


@dataclass(frozen=True)
class RangePartitions:
    """Materialized rows tagged with a partition ID, plus the hash of each partition's first key."""

    rows: DataFrame
    count: int
    openers: list[int]


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> RangePartitions:
    """Range-partition rows for reuse by ``add_running_aggregates`` calls with the same ordering."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    first_key_hash = F.lit(None).cast("bigint")
    if keys:
        # Sorting lets the write capture each partition's first key, and improves compression.
        partitioned = partitioned.sortWithinPartitions(*keys, *order_by)
        is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        first_key_hash = F.when(is_first_row, F.xxhash64(*keys))
    tagged = partitioned.withColumns(
        {_SLICE: F.spark_partition_id(), _OPENER: first_key_hash}
    )
    # Range boundaries are sampled. Materializing keeps them stable across later reads and retries.
    saved = save(tagged, last_slice=F.max(_SLICE), openers=F.collect_set(_OPENER))
    num_partitions = (saved.figures["last_slice"] or 0) + 1
    return RangePartitions(
        saved.rows.drop(_OPENER), num_partitions, saved.figures["openers"]
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    partitions: RangePartitions | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of non-null ``keys``, or globally if ``keys`` is empty.

    Rows that tie on ``order_by`` share a partition, so it should be nearly unique within a group.
    To skip range partitioning, pass ``partitions`` when ``df`` derives from ``partitions.rows``
    and uses the same keys and ordering.
    """
    if partitions is None:
        partitions = partition_by_range(df, keys, order_by)
        return add_running_aggregates(
            partitions.rows, keys, order_by, partitions, **columns
        ).drop(_SLICE)

    window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    aggregated = df.repartitionById(partitions.count, F.col(_SLICE)).withColumns(
        {
            name: agg.aggregate(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, agg.until)
            )
            for name, agg in columns.items()
        }
    )
    if partitions.count > 1:
        # A group can only span several partitions if it is the first group in one of them.
        boundary_groups = (
            df.filter(F.xxhash64(*keys).isin(partitions.openers)) if keys else df
        )
        carry_over = F.broadcast(_carried(boundary_groups, keys, columns))
        aggregated = aggregated.join(carry_over, [_SLICE, *keys], "left").withColumns(
            {
                name: agg.merge(F.col(name), F.col(f"_carried.{name}"))
                for name, agg in columns.items()
            }
        )
    return aggregated.select(*df.columns, *columns)


def _carried(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each group's carry-over from its other partitions: at most two rows per partition."""
    partials = df.groupBy(_SLICE, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)

    def merge_partials(name: str, agg: RunningAggregate) -> Column:
        agg_expr = agg.aggregate(name)
        preceding = agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, _PREVIOUS_ROW)
        )
        if agg.until != Window.unboundedFollowing:
            return preceding
        return agg.merge(
            preceding, agg_expr.over(window.rowsBetween(_NEXT_ROW, agg.until))
        )

    carry_over = F.struct(
        *(merge_partials(name, agg).alias(name) for name, agg in columns.items())
    )
    return partials.select(_SLICE, *keys, carry_over.alias("_carried"))


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    prefer: Sequence[ColumnOrName] = (),
    strictly_before: bool = False,
) -> DataFrame:
    """Add the latest ``history`` row as of each row's time, by ``key``, as the struct ``match``.

    Both sides need ``key`` and an integer ``time_col``. Ties on time are broken by ``prefer``, then
    by the history columns, both ascending. ``match`` is null for unmatched rows. The sides are
    unioned into one timeline, so the cost grows with the sum of their sizes, not the product.
    """
    tie_breakers = [
        as_column(column).alias(f"tie_{i}") for i, column in enumerate(prefer)
    ]
    payload = F.struct(*(name for name in history.columns if name != key))
    candidate = F.struct(
        (-F.col(time_col)).alias("age"), *tie_breakers, payload.alias("payload")
    )
    candidates = history.select(
        key, time_col, F.lit(strictly_before).alias("_last"), candidate.alias("_offer")
    )
    left_rows = df.withColumn("_last", F.lit(not strictly_before))

    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)
    # Salt with a row hash so that distinct rows sharing a hot timestamp can span partitions.
    timeline = timeline.withColumn("_scatter", F.hash(*timeline.columns))
    with_matches = add_running_aggregates(
        timeline, [key], [time_col, "_last", "_scatter"], _best=running_min("_offer")
    )
    joined = with_matches.filter(F.isnull("_offer"))
    return joined.select(*df.columns, F.col("_best.payload").alias("match"))
