"""Data-skipping filters that limit a scan to the time ranges a batch affects."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions import DAY_SECONDS

_MAX_RANGES = 32


def collect_distinct_days(epoch_time: Column, units_per_second: int = 1) -> Column:
    """Aggregate integer timestamps into distinct epoch days. The date range bounds the set's size."""
    return F.collect_set(
        F.floor(epoch_time.cast("decimal(20,0)") / (DAY_SECONDS * units_per_second))
    )


def overlaps_days(
    start: Column,
    end: Column,
    days: Iterable[int],
    margin_seconds: int,
    units_per_second: int = 1,
) -> Column:
    """Build a predicate matching every interval within ``margin_seconds`` of any of ``days``.

    The days are merged into at most ``_MAX_RANGES`` ranges, split at the widest gaps, so other
    intervals may match too. The predicate can be evaluated against Parquet statistics.
    """
    if not (days := sorted(days)):
        return F.lit(False)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    range_starts = [days[0], *(next_day for _, next_day in widest_gaps)]
    range_ends = [*(prev_day for prev_day, _ in widest_gaps), days[-1]]
    overlap_conditions = (
        (end >= (first_day * DAY_SECONDS - margin_seconds) * units_per_second)
        & (start < ((last_day + 1) * DAY_SECONDS + margin_seconds) * units_per_second)
        for first_day, last_day in zip(range_starts, range_ends, strict=True)
    )
    return reduce(or_, overlap_conditions)
