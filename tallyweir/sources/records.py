"""Parse raw lines into typed records. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import split_fields
from tallyweir.sources.layouts import Layout

FIELDS_COLUMN = "_fields"


def _add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` to avoid re-evaluating their expressions.

    Catalyst inlines a column's expression into every filter that it pushes down, which would split
    and parse each line several times. It does not push a filter through a generator's output.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add an array column of each line's fields, unless it already exists."""
    if FIELDS_COLUMN in lines.columns:
        return lines
    return _add_pushdown_barrier(
        lines.withColumn(FIELDS_COLUMN, split_fields("line")), [FIELDS_COLUMN]
    )


def filter_field_count(lines: DataFrame, field_count: int) -> DataFrame:
    """Keep the lines with exactly ``field_count`` fields."""
    return with_fields(lines).filter(F.size(FIELDS_COLUMN) == field_count)


@lru_cache(maxsize=16)
def _get_field_parsers(spark: SparkSession, layout: Layout) -> dict[str, Column]:
    """Build a layout's field parsers. Cached per session, as this takes hundreds of JVM calls."""
    return {
        name: field_type.parse(F.get(FIELDS_COLUMN, position))
        for position, (name, field_type) in enumerate(layout.fields.items())
    }


def project_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add a typed column per field, with null for missing or unparseable values.

    Column pruning ensures that fields a query does not use are never parsed.
    """
    return with_fields(lines).withColumns(
        _get_field_parsers(lines.sparkSession, layout)
    )


def filter_integer_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the records in which all the given integer columns parsed successfully."""
    if not columns:
        return records
    return _add_pushdown_barrier(records, columns).filter(
        " AND ".join(f"{c} IS NOT NULL" for c in columns)
    )


def parse_records(
    lines: DataFrame, layout: Layout, integer_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse lines, dropping those with the wrong field count or invalid ``integer_fields``.

    Input columns are preserved. Headers get no special handling: they fail every integer check,
    but are retained if only the field count is validated.
    """
    records = project_fields(filter_field_count(lines, layout.width), layout).drop(
        FIELDS_COLUMN
    )
    return filter_integer_fields(records, list(dict.fromkeys(integer_fields)))


def rejection_reason(layout: Layout, integer_fields: Sequence[str]) -> Column:
    """Return the reason ``parse_records`` would drop a ``project_fields`` row, or null if valid.

    The reason is ``null_line``, ``field_count`` or the first of ``integer_fields`` to fail parsing.
    """
    reason = F.when(F.isnull("line"), "null_line")
    reason = reason.when(F.size(FIELDS_COLUMN) != layout.width, "field_count")
    for name in integer_fields:
        reason = reason.when(F.isnull(name), name)
    return reason
