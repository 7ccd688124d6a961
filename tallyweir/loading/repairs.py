"""Repair quarantined lines that have an unambiguous fix."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import parse_amount, parse_hex, parse_utc_time, split_fields
from tallyweir.loading.typed_tables import open_loaded
from tallyweir.session import run_concurrently
from tallyweir.sources.layouts import (
    EPOCH,
    LAYOUTS,
    FieldType,
    Layout,
    required_integer_fields,
)
from tallyweir.sources.lines import export_path, write_lines
from tallyweir.sources.records import (
    FIELDS_COLUMN,
    project_fields,
    rejection_reason,
    with_fields,
)
from tallyweir.storage.object_store import configure_object_store
from tallyweir.storage.scratch import materialize


def repair_quarantine(
    spark: SparkSession, warehouse: str, exports_root: str
) -> DataFrame:
    """Move repairable lines from a warehouse's quarantine table into new text exports.

    Returns the result of ``repair_lines``. The quarantine table is updated last and atomically, so
    it still holds every line after a failure and the job can be rerun with a new ``exports_root``.
    """
    configure_object_store(spark, exports_root)
    quarantine = open_loaded(spark, warehouse, "quarantine")
    result = materialize(repair_lines(quarantine.read()))

    def write_export(layout: Layout) -> None:
        lines = result.filter(F.col("export_name") == layout.name).selectExpr(
            "repaired_line line"
        )
        write_lines(lines, export_path(exports_root, layout))

    run_concurrently(spark, write_export, LAYOUTS)
    quarantine.write(quarantine.next_batch_no(), result.filter("NOT is_repaired"))
    return result


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Add ``is_repaired`` and ``repaired_line``, which is null unless it passes validation.

    These fixes are applied in order while a line has too many fields: deduplicate a line written
    twice, remove quoted commas, and drop a trailing comma. Required integer fields that are quoted,
    end in ``.0``, or are in hex or UTC time format are then converted to plain decimal. All other
    content is unchanged.
    """
    return reduce(
        DataFrame.union, (_repair_export(rejected, layout) for layout in LAYOUTS)
    )


def _repair_export(rejected: DataFrame, layout: Layout) -> DataFrame:
    line = F.col("line")
    integer_fields = required_integer_fields(layout)
    lines = rejected.filter(F.col("export_name") == layout.name).withColumn(
        "original", line
    )
    has_extra_fields = F.size(split_fields(line)) > layout.width
    for repair in (_deduplicate_doubled_line, _unquote, _drop_final_comma):
        lines = lines.withColumn(
            "line", F.when(has_extra_fields, repair(line)).otherwise(line)
        )

    fields = [
        (
            _normalize_integer(F.get(FIELDS_COLUMN, i), field_type)
            if name in integer_fields
            else F.get(FIELDS_COLUMN, i)
        )
        for i, (name, field_type) in enumerate(layout.fields.items())
    ]
    normalized = F.when(
        F.size(FIELDS_COLUMN) == layout.width, F.array(*fields)
    ).otherwise(F.col(FIELDS_COLUMN))
    return (
        project_fields(with_fields(lines).withColumn(FIELDS_COLUMN, normalized), layout)
        .withColumn("is_repaired", F.isnull(rejection_reason(layout, integer_fields)))
        .withColumn(
            "repaired_line",
            F.when(F.col("is_repaired"), F.array_join(FIELDS_COLUMN, ",")),
        )
        .withColumn("line", F.col("original"))
        .select(*rejected.columns, "is_repaired", "repaired_line")
    )


def _deduplicate_doubled_line(line: Column) -> Column:
    half = F.left(line, (F.length(line) / 2).cast("int"))
    return F.when(F.repeat(half, 2) == line, half).otherwise(line)


def _unquote(line: Column) -> Column:
    """Strip paired quotes, removing quoted commas in numbers and replacing others with ``;``."""

    def replace_quoted_commas(part: Column, index: Column) -> Column:
        replacement = F.when(part.rlike(r"\A[0-9,]*\z"), "").otherwise(";")
        return F.when(
            index % 2 == 1, F.replace(part, F.lit(","), replacement)
        ).otherwise(part)

    parts = F.split(line, '"', -1)
    has_unmatched_quote = F.size(parts) % 2 == 0
    paired = F.slice(parts, 1, F.size(parts) - has_unmatched_quote.cast("int"))
    remainder = F.when(has_unmatched_quote, F.element_at(parts, -1))
    return F.concat_ws(
        '"', F.array_join(F.transform(paired, replace_quoted_commas), ""), remainder
    )


def _drop_final_comma(line: Column) -> Column:
    return F.regexp_replace(line, r",\z", "")


def _normalize_integer(field: Column, field_type: FieldType) -> Column:
    """Convert alternative integer formats to plain decimal, leaving other values unchanged."""
    candidates = [
        parse_amount(F.regexp_extract(field, r'\A"([0-9]+)"\z', 1)),
        parse_amount(F.regexp_extract(field, r"\A([0-9]+)\.0\z", 1)),
        parse_hex(F.regexp_extract(field, r"\A0x(.+)\z", 1)),
    ]
    if field_type is EPOCH:
        candidates.append(parse_utc_time(field))
    return F.coalesce(*(candidate.cast("string") for candidate in candidates), field)
