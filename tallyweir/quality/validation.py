"""Reports on lines rejected by the validation rules, and field profiling of accepted lines."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import fingerprint, sum_if
from tallyweir.sources.layouts import (
    LAYOUTS,
    Layout,
    ValidationRule,
    required_integer_fields,
    rules_for,
)
from tallyweir.sources.ledger import Ledger
from tallyweir.sources.records import (
    FIELDS_COLUMN,
    filter_field_count,
    project_fields,
    rejection_reason,
)

# Longer strings are grouped by fingerprint to avoid shuffling their full contents.
_LONG_TEXT_THRESHOLD = 128


def _check_all_exports(check: Callable[[Layout], DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, map(check, LAYOUTS))


def rejected_lines(ledger: Ledger) -> DataFrame:
    """Return the lines that fail any rule for their export, with the first rejection reason."""

    def find_rejected_lines(layout: Layout) -> DataFrame:
        reason = rejection_reason(layout, required_integer_fields(layout)).alias(
            "reason"
        )
        return (
            project_fields(ledger.lines(layout), layout)
            .select(F.lit(layout.name).alias("export_name"), "line_id", reason, "line")
            .filter("reason IS NOT NULL")
        )

    return _check_all_exports(find_rejected_lines)


def validation_summary(ledger: Ledger) -> DataFrame:
    """Count accepted lines and rejections by reason for each rule, in one pass per export."""

    def count_outcomes(rule: ValidationRule) -> Column:
        has_wrong_width = F.col(rule.name).isin("null_line", "field_count")
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("line_count"),
            F.count_if(has_wrong_width).alias("wrong_width"),
            F.count_if(~has_wrong_width).alias("not_integer"),
            F.count_if(F.isnull(rule.name)).alias("accepted"),
        )

    def summarise_export(layout: Layout) -> DataFrame:
        rules = rules_for(layout)
        reasons = [
            rejection_reason(layout, r.integer_fields).alias(r.name) for r in rules
        ]
        return (
            project_fields(ledger.lines(layout), layout)
            .select(*reasons)
            .agg(F.array(*map(count_outcomes, rules)).alias("tallies"))
            .select(F.inline("tallies"))
        )

    return _check_all_exports(summarise_export)


def field_profile(ledger: Ledger) -> DataFrame:
    """Profile each field's empty count, cardinality, and total and maximum length."""

    def explode_fields(layout: Layout) -> DataFrame:
        return filter_field_count(ledger.lines(layout), layout.width).select(
            F.lit(layout.name).alias("export_name"),
            F.posexplode(FIELDS_COLUMN).alias("field_no", "text"),
        )

    char_count = F.col("chars")
    value_key = F.when(
        char_count > _LONG_TEXT_THRESHOLD, fingerprint("text")
    ).otherwise(F.col("text").cast("binary"))
    return (
        _check_all_exports(explode_fields)
        .withColumn("chars", F.length("text"))
        .groupBy("export_name", "field_no", "chars", value_key.alias("identity"))
        .agg(F.count("*").alias("lines"))
        .groupBy("export_name", "field_no")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(char_count == 0, "lines").alias("empty_count"),
            F.count("*").alias("distinct_count"),
            F.sum(char_count * F.col("lines")).alias("total_chars"),
            F.max(char_count).alias("max_chars"),
        )
    )
