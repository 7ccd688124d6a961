"""Approximate distinct counts, quantiles and frequent recipients using Spark's mergeable sketches."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import format_month, non_empty
from tallyweir.functions.columns import ColumnOrName
from tallyweir.storage.tables import SnapshotTable

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# About 50 KB per sketch, and a rank error below 0.15% with 99% confidence.
_KLL_K = 2000
_MERGE_SALT_BUCKETS = 512
_ADDRESS_COLUMNS_BY_ROLE = {"senders": "from_address", "recipients": "to_address"}


def _group_with_salt(df: DataFrame, period: ColumnOrName) -> GroupedData:
    """Group by period and salt for a two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS).groupBy(
        period, "lane"
    )


def address_summary_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table that stores ``monthly_address_summaries`` output."""
    schema = "month_start date, tx_count bigint, senders binary, recipients binary"
    return SnapshotTable(spark, path, schema)


def monthly_address_summaries(transactions: DataFrame) -> DataFrame:
    """Compute each month's transaction count and HyperLogLog sketches of senders and recipients."""
    sketches = [
        F.hll_sketch_agg(non_empty(address_col), _HLL_LOG_REGISTERS).alias(role)
        for role, address_col in _ADDRESS_COLUMNS_BY_ROLE.items()
    ]
    return (
        _group_with_salt(transactions, "month_start")
        .agg(F.count("*").alias("tx_count"), *sketches)
        .groupBy("month_start")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            *(F.hll_union_agg(r).alias(r) for r in _ADDRESS_COLUMNS_BY_ROLE),
        )
    )


def estimate_active_addresses(summaries: DataFrame) -> DataFrame:
    """Estimate the distinct senders and recipients per month, per year and overall."""
    year = F.year("month_start").cast("string")
    periods = F.array(format_month("month_start"), year, F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(role)).alias(role)
        for role in _ADDRESS_COLUMNS_BY_ROLE
    ]
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("tx_count").alias("tx_count"), *estimates)
    )


def estimate_value_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of transaction value with a KLL sketch."""
    sketch = F.kll_sketch_agg_double(F.col("value").cast("double"), _KLL_K)
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        _group_with_salt(transactions, "month_start")
        .agg(F.count("*").alias("tx_count"), sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
        )
        .select(
            "month_start",
            "tx_count",
            F.explode(estimates_by_percentile).alias("pct", "estimate"),
        )
        .select("month_start", "pct", "tx_count", "estimate")
    )


def find_frequent_recipients(
    transactions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the recipients that account for at least ``min_share`` of a year's transactions.

    Recipients below half that share are never returned. The frequent-items sketch is sized for an
    error below a fifth of ``min_share``, so a threshold midway between the two shares is safe.
    """
    threshold = min_share * 0.75
    max_results = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        _group_with_salt(transactions, F.year("month_start").alias("utc_year"))
        .agg(
            F.count("*").alias("tx_count"),
            F.expr(
                f"approx_top_k_accumulate(to_address, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("utc_year")
        .agg(
            F.sum("tx_count").alias("year_tx_count"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "utc_year",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (address, estimated_count)",
            "year_tx_count",
        )
        .filter(F.col("estimated_count") >= F.col("year_tx_count") * threshold)
    )
