"""Miner and block metrics. An empty string is treated as a valid miner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import (
    AMOUNT,
    exact_sum,
    hex_length,
    month_start,
    or_zero,
    sum_if,
    true_divide,
)
from tallyweir.operators.ordering import ranking_order
from tallyweir.operators.projections import unpivot_columns
from tallyweir.operators.running import (
    add_running_aggregates,
    group_sum,
    running_count,
    running_sum,
)
from tallyweir.sources.layouts import BLOCK_HEX_FIELDS


def _ranked_miners(sized_blocks: DataFrame, *group_cols: str) -> DataFrame:
    """Rank miners by total size, with running (``so_far``) and group (``overall``) totals."""
    miner_totals = sized_blocks.groupBy(*group_cols, "miner").agg(
        F.count("*").alias("block_count"), F.sum("size").alias("total_size")
    )
    size = F.col("total_size").cast(AMOUNT)
    return add_running_aggregates(
        miner_totals,
        group_cols,
        ranking_order("miner", "total_size"),
        rank_no=running_count(),
        so_far=running_sum(size),
        overall=group_sum(size),
    )


def miner_ranking(sized_blocks: DataFrame) -> DataFrame:
    """Rank all miners by total block size, with individual and cumulative shares."""
    return _ranked_miners(sized_blocks).select(
        "miner",
        "rank_no",
        "block_count",
        "total_size",
        true_divide("total_size", "overall").alias("size_share"),
        true_divide("so_far", "overall").alias("cumulative_share"),
    )


def monthly_miner_concentration(timed_blocks: DataFrame) -> DataFrame:
    """Return each month's top miner by block size, its share and the Nakamoto coefficient.

    The coefficient (``majority_count``) is the minimum number of miners that form a majority.
    """
    blocks = timed_blocks.filter("size > 0").withColumn(
        "month_start", month_start("timestamp")
    )
    is_majority = F.col("so_far") * 2 > F.col("overall")
    return (
        _ranked_miners(blocks, "month_start")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("miner_count"),
            F.sum("total_size").alias("total_size"),
            F.min_by("miner", "rank_no").alias("top_miner"),
            true_divide(F.max("total_size"), F.sum("total_size")).alias("top_share"),
            F.min(F.when(is_majority, F.col("rank_no"))).alias("majority_count"),
        )
    )


def monthly_hex_savings(timed_blocks: DataFrame) -> DataFrame:
    """Compute the monthly bytes and share of block size saved by dropping each hex field."""
    monthly_totals = timed_blocks.groupBy(
        month_start("timestamp").alias("month_start")
    ).agg(
        F.count("*").alias("block_count"),
        exact_sum("size").alias("size"),
        *(F.sum(hex_length(field)).alias(field) for field in BLOCK_HEX_FIELDS),
    )
    saved_bytes = F.col("hex_chars") / 2
    return unpivot_columns(monthly_totals, BLOCK_HEX_FIELDS, "hex_chars").select(
        "month_start",
        "field",
        "block_count",
        "hex_chars",
        saved_bytes.alias("saved_bytes"),
        true_divide(saved_bytes, "size").alias("size_share"),
    )


def _offered_fees() -> Column:
    return F.sum(F.col("gas").cast(AMOUNT) * F.col("gas_price"))


def miner_transaction_totals(
    priced_transactions: DataFrame, distinct_blocks: DataFrame
) -> DataFrame:
    """Aggregate transaction count, value and offered fees across each miner's blocks."""
    measures = {
        "tx_count": F.count("*"),
        "total_value": F.sum("value"),
        "offered_fees": _offered_fees(),
    }
    block_totals = priced_transactions.groupBy("block_hash").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        distinct_blocks.selectExpr("hash AS block_hash", "miner")
        .join(block_totals, "block_hash", "left")
        .groupBy("miner")
        .agg(
            F.count("*").alias("block_count"),
            F.count_if(F.isnull("tx_count")).alias("empty_block_count"),
            *(or_zero(F.sum(name)).alias(name) for name in measures),
        )
    )


def monthly_fee_split(
    priced_transactions: DataFrame, distinct_blocks: DataFrame
) -> DataFrame:
    """Split monthly offered fees into base fees and miner tips.

    If a block has no base fee, the entire fee is a tip. A gas price below the base fee gives a
    negative tip. If the block is missing or its base fee cannot be parsed, the fees are
    unattributed and excluded from ``tip_share``. The three components sum to ``offered_fees``.
    """
    block_totals = priced_transactions.groupBy("block_hash", "month_start").agg(
        F.count("*").alias("tx_count"),
        exact_sum("gas").alias("gas"),
        _offered_fees().alias("fees"),
    )
    base_fees = distinct_blocks.selectExpr(
        "hash AS block_hash", "if(states_base_fee, base_fee_per_gas, 0) AS base_fee"
    )
    attributed_fees = F.col("offered_fees") - F.col("unattributed_fees")
    return (
        block_totals.join(base_fees, "block_hash", "left")
        .groupBy("month_start")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum("fees").alias("offered_fees"),
            sum_if(F.isnull("base_fee"), "fees").alias("unattributed_fees"),
            or_zero(F.sum(F.col("gas") * F.col("base_fee"))).alias("base_fees"),
        )
        .withColumn("tips", attributed_fees - F.col("base_fees"))
        .withColumn("tip_share", true_divide("tips", attributed_fees))
    )
