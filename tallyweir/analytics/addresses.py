"""Inflow, outflow and balance metrics per address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import sum_if, true_divide, utc_day
from tallyweir.operators.ordering import ranking_order
from tallyweir.operators.running import add_running_aggregates, running_count


def explode_transfer_directions(transfers: DataFrame) -> DataFrame:
    """Explode transfers into sender and recipient rows of ``address``, ``partner``, ``is_sent``."""
    return transfers.selectExpr(
        "*",
        """inline(array(
            struct(from_address AS address, to_address AS partner, true AS is_sent),
            struct(to_address AS address, from_address AS partner, false AS is_sent)))""",
    )


def recipient_totals(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the ``tx_count`` and ``total_value`` received by each ``address``."""
    return transactions.groupBy(F.col("to_address").alias("address"), *group_cols).agg(
        F.count("*").alias("tx_count"), F.sum("value").alias("total_value")
    )


def recipient_ranking(transactions: DataFrame) -> DataFrame:
    """Rank all recipients by total value received."""
    order_by = ranking_order("address", "total_value")
    return add_running_aggregates(
        recipient_totals(transactions), [], order_by, rank_no=running_count()
    ).select(
        "address",
        "rank_no",
        "tx_count",
        "total_value",
        true_divide("total_value", "tx_count").alias("avg_value"),
    )


def recipient_kind_totals(
    transactions: DataFrame, contracts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Aggregate transactions by year and recipient kind, with subtotals labelled ``all``.

    Kinds are assigned in order of precedence: ``creation``, ``scam``, ``contract``, ``other``.
    """
    address_labels = (
        reports.selectExpr("address", "true AS is_scam")
        .union(contracts.selectExpr("address", "false AS is_scam"))
        .groupBy("address")
        .agg(
            F.when(F.bool_or("is_scam"), "scam")
            .otherwise("contract")
            .alias("listed_as")
        )
    )
    kind = F.coalesce(
        F.when(F.col("address") == "", "creation"), "listed_as", F.lit("other")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("tx_count", "total_value")]
    yearly_totals = (
        recipient_totals(transactions.withColumn("year", F.year("month_start")), "year")
        .join(address_labels, "address", "left")
        .groupBy(F.col("year").cast("string").alias("period"), kind.alias("kind"))
        .agg(*sum_exprs)
    )
    return (
        yearly_totals.cube("period", "kind")
        .agg(*sum_exprs)
        .fillna("all", ["period", "kind"])
    )


def address_daily_balance(distinct_transfers: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and running balance per address.

    Fees, rewards and opening balances are unavailable and therefore excluded.
    """
    is_sent = F.col("is_sent")
    daily_totals = (
        explode_transfer_directions(distinct_transfers)
        .groupBy("address", utc_day("block_timestamp").alias("utc_day"))
        .agg(
            sum_if(~is_sent, "value").alias("received_value"),
            sum_if(is_sent, "value").alias("sent_value"),
        )
    )
    # Skew is bounded: after aggregation, each address has at most one row per day.
    address_window = Window.partitionBy("address").orderBy("utc_day")
    net_flow = F.col("received_value") - F.col("sent_value")
    return daily_totals.withColumn("net_balance", F.sum(net_flow).over(address_window))
