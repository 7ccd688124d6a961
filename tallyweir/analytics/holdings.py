"""Holding time and wealth concentration metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import explode_transfer_directions
from tallyweir.functions import DAY_SECONDS, month_start, or_zero, true_divide
from tallyweir.operators.ordering import add_ordered_id
from tallyweir.operators.running import (
    add_running_aggregates,
    partition_by_range,
    group_sum,
    max_before,
    running_sum,
)
from tallyweir.operators.series import date_window, forward_fill_gaps
from tallyweir.session import temporary_settings
from tallyweir.storage.scratch import materialize, save


def monthly_holding_time(distinct_transfers: DataFrame) -> DataFrame:
    """Compute monthly funded and unfunded spend and the mean holding time in days.

    Each address starts with a zero balance and spends its receipts in FIFO order. Any shortfall is
    unfunded and is not offset by later receipts. The mean is weighted by amount and is null if
    nothing was funded.
    """
    order_by = ["block_timestamp", F.asc_nulls_last("transaction_index"), "hash"]
    cols = ("place", "from_address", "to_address", "value", "block_timestamp AS time")
    transfers = materialize(
        add_ordered_id(distinct_transfers, order_by, "place").selectExpr(*cols)
    )
    month = month_start("time").alias("month_start")
    value_seconds = F.col("amount").cast("double") * F.col("seconds_held")
    funded_totals = (
        _match_receipts_to_spends(_build_fifo_intervals(transfers))
        .groupBy(month)
        .agg(
            F.sum("amount").alias("funded"), F.sum(value_seconds).alias("value_seconds")
        )
    )
    transfer_totals = transfers.groupBy(month).agg(F.sum("value").alias("moved"))
    return transfer_totals.join(funded_totals, "month_start", "left").select(
        "month_start",
        or_zero("funded").alias("funded_value"),
        (F.col("moved") - or_zero("funded")).alias("unfunded_value"),
        (true_divide("value_seconds", "funded") / DAY_SECONDS).alias("avg_days_held"),
    )


def _build_fifo_intervals(transfers: DataFrame) -> DataFrame:
    """Map each receipt and spend to an interval of the address's cumulative received value.

    The cumulative shortfall is the running maximum of total sent minus total received, floored at
    zero. This expresses the FIFO queue as running aggregates, so a hot address can be split across
    tasks.
    """
    keys, order_by = ["address"], ["place"]
    is_sent, value, sent, received = map(
        F.col, ("is_sent", "value", "sent", "received")
    )
    partitions = partition_by_range(
        explode_transfer_directions(transfers).drop(
            "from_address", "to_address", "partner"
        ),
        keys,
        order_by,
    )
    totals = add_running_aggregates(
        partitions.rows,
        keys,
        order_by,
        partitions,
        sent=running_sum(F.when(is_sent, value).otherwise(0)),
        received=running_sum(F.when(~is_sent, value).otherwise(0)),
    )
    # Partition by is_sent because spends and receipts are read separately. Allowing more
    # concurrent writers than partition values lets Spark skip the sort before the write.
    with temporary_settings(
        totals.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        totals = save(totals, partition_by=["is_sent"]).rows
    spends = totals.filter(is_sent).withColumn("excess", sent - received)
    spends = add_running_aggregates(
        spends, keys, order_by, partitions, peak=max_before("excess")
    )
    prev_shortfall = F.greatest("peak", F.lit(0))
    shortfall = F.greatest(prev_shortfall, "excess")

    spend_intervals = spends.withColumns(
        {"start": sent - value - prev_shortfall, "end": sent - shortfall}
    )
    receipt_intervals = totals.filter(~is_sent).withColumns(
        {"start": received - value, "end": received}
    )
    cols = ("address", "is_sent", "start", "end", "time")
    # Range partitioning scans the intervals twice; materialize to compute the window above once.
    spend_intervals = materialize(
        spend_intervals.select(*cols).filter(F.col("start") < F.col("end"))
    )
    return receipt_intervals.select(*cols).union(spend_intervals)


def _match_receipts_to_spends(intervals: DataFrame) -> DataFrame:
    """Find overlaps of receipt and spend intervals. The later-starting interval emits each one."""
    is_sent = F.col("is_sent")
    current_interval = F.struct("end", "time")
    with_preceding = add_running_aggregates(
        intervals,
        ["address"],
        ["start", "is_sent"],
        last_receipt=max_before(F.when(~is_sent, current_interval)),
        last_spend=max_before(F.when(is_sent, current_interval)),
    )
    return (
        with_preceding.select(
            "start",
            F.when(is_sent, current_interval)
            .otherwise(F.col("last_spend"))
            .alias("spend"),
            F.when(~is_sent, current_interval)
            .otherwise(F.col("last_receipt"))
            .alias("receipt"),
        )
        .filter("spend.end > start AND receipt.end > start")
        .selectExpr(
            "spend.time",
            "least(spend.end, receipt.end) - start AS amount",
            "spend.time - receipt.time AS seconds_held",
        )
    )


def monthly_wealth_concentration(distinct_transfers: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of positive month-end balances.

    Dormant addresses carry their last balance forward. Balances are ranked only for months with a
    transfer and other months are forward-filled, so an outlier date adds at most one month to rank.
    """
    delta = F.when(F.col("is_sent"), F.lit(0) - F.col("value")).otherwise(
        F.col("value")
    )
    monthly_deltas = materialize(
        explode_transfer_directions(distinct_transfers)
        .groupBy("address", "month_start")
        .agg(F.sum(delta).alias("net"))
    )
    month_no = F.row_number().over(date_window("month_start"))
    months = save(
        monthly_deltas.select("month_start").distinct().withColumn("month_no", month_no)
    )
    # Safe to broadcast: the table has one row per month.
    indexed_deltas = monthly_deltas.join(F.broadcast(months.rows), "month_start")
    metrics = _compute_inequality_metrics(
        materialize(_closing_balances(indexed_deltas, months.count))
    )
    series = months.rows.join(metrics, "month_no", "left").select(
        "month_start",
        or_zero("holder_count").alias("holder_count"),
        or_zero("held_value").alias("held_value"),
        "gini",
        "top_percent_share",
    )
    return forward_fill_gaps(series, "month_start", "month")


def _closing_balances(monthly_deltas: DataFrame, last_month_no: int) -> DataFrame:
    """Count ``holders`` by ``month_no`` and positive closing ``balance``."""
    # Skew is bounded: after aggregation, each address has at most one row per month.
    address_window = Window.partitionBy("address").orderBy("month_no")
    return (
        monthly_deltas.select(
            "month_no",
            F.sum("net").over(address_window).alias("balance"),
            (
                F.lead("month_no", default=last_month_no + 1).over(address_window) - 1
            ).alias("until"),
        )
        .filter("balance > 0")
        .select(F.explode(F.sequence("month_no", "until")).alias("month_no"), "balance")
        .groupBy("month_no", "balance")
        .agg(F.count("*").alias("holders"))
    )


def _compute_inequality_metrics(balances: DataFrame) -> DataFrame:
    """Compute monthly inequality metrics in one sorted pass, avoiding pairwise comparisons.

    The gap between adjacent balances contributes to the difference of every pair of holders that
    spans it. Summing gaps adds only positive terms, avoiding precision loss on near-equal balances.
    """
    ranked = add_running_aggregates(
        balances,
        ["month_no"],
        ["balance"],
        up_to=running_sum("holders"),
        everyone=group_sum("holders"),
        next_lower=max_before("balance"),
    )
    balance, holders, n_cumulative, n_total = map(
        F.col, ("balance", "holders", "up_to", "everyone")
    )
    n_below = n_cumulative - holders
    n_above = n_total - n_cumulative
    gap = or_zero(balance - F.col("next_lower")).cast("double")
    n_top = F.greatest(
        F.lit(0), F.least(holders, F.expr("(everyone + 99) div 100") - n_above)
    )
    gini_denominator = F.col("held_value").cast("double") * F.col("holder_count")
    return (
        ranked.groupBy("month_no")
        .agg(
            F.sum(holders).alias("holder_count"),
            F.sum(balance * holders).alias("held_value"),
            F.sum(gap * n_below * (n_total - n_below)).alias("differences"),
            F.sum(balance * n_top).alias("top_value"),
        )
        .withColumn("gini", true_divide("differences", gini_denominator))
        .withColumn("top_percent_share", true_divide("top_value", "held_value"))
    )
