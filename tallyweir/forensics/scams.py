"""Analyses of payments to and from reported scam addresses, using exact address matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import format_month_short, or_zero, sum_if, true_divide
from tallyweir.operators.aggregates import sum_by_key
from tallyweir.operators.joins import skew_join
from tallyweir.operators.running import as_of_join
from tallyweir.operators.sets import count_distinct_members
from tallyweir.plans.results import received
from tallyweir.storage.scratch import materialize


def reported_addresses(reports: DataFrame, output_col: str = "address") -> DataFrame:
    return reports.select(F.col("address").alias(output_col)).distinct()


def flag_reported(
    df: DataFrame, reports: DataFrame, address_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``address_col`` matches any report."""
    reported = reported_addresses(reports, address_col).withColumn(
        flag_col, F.lit(True)
    )
    return skew_join(df, reported, address_col, "left").fillna({flag_col: False})


def _transfers_to_reported(transfers: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each transfer to a reported ``address`` once, even if it has multiple reports."""
    incoming = transfers.withColumnRenamed("to_address", "address")
    return skew_join(incoming, reported_addresses(reports), "address")


def join_scams(scam_transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the detail rows behind scam totals: one per transaction and matching report."""
    payments = scam_transactions.selectExpr(
        "line_id AS tx_line_id", "to_address AS address", "month_start", "value"
    )
    scam_reports = reports.selectExpr(
        "line_id AS report_line_id", "address", "scam_id", "category"
    )
    month = format_month_short("month_start").alias("month")
    return skew_join(payments, scam_reports, "address").select(
        "tx_line_id", "report_line_id", "address", month, "value", "scam_id", "category"
    )


def monthly_scam_category_share(
    scam_transactions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute each category's monthly value, running total and share of total volume."""
    monthly_inflows = materialize(received(scam_transactions, "month_start"))
    report_counts = reports.groupBy("address", "category").count()
    # Window partitions stay small: each category has at most one row per month.
    running_window = Window.partitionBy("category").orderBy("month_start")
    return (
        skew_join(report_counts, monthly_inflows, "address")
        .groupBy("category", "month_start")
        .agg(F.sum(F.col("value") * F.col("count")).alias("total_value"))
        .join(
            sum_by_key(monthly_inflows, "month_start", "value", "ledger_value"),
            "month_start",
        )
        .select(
            "category",
            "month_start",
            "total_value",
            F.sum("total_value").over(running_window).alias("running_value"),
            true_divide("total_value", "ledger_value").alias("ledger_share"),
        )
    )


def scam_profiles(distinct_transfers: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarize each scam's addresses, payers, revenue, active period and peak month.

    Reports are deduplicated by scam and address to avoid double counting.
    """
    scam_addresses = reports.select("scam_id", "address").distinct()
    payments = _transfers_to_reported(distinct_transfers, reports)
    payments = materialize(
        payments.select(
            "address", "from_address", "value", "block_timestamp", "month_start"
        )
    )
    monthly_address_stats = payments.groupBy("address", "month_start").agg(
        F.count("*").alias("payment_count"),
        F.sum("value").alias("total_value"),
        F.min("block_timestamp").alias("first_paid"),
        F.max("block_timestamp").alias("last_paid"),
    )
    agg_exprs = [
        F.sum("payment_count").alias("payment_count"),
        F.sum("total_value").alias("total_value"),
        F.min("first_paid").alias("first_paid"),
        F.max("last_paid").alias("last_paid"),
    ]
    peak_month = F.max_by(
        "month_start", F.struct("total_value", -F.unix_date("month_start"))
    )
    scam_stats = (
        skew_join(scam_addresses, monthly_address_stats, "address")
        .groupBy("scam_id", "month_start")
        .agg(*agg_exprs)
        .groupBy("scam_id")
        .agg(*agg_exprs, peak_month.alias("peak_month"))
    )
    payers = payments.select("address", "from_address").distinct()
    return (
        scam_addresses.groupBy("scam_id")
        .agg(F.count_if(F.col("address") != "").alias("address_count"))
        .join(scam_stats, "scam_id", "left")
        .join(
            count_distinct_members(scam_addresses, payers, "payer_count"),
            "scam_id",
            "left",
        )
        .select(
            "scam_id",
            "address_count",
            *(
                or_zero(c).alias(c)
                for c in ("payment_count", "payer_count", "total_value")
            ),
            "first_paid",
            "last_paid",
            "peak_month",
        )
    )


def repeat_scam_victims(distinct_transfers: DataFrame, reports: DataFrame) -> DataFrame:
    """Find unreported senders that paid multiple reported addresses and total their losses."""
    losses = materialize(
        _transfers_to_reported(distinct_transfers, reports)
        .groupBy(F.col("from_address").alias("victim"), "address")
        .agg(F.count("*").alias("payments"), F.sum("value").alias("value"))
    )
    victims = (
        losses.groupBy("victim")
        .agg(
            F.count("*").alias("address_count"),
            F.sum("payments").alias("payment_count"),
            F.sum("value").alias("lost_value"),
        )
        .filter("address_count >= 2")
        .join(reported_addresses(reports, "victim"), "victim", "left_anti")
    )
    categories = reports.select("address", "category").distinct()
    category_counts = count_distinct_members(
        losses.select("victim", "address"), categories, "category_count"
    )
    return victims.join(category_counts, "victim").select(
        "victim", "address_count", "category_count", "payment_count", "lost_value"
    )


def scam_payments_by_status(
    distinct_transfers: DataFrame, reports: DataFrame
) -> DataFrame:
    """Aggregate monthly scam revenue by the recipient's report status as of payment time."""
    payments = _transfers_to_reported(distinct_transfers, reports).selectExpr(
        "address",
        "block_timestamp * 1000000 AS micros",
        "line_id",
        "month_start",
        "value",
    )
    status_history = reports.selectExpr(
        "address", "unix_micros(delivered_at) AS micros", "line_id", "status"
    )
    return (
        as_of_join(
            payments,
            status_history,
            "address",
            "micros",
            prefer=[F.bitwise_not("line_id")],
        )
        .groupBy(
            "month_start",
            F.isnotnull("match").alias("was_reported"),
            F.coalesce("match.status", F.lit("")).alias("status"),
        )
        .agg(F.count("*").alias("payment_count"), F.sum("value").alias("total_value"))
    )


def scam_cash_out_targets(
    distinct_transfers: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find unreported addresses paid by reported ones, with the scam share of their inflows."""
    is_from_scam = F.isnotnull("source")
    # Aggregate each recipient's unreported senders into a single row with a null source.
    inflows = materialize(
        flag_reported(distinct_transfers, reports, "from_address", "reported")
        .selectExpr(
            "to_address AS address",
            "if(reported, from_address, NULL) AS source",
            "value",
        )
        .groupBy("address", "source")
        .agg(F.sum("value").alias("value"))
    )
    targets = (
        inflows.groupBy("address")
        .agg(
            F.count_if(is_from_scam).alias("source_count"),
            sum_if(is_from_scam, "value").alias("scam_value"),
            F.sum("value").alias("income"),
        )
        .filter("source_count > 0")
        .join(reported_addresses(reports), "address", "left_anti")
    )
    sources = inflows.filter(is_from_scam).select("address", "source")
    scams = reports.select("address", "scam_id").distinct()
    return targets.join(
        count_distinct_members(sources, scams, "scam_count"), "address"
    ).select(
        "address",
        "source_count",
        "scam_count",
        "scam_value",
        true_divide("scam_value", "income").alias("scam_share"),
    )
