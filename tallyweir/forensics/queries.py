"""Forensic queries over line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.forensics import patterns, scams
from tallyweir.loading.typed_tables import open_ledger


def join_scams(spark: SparkSession, root: str) -> DataFrame:
    """Join transactions to scam reports on the recipient address."""
    ledger = open_ledger(spark, root)
    return scams.join_scams(ledger.scam_transactions(), ledger.reports())


def monthly_scam_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Compute each scam category's monthly value, running total and share of total volume."""
    ledger = open_ledger(spark, root)
    return scams.monthly_scam_category_share(
        ledger.scam_transactions(), ledger.reports()
    )


def scam_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each scam's addresses, payers, revenue, active period and peak month."""
    ledger = open_ledger(spark, root)
    return scams.scam_profiles(ledger.distinct_transfers(), ledger.reports())


def repeat_scam_victims(spark: SparkSession, root: str) -> DataFrame:
    """Find senders that paid multiple distinct scam addresses and total their losses."""
    ledger = open_ledger(spark, root)
    return scams.repeat_scam_victims(ledger.distinct_transfers(), ledger.reports())


def scam_payments_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate scam revenue by report status at payment time, including pre-report payments."""
    ledger = open_ledger(spark, root)
    return scams.scam_payments_by_status(ledger.distinct_transfers(), ledger.reports())


def scam_cash_out_targets(spark: SparkSession, root: str) -> DataFrame:
    """Find unreported addresses that receive funds from scam addresses."""
    ledger = open_ledger(spark, root)
    return scams.scam_cash_out_targets(ledger.distinct_transfers(), ledger.reports())


def wash_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Find address pairs that send the same amount back and forth within a day."""
    return patterns.wash_round_trips(open_ledger(spark, root).distinct_transfers())


def pass_through_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Find transfers that forward nearly all of the sender's latest inflow within a day."""
    return patterns.pass_through_transfers(
        open_ledger(spark, root).distinct_transfers()
    )


def mass_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Find senders that pay the same amount to at least ten recipients in one UTC day."""
    return patterns.mass_payouts(open_ledger(spark, root).transfers())
