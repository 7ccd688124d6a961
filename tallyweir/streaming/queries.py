"""Queries that replay line tables through a streaming job and return its final stored result."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources.ledger import Ledger
from tallyweir.storage.scratch import scratch_folder
from tallyweir.streaming.alerts import ScamAlertsStream
from tallyweir.streaming.feeds import (
    DistinctTransactionsStream,
    TransactionBlocksStream,
)
from tallyweir.streaming.notices import VictimNoticesStream
from tallyweir.streaming.replay import replay
from tallyweir.streaming.sessions import SenderSessionsStream
from tallyweir.streaming.totals import (
    DailyCloseStream,
    MonthlyTotalsStream,
    TopContractsStream,
)


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the running transaction count and mean value per month."""
    job = MonthlyTotalsStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))


def stream_top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the top ten contracts by value received."""
    ledger = Ledger.from_tables(spark, root)
    return replay(
        TopContractsStream(spark, scratch_folder(spark), ledger.contracts()), ledger
    )


def stream_daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Close each day an hour after midnight and record late transactions separately."""
    job = DailyCloseStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))


def stream_scam_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raise one alert when a reported address has received ten coins."""
    ledger = Ledger.from_tables(spark, root)
    return replay(
        ScamAlertsStream(spark, scratch_folder(spark), ledger.reports()), ledger
    )


def stream_distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the raw transaction feed into an append-only table."""
    job = DistinctTransactionsStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))


def stream_transaction_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Join the transaction and block feeds to identify each transaction's miner."""
    job = TransactionBlocksStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))


def stream_sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessionize each sender's transactions, including late arrivals."""
    job = SenderSessionsStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))


def stream_victim_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notify each payer once per reported address it paid, however late the report arrives."""
    job = VictimNoticesStream(spark, scratch_folder(spark))
    return replay(job, Ledger.from_tables(spark, root))
