"""Data quality queries over line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.loading.typed_tables import open_ledger
from tallyweir.quality import audits, completeness, validation
from tallyweir.sources.ledger import Ledger


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count accepted lines and rejections by reason for each validation rule."""
    return validation.validation_summary(Ledger.from_tables(spark, root))


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the empty count, cardinality and length of every field in every export."""
    return validation.field_profile(Ledger.from_tables(spark, root))


def block_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find the block number ranges missing from the export."""
    return completeness.block_number_gaps(open_ledger(spark, root).blocks("number"))


def sender_nonce_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find the nonce ranges missing from the export for each sender."""
    transactions = Ledger.from_tables(spark, root).numbered_transactions()
    return completeness.sender_nonce_gaps(transactions)


def block_transaction_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find blocks that are missing or do not reconcile with the transaction export."""
    ledger = open_ledger(spark, root)
    return completeness.block_transaction_reconciliation(
        ledger.transactions(), ledger.distinct_blocks("transaction_count")
    )


def double_counting_audit(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much duplicate listings and lines inflate the contract and scam totals."""
    ledger = Ledger.from_tables(spark, root)
    return audits.double_counting_audit(
        ledger.transactions(), ledger.contracts(), ledger.reports()
    )


def scam_address_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the scam payments that exact address matching misses due to case or padding."""
    ledger = open_ledger(spark, root)
    return audits.scam_address_match_audit(ledger.scam_transactions(), ledger.reports())


def corrected_scam_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return the value received per scam after deduplication and address normalisation."""
    ledger = open_ledger(spark, root)
    return audits.corrected_scam_totals(ledger.distinct_transfers(), ledger.reports())
