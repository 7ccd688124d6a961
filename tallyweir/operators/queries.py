"""Queries that apply the generic operators to a ledger read from line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions import format_month_short
from tallyweir.loading.typed_tables import open_ledger
from tallyweir.operators import aggregates, joins, ordering, projections
from tallyweir.plans.results import hex_field_lengths, monthly_totals
from tallyweir.sources.layouts import BLOCK_HEX_FIELDS
from tallyweir.storage.scratch import materialize


def _read_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_ledger(spark, root).transactions()


def filter_category(spark: SparkSession, root: str) -> DataFrame:
    """Return the reports whose category is exactly Phishing."""
    phishing = projections.filter_category(
        open_ledger(spark, root).reports(), "Phishing"
    )
    return phishing.select("line_id", "scam_id", "address", "category")


def project_key_measure(spark: SparkSession, root: str) -> DataFrame:
    """Select the recipient and value of each transaction."""
    return _read_transactions(spark, root).select("to_address", "value")


def label_columns(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per block and hex field, with the field's name and digit count."""
    lengths = hex_field_lengths(open_ledger(spark, root).blocks(), "line_id")
    return projections.unpivot_columns(lengths, BLOCK_HEX_FIELDS, "hex_chars")


def broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Join each month's total value to its transaction count."""
    monthly = materialize(monthly_totals(_read_transactions(spark, root)))
    sums = monthly.selectExpr("month_start", "total_value AS total")
    counts = monthly.selectExpr("month_start", "tx_count AS row_count")
    return joins.broadcast_lookup(sums, counts, "month_start")


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Count transactions per sender."""
    return aggregates.count_by_key(
        _read_transactions(spark, root), "from_address", "tx_count"
    )


def sum_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Return the exact total transaction value per sender."""
    return aggregates.sum_by_key(
        _read_transactions(spark, root), "from_address", "value", "total_value"
    )


def mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Return the mean transaction value per sender."""
    return aggregates.mean_by_key(
        _read_transactions(spark, root), "from_address", "value", "avg_value"
    )


def sum_and_count(spark: SparkSession, root: str) -> DataFrame:
    """Return the total value and count of all transactions."""
    transactions = _read_transactions(spark, root)
    return aggregates.sum_and_count(
        transactions, {"total_value": transactions["value"]}
    )


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """Return the top ten senders by total value."""
    return ordering.top_k(sum_by_key(spark, root), "from_address", "total_value", 10)


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Return all miners sorted by total block size, descending."""
    blocks = open_ledger(spark, root).sized_blocks()
    totals = aggregates.sum_by_key(blocks, "miner", "size", "total_size")
    return ordering.sort_by_measure(totals, "miner", "total_size")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Return the total value per short month label, sorted lexicographically by label."""
    monthly = aggregates.sum_by_key(
        _read_transactions(spark, root), "month_start", "value"
    )
    month_label = format_month_short("month_start").alias("month")
    totals = aggregates.sum_by_key(monthly, month_label, "total", "total_value")
    return ordering.sort_by_key(totals, "month")


def first_n(spark: SparkSession, root: str) -> DataFrame:
    """Preview the block export by returning the first 50 blocks by block number."""
    blocks = (
        open_ledger(spark, root).blocks("number").select("line_id", "number", "hash")
    )
    return ordering.first_n(blocks, ["number", "line_id"], 50, number_as="row_no")
