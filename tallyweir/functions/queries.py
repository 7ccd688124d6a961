"""Queries that apply the column functions to a full export, read from its line tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir import functions
from tallyweir.plans.results import hex_field_lengths
from tallyweir.sources.layouts import TRANSACTIONS
from tallyweir.sources.ledger import Ledger


def split_field(spark: SparkSession, root: str) -> DataFrame:
    """Extract the recipient from each transaction line, or null if it has too few fields."""
    recipient = functions.split_field("line", TRANSACTIONS.position("to_address"))
    lines = Ledger.from_tables(spark, root).lines(TRANSACTIONS)
    return lines.select("line_id", recipient.alias("to_address"))


def parse_integer(spark: SparkSession, root: str) -> DataFrame:
    """Return the raw and parsed value field of each transaction line."""
    value_text = functions.split_field("line", TRANSACTIONS.position("value"))
    lines = Ledger.from_tables(spark, root).lines(TRANSACTIONS)
    raw_values = lines.select("line_id", value_text.alias("value_text"))
    return raw_values.withColumn("value", functions.parse_amount("value_text"))


def month_label(spark: SparkSession, root: str) -> DataFrame:
    """Label each transaction with its UTC month, e.g. ``01 2018``."""
    month = functions.month_label("block_timestamp").alias("month")
    transactions = Ledger.from_tables(spark, root).transactions()
    return transactions.select("line_id", "block_timestamp", month)


def month_label_short(spark: SparkSession, root: str) -> DataFrame:
    """Label each transaction with its UTC month in short form, e.g. ``01 18``."""
    month = functions.month_label_short("block_timestamp").alias("month")
    transactions = Ledger.from_tables(spark, root).transactions()
    return transactions.select("line_id", "block_timestamp", month)


def hex_length(spark: SparkSession, root: str) -> DataFrame:
    """Count the digits in each of the five hex fields of every block."""
    return hex_field_lengths(Ledger.from_tables(spark, root).blocks(), "line_id")


def true_divide(spark: SparkSession, root: str) -> DataFrame:
    """Compute each block's gas utilization: gas used divided by gas limit."""
    blocks = Ledger.from_tables(spark, root).blocks("gas_used", "gas_limit")
    utilization = functions.true_divide("gas_used", "gas_limit").alias("gas_used_share")
    return blocks.select("line_id", "gas_used", "gas_limit", utilization)
