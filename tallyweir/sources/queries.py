"""Queries that run each parsing step against a root directory of line tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import split_fields
from tallyweir.sources import lines, records
from tallyweir.sources.layouts import BLOCKS, LAYOUTS, TRANSACTION_RULE, TRANSACTIONS
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.scratch import scratch_folder


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export the transaction lines as text and read them back unchanged."""
    exports_root = scratch_folder(spark)
    lines.write_exports(spark, root, exports_root, [TRANSACTIONS])
    return lines.scan_lines(spark, lines.export_path(exports_root, TRANSACTIONS))


def scan_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Export all four tables as text, then count lines and characters by export and field count."""
    exports_root = scratch_folder(spark)
    lines.write_exports(spark, root, exports_root)
    export_dfs = [
        lines.scan_dataset(spark, exports_root, layout).withColumn(
            "export_name", F.lit(layout.name)
        )
        for layout in LAYOUTS
    ]
    return (
        reduce(DataFrame.union, export_dfs)
        .groupBy("export_name", F.size(split_fields("line")).alias("field_count"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.length("line")).alias("char_count"),
        )
    )


def filter_field_count(spark: SparkSession, root: str) -> DataFrame:
    """Return the transaction lines that have exactly 15 fields."""
    lines_df = lines.read_line_table(spark, root, TRANSACTIONS)
    return records.filter_field_count(lines_df, TRANSACTIONS.width).select(
        "line_id", "line"
    )


def filter_integer_fields(spark: SparkSession, root: str) -> DataFrame:
    """Return transactions whose value and timestamp parse as integers, ignoring field count."""
    typed_df = records.project_fields(
        lines.read_line_table(spark, root, TRANSACTIONS), TRANSACTIONS
    )
    integer_fields = TRANSACTION_RULE.integer_fields
    return records.filter_integer_fields(typed_df, integer_fields).select(
        "line_id", *integer_fields
    )


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parse the fields used by the published results from every transaction line."""
    typed_df = records.project_fields(
        lines.read_line_table(spark, root, TRANSACTIONS), TRANSACTIONS
    )
    return typed_df.select("line_id", "to_address", "value", "gas", "block_timestamp")


def clean_scam_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Return the parsed transactions included in scam totals."""
    transactions = Ledger.from_tables(spark, root).scam_transactions()
    return transactions.selectExpr("line_id", *TRANSACTIONS.fields)


def clean_sized_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Return the parsed blocks included in miner totals."""
    return (
        Ledger.from_tables(spark, root)
        .sized_blocks()
        .selectExpr("line_id", *BLOCKS.fields)
    )
