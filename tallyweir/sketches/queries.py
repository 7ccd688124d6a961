"""Approximate queries over line tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.loading.typed_tables import open_ledger
from tallyweir.sketches import summaries
from tallyweir.sketches.similar_code import similar_bytecode
from tallyweir.storage.scratch import scratch_folder


def approx_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct senders and recipients per period from stored monthly sketches."""
    transactions = open_ledger(spark, root).transactions()
    table = summaries.address_summary_table(spark, scratch_folder(spark))
    table.write(
        table.next_batch_no(), summaries.monthly_address_summaries(transactions)
    )
    return summaries.estimate_active_addresses(table.read())


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction value per month."""
    return summaries.estimate_value_quantiles(open_ledger(spark, root).transactions())


def approx_heavy_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Find each year's most frequent recipients without exact per-address counts."""
    return summaries.find_frequent_recipients(open_ledger(spark, root).transactions())


def approx_similar_bytecode(spark: SparkSession, root: str) -> DataFrame:
    """Find near-duplicate contract bytecode."""
    return similar_bytecode(open_ledger(spark, root).contracts())
