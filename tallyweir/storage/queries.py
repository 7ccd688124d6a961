"""Queries that write results computed from a root directory of line tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.aggregates import sum_by_key
from tallyweir.sources.ledger import Ledger
from tallyweir.storage import json_results
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import scratch_folder


def write_json(spark: SparkSession, root: str) -> DataFrame:
    """Write each recipient's total as JSON and read it back without loss of precision."""
    transactions = Ledger.from_tables(spark, root).transactions()
    totals = sum_by_key(transactions, "to_address", "value", "total_value")
    uri = join_path(scratch_folder(spark), "recipient_totals")
    json_results.write_json(totals, uri)
    return json_results.read_json(spark, uri, totals.schema)
