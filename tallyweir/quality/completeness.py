"""Completeness checks that find records missing from the exports so they can be backfilled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import non_empty, or_zero, plain_address
from tallyweir.operators.running import add_running_aggregates, max_before


def _find_sequence_gaps(df: DataFrame, sequence_col: str, *keys: str) -> DataFrame:
    """Find missing ranges between the minimum and maximum of ``sequence_col``, per key."""
    distinct_values = df.select(*keys, F.col(sequence_col).alias("present")).distinct()
    return (
        add_running_aggregates(
            distinct_values, keys, ["present"], previous=max_before("present")
        )
        .filter("previous + 1 < present")
        .selectExpr(
            *keys,
            "previous + 1 AS first_missing",
            "present - 1 AS last_missing",
            "present - 1 - previous AS missing_count",
        )
    )


def block_number_gaps(blocks: DataFrame) -> DataFrame:
    """Find missing ranges between the minimum and maximum block numbers."""
    return _find_sequence_gaps(blocks, "number")


def sender_nonce_gaps(transactions: DataFrame) -> DataFrame:
    """Find missing nonce ranges per normalised sender address.

    A sender's nonces are consecutive, so each missing nonce indicates a missing transaction.
    Pass every line with the expected field count: one with a malformed value is not missing.
    """
    normalised = transactions.withColumn("from_address", plain_address("from_address"))
    return _find_sequence_gaps(
        normalised.filter("from_address != '' AND nonce >= 0"), "nonce", "from_address"
    )


def block_transaction_reconciliation(
    transactions: DataFrame, distinct_blocks: DataFrame
) -> DataFrame:
    """Find blocks that are missing or whose declared and actual transaction counts differ."""
    found_by_block = (
        transactions.filter("block_hash != ''")
        .groupBy("block_hash")
        .agg(F.count_distinct(non_empty("hash")).alias("found_count"))
    )
    declared_by_block = distinct_blocks.selectExpr(
        "hash block_hash", "transaction_count declared_count"
    )
    found_count = or_zero("found_count")
    declared_count = F.col("declared_count")
    problem = (
        F.when(declared_count.isNull(), "missing_block")
        .when(found_count < declared_count, "too_few")
        .when(found_count > declared_count, "too_many")
    )
    return (
        declared_by_block.join(found_by_block, "block_hash", "full")
        .withColumns({"found_count": found_count, "problem": problem})
        .filter("problem IS NOT NULL")
    )
