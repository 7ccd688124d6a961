"""Contract usage metrics. Address matching is case- and whitespace-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import recipient_totals
from tallyweir.functions import exact_sum, hex_length, non_empty, or_zero, true_divide
from tallyweir.operators.aggregates import sum_by_key
from tallyweir.operators.joins import join_totals_to_listings, skew_join
from tallyweir.operators.ordering import ranking_order, top_k, top_per_group
from tallyweir.operators.sets import find_overlapping_sets
from tallyweir.plans.results import contract_totals, count_by_address
from tallyweir.storage.scratch import materialize

# Calldata starts with "0x" followed by the method selector (eight hex digits).
_SELECTOR_CHARS = 10


def _distinct_addresses(contracts: DataFrame) -> DataFrame:
    return contracts.select("address").filter("address != ''").distinct()


def join_contracts(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join transactions to every matching listing, giving the contract ranking's detail rows."""
    calls = transactions.selectExpr(
        "line_id AS tx_line_id", "to_address AS address", "value"
    )
    listings = contracts.select(
        F.col("line_id").alias("contract_line_id"),
        "address",
        hex_length("bytecode").alias("code_chars"),
    )
    return skew_join(calls, listings, "address").select(
        "tx_line_id", "contract_line_id", "address", "value", "code_chars"
    )


def monthly_top_contracts(
    transactions: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` contracts per month with their overall rank in the previous month.

    The previous rank counts the contracts ranked at least as high, which avoids sorting each month.
    """
    totals = materialize(contract_totals(transactions, contracts, "month_start"))
    order_by = ranking_order("address", "total_value")
    top_contracts = top_per_group(
        totals, ["month_start"], order_by, k, number_as="rank_no"
    )
    top_contracts = top_contracts.withColumn(
        "month_before", F.add_months("month_start", -1)
    )
    prev_totals = totals.selectExpr(
        "address", "month_start month_before", "total_value value_before"
    )

    # Both broadcast tables have at most k rows per month.
    join_keys = ["address", "month_before"]
    top_prev_totals = prev_totals.join(
        F.broadcast(top_contracts), join_keys, "left_semi"
    )
    peer_totals = prev_totals.toDF("rival", "month_before", "rival_value")
    prev_ranks = (
        peer_totals.join(F.broadcast(top_prev_totals), "month_before")
        .filter(
            "rival_value > value_before OR (rival_value = value_before AND rival <= address)"
        )
        .groupBy(join_keys)
        .agg(F.count("*").alias("previous_rank_no"))
    )
    return top_contracts.join(prev_ranks, join_keys, "left").select(
        "month_start",
        F.col("rank_no").cast("bigint"),
        "address",
        "total_value",
        "previous_rank_no",
    )


def top_contract_gas_trend(
    transactions: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Compare the monthly mean gas offered to each top contract with the all-contract mean."""
    usage = transactions.groupBy(
        F.col("to_address").alias("address"), "month_start"
    ).agg(
        F.sum("value").alias("value"),
        F.count("gas").alias("call_count"),
        exact_sum("gas").alias("gas"),
    )
    usage = materialize(
        join_totals_to_listings(usage, count_by_address(contracts), "address")
    )
    weighted_totals = sum_by_key(
        usage, "address", F.col("value") * F.col("listing_count")
    )
    top_contracts = top_k(weighted_totals, "address", "total", k)
    monthly_avg_gas = usage.groupBy("month_start").agg(
        true_divide(F.sum("gas"), F.sum("call_count")).alias("all_contracts_avg_gas")
    )
    return (
        usage.filter("call_count > 0")
        .join(F.broadcast(top_contracts), "address", "left_semi")
        .join(monthly_avg_gas, "month_start")
        .withColumn("avg_gas", true_divide("gas", "call_count"))
        .select(
            "address", "month_start", "call_count", "avg_gas", "all_contracts_avg_gas"
        )
    )


def contract_method_usage(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate calls, distinct senders and value per contract method, flagging declared ones."""
    prefix = F.substring("input", 1, _SELECTOR_CHARS)
    selector = F.when(F.length(prefix) == _SELECTOR_CHARS, prefix).otherwise("")
    usage = transactions.groupBy(
        F.col("to_address").alias("address"), selector.alias("selector")
    ).agg(
        F.count("*").alias("call_count"),
        F.count_distinct(non_empty("from_address")).alias("sender_count"),
        F.sum("value").alias("total_value"),
    )
    declared_methods = (
        contracts.select(
            "address", F.explode(F.split("function_sighashes", ";")).alias("selector")
        )
        .filter("selector != ''")
        .distinct()
        .withColumn("is_declared", F.lit(True))
    )
    calls = skew_join(usage, _distinct_addresses(contracts), "address", "left_semi")
    return calls.join(declared_methods, ["address", "selector"], "left").fillna(
        {"is_declared": False}
    )


def bytecode_clones(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Group contracts with identical bytecode and total the transactions each group received."""
    code_hashes = (
        contracts.filter("address != '' AND length(bytecode) > 2")
        .select(F.sha2("bytecode", 256).alias("code_sha256"), "address")
        .distinct()
    )
    return (
        skew_join(code_hashes, recipient_totals(transactions), "address", "left")
        .groupBy("code_sha256")
        .agg(
            F.count("*").alias("address_count"),
            F.min("address").alias("first_address"),
            or_zero(F.sum("tx_count")).alias("tx_count"),
            or_zero(F.sum("total_value")).alias("total_value"),
        )
        .filter("address_count >= 2")
    )


def contracts_used_together(
    transactions: DataFrame, contracts: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Return contract pairs sharing at least ``min_shared`` senders, with Jaccard similarity."""
    senders = transactions.filter("from_address != ''").selectExpr(
        "to_address AS address", "from_address"
    )
    callers = skew_join(
        senders.distinct(), _distinct_addresses(contracts), "address", "left_semi"
    )
    return find_overlapping_sets(materialize(callers), min_shared).selectExpr(
        "set_a AS address_a",
        "set_b AS address_b",
        "shared AS shared_senders",
        "shared / (size_a + size_b - shared) AS overlap",
    )
