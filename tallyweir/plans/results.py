"""Query plans for the ten published results, built on typed records from any source.

Inputs are not deduplicated: duplicate transactions are all counted, and an address listed twice
is credited twice. Functions that take transactions also accept ``aggregate_by_month`` output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import (
    format_month,
    format_month_short,
    hex_length,
    true_divide,
)
from tallyweir.operators.aggregates import count_by_key, sum_and_count, sum_by_key
from tallyweir.operators.joins import join_totals_to_listings, skew_join
from tallyweir.operators.ordering import sort_by_key, top_k
from tallyweir.operators.projections import filter_category, unpivot_columns
from tallyweir.sources.layouts import BLOCK_HEX_FIELDS


def aggregate_by_month(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate transaction count and value by month and any extra columns, such as the recipient.

    The published results need only these aggregates, so a run can parse the transaction export once.
    """
    return transactions.groupBy("month_start", *group_cols).agg(
        F.count("*").alias("tx_count"), F.sum("value").alias("value")
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Return ``tx_count`` and ``total_value`` for each ``month_start`` that has transactions."""
    tx_count = F.sum("tx_count") if "tx_count" in transactions.columns else F.count("*")
    return transactions.groupBy("month_start").agg(
        tx_count.alias("tx_count"), F.sum("value").alias("total_value")
    )


def add_month_label_and_average(totals: DataFrame) -> DataFrame:
    """Add the ``month`` label and ``avg_value`` to monthly totals."""
    return totals.withColumns(
        {
            "month": format_month("month_start"),
            "avg_value": true_divide("total_value", "tx_count"),
        }
    )


def monthly_tx_count(transactions: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the number of transactions per UTC month, oldest first."""
    sorted_totals = sort_by_key(monthly_totals(transactions), "month_start", limit)
    return add_month_label_and_average(sorted_totals).select("month", "tx_count")


def monthly_avg_value(transactions: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the mean transaction value per UTC month, oldest first."""
    sorted_totals = sort_by_key(monthly_totals(transactions), "month_start", limit)
    return add_month_label_and_average(sorted_totals).select("month", "avg_value")


def received(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``value`` by recipient ``address`` and any extra grouping columns."""
    keys = [F.col("to_address").alias("address"), *group_cols]
    return transactions.groupBy(*keys).agg(F.sum("value").alias("value"))


def count_by_address(listings: DataFrame) -> DataFrame:
    """Count contract listings or scam reports per address."""
    return count_by_key(listings, "address", "listing_count")


def contract_totals(
    transactions: DataFrame, contracts: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute each contract's ``total_value`` as its value received times its listing count."""
    joined = join_totals_to_listings(
        received(transactions, *group_cols), count_by_address(contracts), "address"
    )
    return joined.selectExpr(
        "address", *group_cols, "value * listing_count AS total_value"
    )


def top_contracts(
    transactions: DataFrame, contracts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` contracts by value received."""
    return top_k(contract_totals(transactions, contracts), "address", "total_value", k)


def top_miners(sized_blocks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` miners by total block size."""
    return top_k(
        sum_by_key(sized_blocks, "miner", "size", "total_size"),
        "miner",
        "total_size",
        k,
    )


def hex_field_lengths(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the digit count of each hex field for every block."""
    return blocks.select(
        *passthrough_cols,
        *(hex_length(field).alias(field) for field in BLOCK_HEX_FIELDS)
    )


def block_hex_overhead(lengths: DataFrame) -> DataFrame:
    """Sum the character counts from ``hex_field_lengths`` for each of the five hex fields."""
    totals = sum_and_count(lengths, {field: F.col(field) for field in BLOCK_HEX_FIELDS})
    unpivoted = unpivot_columns(totals, BLOCK_HEX_FIELDS, "hex_chars")
    return unpivoted.select("field", "hex_chars", "row_count")


def sum_value_by_scam_report(
    scam_transactions: DataFrame, reports: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the ``value`` paid to each reported address, per report and any extra grouping columns.

    All five scam results aggregate these rows. The monthly ones require grouping by ``month_start``.
    """
    reported_addresses = reports.select("address").distinct()
    address_totals = received(scam_transactions, *group_cols).join(
        reported_addresses, "address", "left_semi"
    )
    return skew_join(
        reports.select("address", "scam_id", "category"), address_totals, "address"
    )


def top_scams(report_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` scams by value received across all their addresses."""
    totals = sum_by_key(report_totals, "scam_id", "value", "total_value")
    return top_k(totals, "scam_id", "total_value", k)


def top_scam_categories(report_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` scam categories by value received. Category names are not normalised."""
    totals = sum_by_key(report_totals, "category", "value", "total_value")
    return top_k(totals, "category", "total_value", k)


def monthly_category_value(
    report_totals: DataFrame, category: str, limit: int | None = None
) -> DataFrame:
    """Return a category's monthly totals, sorted by month label: ``01 18`` precedes ``12 17``."""
    month = format_month_short("month_start").alias("month")
    totals = sum_by_key(
        filter_category(report_totals, category), month, "value", "total_value"
    )
    return sort_by_key(totals, "month", limit)
