"""Audits of the errors that duplicates and exact address matching cause in the published totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import fingerprint, or_zero, plain_address, sum_if
from tallyweir.operators.aggregates import sum_by_key
from tallyweir.operators.joins import join_totals_to_listings, skew_join
from tallyweir.plans.results import received


def double_counting_audit(
    transactions: DataFrame, contracts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find listed addresses whose published total is inflated by duplicate listings or lines.

    ``reported_value`` includes duplicates, as published; ``once_value`` is the deduplicated total.
    """
    listings = contracts.selectExpr("'contracts' AS list_name", "address").union(
        reports.selectExpr("'scams' AS list_name", "address")
    )
    listing_counts = listings.groupBy("list_name", "address").agg(
        F.count("*").alias("listing_count")
    )
    distinct_lines = transactions.groupBy(
        F.col("to_address").alias("address"),
        F.isnotnull("gas").alias("has_gas"),
        fingerprint("line"),
        "value",
    ).agg(F.count("*").alias("copies"))
    measures = {
        "tx_count": F.sum("copies"),
        "distinct_tx_count": F.count("*"),
        "all_value": F.sum(F.col("value") * F.col("copies")),
        "once_value": F.sum("value"),
    }
    address_totals = distinct_lines.groupBy("address", "has_gas").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        join_totals_to_listings(address_totals, listing_counts, "address")
        .filter("list_name = 'contracts' OR has_gas")
        .groupBy("list_name", "address", "listing_count")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter("listing_count > 1 OR tx_count > distinct_tx_count")
        .selectExpr(
            "list_name",
            "address",
            "listing_count",
            "tx_count",
            "distinct_tx_count",
            "all_value * listing_count AS reported_value",
            "once_value",
        )
    )


def scam_address_match_audit(
    scam_transactions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find reported addresses with payments left unmatched by case or padding differences."""
    payments = scam_transactions.selectExpr(
        "to_address AS address", "value", "false AS is_report"
    )
    reported_addresses = reports.filter("trim(address) != ''").selectExpr(
        "address", "NULL AS value", "true AS is_report"
    )
    raw_address_totals = (
        payments.union(reported_addresses)
        .groupBy("address")
        .agg(
            F.count("value").alias("tx_count"),
            F.sum("value").alias("value"),
            F.bool_or("is_report").alias("is_reported"),
        )
    )
    is_exact_match = F.col("is_reported")
    return (
        raw_address_totals.groupBy(plain_address("address").alias("plain_address"))
        .agg(
            F.bool_or(is_exact_match).alias("has_report"),
            sum_if(is_exact_match, "tx_count").alias("matched_count"),
            sum_if(is_exact_match, "value").alias("matched_value"),
            sum_if(~is_exact_match, "tx_count").alias("missed_count"),
            sum_if(~is_exact_match, "value").alias("missed_value"),
        )
        .filter("has_report AND missed_count > 0")
        .drop("has_report")
    )


def corrected_scam_totals(
    distinct_transfers: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the value received per scam (0 if none), corrected for the errors both audits report.

    Each transfer is counted once per scam, and address matching ignores case and padding.
    """
    normalised_address = plain_address("address").alias("address")
    address_totals = sum_by_key(
        received(distinct_transfers), normalised_address, "value"
    )
    listings = reports.select("scam_id", normalised_address).distinct()
    report_totals = skew_join(
        listings, address_totals.filter("address != ''"), "address", "left"
    )
    return sum_by_key(report_totals, "scam_id", or_zero("total"), "total_value")
