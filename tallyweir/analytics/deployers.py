"""Attribution of contracts to their deployers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import recipient_totals
from tallyweir.functions import fingerprint, hex_length, or_zero
from tallyweir.operators.joins import skew_join
from tallyweir.operators.ordering import get_earliest_records
from tallyweir.storage.scratch import materialize

_CREATION_KEY = ("block_number", "code")


def contract_deployers(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract's deployer and the total value received by that deployer's contracts.

    A transaction with no recipient is matched to contracts in the same block whose bytecode equals
    its input; the earliest delivered match is used. Deployer columns are null if there is no match,
    e.g. when the contract was deployed by another contract.
    """
    totals = materialize(_recipient_totals_and_creations(transactions))
    listings = materialize(
        contracts.filter("address != ''").select(
            "address", "block_number", fingerprint("bytecode").alias("code")
        )
    )
    creations = totals.filter("creation IS NOT NULL").select("creation.*")
    matches = skew_join(
        listings, get_earliest_records(creations, *_CREATION_KEY), _CREATION_KEY
    )
    deployments = materialize(
        listings.select("address")
        .distinct()
        .join(totals.filter("address != ''"), "address", "left")
        .join(get_earliest_records(matches, "address"), "address", "left")
        .withColumn("received_value", or_zero("total_value"))
        .select("address", "received_value", "deployer", "creation_hash")
    )

    attributed = deployments.filter("deployer IS NOT NULL")
    deployer_totals = attributed.groupBy("deployer").agg(
        F.count("*").alias("deployer_contracts"),
        F.sum("received_value").alias("deployer_value"),
    )
    return deployments.filter("deployer IS NULL").unionByName(
        skew_join(attributed, deployer_totals, "deployer"), allowMissingColumns=True
    )


def _recipient_totals_and_creations(transactions: DataFrame) -> DataFrame:
    """Compute recipient totals and one row per contract ``creation`` in a single pass."""
    is_creation = F.expr(
        "to_address = '' AND from_address != '' AND block_number IS NOT NULL"
    )
    creation_struct = F.struct(
        "block_number",
        fingerprint("input").alias("code"),
        "delivered_at",
        "line_id",
        F.col("from_address").alias("deployer"),
        F.col("hash").alias("creation_hash"),
    )
    creation_or_null = F.when(is_creation & (hex_length("input") > 0), creation_struct)
    return recipient_totals(
        transactions.withColumn("creation", creation_or_null), "creation"
    )
