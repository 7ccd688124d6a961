"""Token transfer analytics. Amounts are encoded in calldata, so rankings by value omit them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import explode_transfer_directions
from tallyweir.functions import parse_hex, sum_if
from tallyweir.operators.joins import skew_join
from tallyweir.operators.ordering import get_latest_records

# "0x", an 8-digit hex selector, and two 64-digit ABI words: the recipient and the amount.
_TRANSFER_CALL = r"\A0x[0-9a-fA-F]{136}\z"
# 1-based (start, length) of the address within the first word and of the whole second word.
_RECIPIENT, _AMOUNT = (35, 40), (75, 64)


def extract_token_transfers(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Decode token transfer calls into ``token``, ``from_address``, ``to_address`` and ``value``.

    Deduplication keeps the latest delivered record per hash, even if it is not a transfer. Amounts
    over 38 digits, such as unlimited allowances, are excluded. Calls are decoded during the scan to
    avoid shuffling the ``input`` column.
    """
    transfer = F.struct(
        F.col("to_address").alias("token"),
        "from_address",
        F.concat(F.lit("0x"), F.lower(F.substring("input", *_RECIPIENT))).alias(
            "to_address"
        ),
        parse_hex(F.substring("input", *_AMOUNT)).alias("value"),
    )
    is_transfer_call = F.col("input").rlike(_TRANSFER_CALL) & (
        F.col("from_address") != ""
    )
    decoded = transactions.filter("hash != ''").select(
        "hash",
        "delivered_at",
        "line_id",
        F.when(is_transfer_call, transfer).alias("move"),
    )
    transfers = (
        get_latest_records(decoded, "hash").select("move.*").filter("value IS NOT NULL")
    )
    tokens = (
        contracts.filter("is_token AND address != ''")
        .selectExpr("address AS token")
        .distinct()
    )
    return skew_join(transfers, tokens, "token", "left_semi")


def token_balances(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the received, sent and net amounts per token and holder.

    Minting is not tracked, so each token's net balances sum to zero.
    """
    is_sent = F.col("is_sent")
    return (
        explode_transfer_directions(extract_token_transfers(transactions, contracts))
        .groupBy("token", F.col("address").alias("holder"))
        .agg(
            sum_if(~is_sent, "value").alias("received_amount"),
            sum_if(is_sent, "value").alias("sent_amount"),
        )
        .withColumn("net_balance", F.col("received_amount") - F.col("sent_amount"))
    )
