"""Detect payment patterns that inflate transaction volume or obscure the flow of funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import DAY_SECONDS, utc_day
from tallyweir.operators.joins import skew_join
from tallyweir.operators.running import as_of_join
from tallyweir.storage.scratch import materialize, temporary_table

_PAIR = ["address_a", "address_b"]


def wash_round_trips(
    distinct_transfers: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Find address pairs that send the same amount back and forth within a time limit.

    To avoid a pairwise self-join, transfers are grouped into time buckets of ``within_seconds``.
    A pair's transfers with the same direction, amount and bucket form one continuous match
    interval. A transfer counts as mirrored if it falls within an opposite-direction interval from
    its own or an adjacent bucket.
    """
    candidates = _filter_bidirectional_transfers(distinct_transfers)
    candidates = candidates.withColumn(
        "period", F.floor(F.col("time") / within_seconds)
    )

    join_keys = [*_PAIR, "a_to_b", "value", "period"]
    intervals = candidates.groupBy(join_keys).agg(
        (F.min("time") - within_seconds).alias("since"),
        (F.max("time") + within_seconds).alias("until"),
    )
    # Each key collects at most three intervals: from the previous, current and next buckets.
    reverse_intervals = (
        intervals.withColumn("a_to_b", ~F.col("a_to_b"))
        .withColumn("period", F.expr("explode(sequence(period - 1, period + 1))"))
        .groupBy(join_keys)
        .agg(F.collect_list(F.struct("since", "until")).alias("spans"))
    )
    return (
        skew_join(candidates, reverse_intervals, join_keys)
        .filter(
            F.exists(
                "spans", lambda span: F.col("time").between(span.since, span.until)
            )
        )
        .groupBy(_PAIR)
        .agg(
            F.count("*").alias("mirrored_count"),
            F.sum("value").alias("mirrored_value"),
            F.max("total_value").alias("total_value"),
        )
    )


def _filter_bidirectional_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers of the few pairs with payments in both directions, adding the pair total."""
    pair_transfers = transfers.selectExpr(
        "least(from_address, to_address) AS address_a",
        "greatest(from_address, to_address) AS address_b",
        "from_address < to_address AS a_to_b",
        "value",
        "block_timestamp AS time",
    )
    with temporary_table(pair_transfers) as df:
        pairs = df.groupBy(_PAIR).agg(
            F.sum("value").alias("total_value"),
            F.expr("min(a_to_b) != max(a_to_b) AS two_way"),
        )
        return materialize(
            skew_join(df, pairs.filter("two_way").drop("two_way"), _PAIR)
        )


def pass_through_transfers(
    distinct_transfers: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Find transfers that forward 90% to 100% of the sender's latest inflow within a time limit.

    If several inflows share a timestamp, the largest is used, with ties broken by smallest hash.
    """
    projected = distinct_transfers.selectExpr(
        "from_address", "to_address", "block_timestamp AS time", "hash", "value"
    )
    # Subtracting from zero preserves all 38 digits of precision; unary negation keeps only 34.
    value_desc = 0 - F.col("value")
    with temporary_table(projected) as transfers:
        sent = transfers.selectExpr("from_address AS address", "time", "hash", "value")
        received = transfers.selectExpr(
            "to_address AS address", "time", "hash", "value"
        )
        matched = as_of_join(
            sent, received, "address", "time", [value_desc], strictly_before=True
        )
    return (
        matched.selectExpr(
            "hash AS out_hash",
            "address",
            "value AS out_value",
            "match.hash AS in_hash",
            "match.value AS in_value",
            "time - match.time AS held_seconds",
        )
        .filter(F.col("held_seconds") <= within_seconds)
        .filter(
            "out_value <= in_value AND try_multiply(in_value - out_value, 10) <= in_value"
        )
    )


def mass_payouts(transfers: DataFrame, min_recipients: int = 10) -> DataFrame:
    """Find senders that pay the same amount to many distinct recipients in one UTC day."""
    return (
        transfers.groupBy(
            "from_address", utc_day("block_timestamp").alias("utc_day"), "value"
        )
        .agg(
            F.count_distinct("to_address").alias("recipient_count"),
            F.min("block_timestamp").alias("first_sent"),
            F.max("block_timestamp").alias("last_sent"),
        )
        .filter(F.col("recipient_count") >= min_recipients)
    )
