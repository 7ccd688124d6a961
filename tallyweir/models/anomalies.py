"""Transaction anomaly scores relative to each sender's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import COIN, or_zero, utc_day
from tallyweir.operators.joins import broadcast_lookup, skew_join
from tallyweir.operators.ordering import get_latest_records
from tallyweir.storage.scratch import materialize

# Prior standard deviation of each log-scaled feature, before observing a sender's history.
_PRIOR_STDDEV = {"amount": 2.0, "fee": 0.4}
# Weight of the prior, as an equivalent number of transactions.
_PRIOR_WEIGHT = 3
# Dust threshold: amounts well below a thousandth of a coin are scaled to approximately zero.
_DUST = COIN // 1000


def transaction_anomalies(transactions: DataFrame) -> DataFrame:
    """Score every distinct transaction with a sender against that sender's other transactions.

    ``amount_z`` and ``fee_z`` are z-scores, where the fee is the gas price relative to the daily
    geometric mean. ``recipient_surprise`` is high when a sender that usually pays repeat recipients
    pays a new one. ``score`` sums the three components in nats, and ``main_reason`` names the
    largest. Baselines are leave-one-out, so an outlier cannot skew its own baseline.
    """
    deduplicated = get_latest_records(
        transactions.filter("hash != '' AND from_address != ''"), "hash"
    )
    features = materialize(
        deduplicated.select(
            "hash",
            "line_id",
            "from_address",
            "to_address",
            "value",
            utc_day("block_timestamp").alias("utc_day"),
            F.asinh(F.col("value").cast("double") / _DUST).alias("amount"),
            F.ln("gas_price").alias("log_price"),
        )
    )
    daily_prices = features.groupBy("utc_day").agg(
        F.avg("log_price").alias("going_price")
    )
    features = broadcast_lookup(features, daily_prices, "utc_day")
    features = features.withColumn("fee", F.col("log_price") - F.col("going_price"))

    moments = {
        f"{name}_{moment}": aggregate
        for name in _PRIOR_STDDEV
        for moment, aggregate in (
            ("count", F.count(name)),
            ("sum", F.sum(name)),
            ("squares", F.sum(F.col(name) * F.col(name))),
        )
    }
    pair_stats = materialize(
        features.groupBy("from_address", "to_address").agg(
            F.count("*").alias("pair_count"),
            *(m.alias(name) for name, m in moments.items()),
        )
    )
    sender_stats = pair_stats.groupBy("from_address").agg(
        (F.sum("pair_count") - 1).alias("history_count"),
        F.count_if(F.col("pair_count") == 1).alias("one_off_count"),
        *(F.sum(name).alias(name) for name in moments),
    )
    pair_keys = ["from_address", "to_address"]
    enriched = skew_join(
        features, pair_stats.select(*pair_keys, "pair_count"), pair_keys
    )
    enriched = skew_join(enriched, sender_stats, "from_address")

    # Good-Turing estimate of the probability of a new recipient, based on those paid only once.
    new_recipient_prob = F.col("one_off_count") / (F.col("history_count") + 1)
    surprisal = F.when(
        F.col("pair_count") == 1, F.ln(1 / new_recipient_prob)
    ).otherwise(0.0)
    components = {
        "amount": F.col("amount_z") ** 2 / 2,
        "fee": F.col("fee_z") ** 2 / 2,
        "recipient": F.col("recipient_surprise"),
    }
    largest = F.greatest(
        *(
            F.struct(score.alias("part"), F.lit(name).alias("name"))
            for name, score in components.items()
        )
    )
    return enriched.select(
        "hash",
        "line_id",
        "from_address",
        "to_address",
        "value",
        "history_count",
        _leave_one_out_z_score("amount").alias("amount_z"),
        _leave_one_out_z_score("fee").alias("fee_z"),
        surprisal.alias("recipient_surprise"),
    ).withColumns(
        {
            "score": sum(components.values()),
            "main_reason": F.when(largest["part"] > 0, largest["name"]),
        }
    )


def _leave_one_out_z_score(feature: str) -> Column:
    """Return a feature's z-score against the sender's other transactions, or 0 if none exist."""
    value = F.col(feature)
    n = F.col(f"{feature}_count") - 1
    mean = (F.col(f"{feature}_sum") - value) / n
    sum_sq_dev = F.greatest(
        F.col(f"{feature}_squares") - value * value - n * mean * mean, F.lit(0.0)
    )
    variance = (sum_sq_dev + _PRIOR_WEIGHT * _PRIOR_STDDEV[feature] ** 2) / (
        n - 1 + _PRIOR_WEIGHT
    )
    return or_zero(F.when(n > 0, (value - mean) / F.sqrt(variance * (1 + 1 / n))))
