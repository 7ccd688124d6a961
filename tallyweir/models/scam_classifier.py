"""Classifier that learns from the activity of reported addresses to detect unreported scams."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.analytics.addresses import explode_transfer_directions
from tallyweir.forensics.scams import flag_reported
from tallyweir.functions import COIN
from tallyweir.models.holdout import is_held_out
from tallyweir.storage.scratch import save

# Aggregates computed over each address's incoming (in_) and outgoing (out_) transfers.
_MEASURES = {
    "count": "count(*)",
    "partners": "count(DISTINCT partner)",
    "coins": "sum(coins)",
    "amount_mean": "avg(ln(coins))",
    "amount_spread": "stddev_pop(ln(coins))",
    "call_share": "avg(int(is_call))",
    "time_mean": "avg(block_timestamp)",
    "time_spread": "stddev_pop(block_timestamp)",
    "last_time": "max(block_timestamp)",
}
# Scams receive a burst of plain payments from many one-time senders, then forward nearly all funds.
_FEATURES = (
    "in_count",
    "in_partners",
    "in_partners / in_count",
    "in_coins",
    "in_amount_mean",
    "in_amount_spread",
    "in_call_share",
    "in_time_spread",
    "out_count",
    "out_partners",
    "out_count / in_count",
    "out_coins / in_coins",
    "out_amount_mean - in_amount_mean",
    "out_call_share",
    "out_time_spread",
    "out_time_mean - in_time_mean",
    "out_last_time - in_last_time",
)


def recipient_features(transfers: DataFrame) -> DataFrame:
    """Build a ``features`` vector for each ``address`` that received a transfer."""
    transfer_facts = transfers.selectExpr(
        "from_address",
        "to_address",
        "block_timestamp",
        f"double(value) / {COIN} AS coins",
        "octet_length(input) > 2 AS is_call",
    )
    agg_exprs = [F.expr(f"double({sql}) AS {name}") for name, sql in _MEASURES.items()]
    pivot_exprs = [
        F.expr(f"max({name}) FILTER (WHERE is_sent = {is_sent}) AS {prefix}_{name}")
        for prefix, is_sent in (("in", False), ("out", True))
        for name in _MEASURES
    ]
    features_sql = ", ".join(f"coalesce({feature}, 0)" for feature in _FEATURES)
    return (
        explode_transfer_directions(transfer_facts)
        .groupBy("address", "is_sent")
        .agg(*agg_exprs)
        .groupBy("address")
        .agg(*pivot_exprs)
        .filter("in_count > 0")
        .select(
            "address",
            array_to_vector(F.expr(f"array({features_sql})")).alias("features"),
        )
    )


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit a random forest on ``features`` and ``is_reported``, and save it to a new directory."""
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=1
    )
    labelled = training_df.selectExpr("features", "double(is_reported) AS label")
    classifier.fit(labelled).save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to ``features`` and add a ``score`` column between 0 and 1."""
    predictions = RandomForestClassificationModel.load(model_path).transform(
        features_df
    )
    # A model trained without positive examples only has a probability for class 0.
    negative_prob = F.get(vector_to_array(F.col("probability")), 0)
    return predictions.select(*features_df.columns, (1 - negative_prob).alias("score"))


def classify_recipients(
    transfers: DataFrame, reports: DataFrame, model_path: str
) -> DataFrame:
    """Train on recipients outside the holdout set, then score all with the saved model."""
    labelled = flag_reported(
        recipient_features(transfers), reports, "address", "is_reported"
    )
    is_training = ~F.col("held_out")
    recipients = save(
        labelled.withColumn("held_out", is_held_out("address")),
        examples=F.count_if(is_training),
    )
    if recipients.figures["examples"]:
        train(recipients.rows.filter(is_training), model_path)
        scored = score(recipients.rows, model_path)
    else:
        scored = recipients.rows.withColumn("score", F.lit(0.0))
    return scored.select("address", "is_reported", "held_out", "score")
