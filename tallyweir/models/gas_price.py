"""Expected gas price by day and transaction type, used to identify senders that overpaid."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir.functions import DAY_SECONDS, sum_if
from tallyweir.models.holdout import is_held_out
from tallyweir.operators.joins import broadcast_lookup
from tallyweir.storage.scratch import save

# Nested window sizes, in days, used to refine the price level from coarse to fine.
_WINDOW_DAYS = (448, 112, 28, 7, 1)
# Smoothing weight of the coarser estimate, as a pseudo-count of transactions.
_PRIOR_WEIGHT = 4


def expected_gas_prices(priced_transactions: DataFrame) -> DataFrame:
    """Predict the gas price of each held-out transaction from the training transactions.

    Log price is modelled as a daily level plus an offset for the transaction type. The level is
    refined from long windows to short ones, so sparse days shrink toward the surrounding period.
    The model has one row per day and type, regardless of ledger size.
    """
    tx_type = (
        F.when(F.col("to_address") == "", "creation")
        .when(F.octet_length("input") > 2, "call")
        .otherwise("payment")
    )
    is_training = F.col("trains")
    log_price = F.ln("gas_price")
    observations = save(
        priced_transactions.filter("gas_price > 0").select(
            "line_id",
            "gas_price",
            F.floor(F.col("block_timestamp") / DAY_SECONDS).alias("day"),
            tx_type.alias("kind"),
            (~is_held_out("hash")).alias("trains"),
        ),
        overall=F.avg(F.when(is_training, log_price)),
    )
    daily_stats = observations.rows.groupBy("day", "kind").agg(
        F.count_if(is_training).alias("prices"),
        sum_if(is_training, log_price).alias("log_sum"),
    )
    global_mean = F.lit(observations.figures["overall"]).cast("double")
    model = daily_stats.withColumns(
        {"level": global_mean, "era": F.floor(F.col("day") / _WINDOW_DAYS[0])}
    )
    for days in _WINDOW_DAYS:
        window = Window.partitionBy("era", F.floor(F.col("day") / days))
        model = model.withColumn("level", _add_smoothed_residual(window))
    model = model.withColumn(
        "level", _add_smoothed_residual(Window.partitionBy("kind"))
    )

    held_out = observations.rows.filter(~is_training)
    return broadcast_lookup(
        held_out, model.filter("level IS NOT NULL"), ["day", "kind"]
    ).select("line_id", "gas_price", F.exp("level").alias("expected_gas_price"))


def _add_smoothed_residual(window: WindowSpec) -> Column:
    """Return the level plus the window's mean residual, shrunk toward zero for small samples."""
    residual_sum = F.sum(F.col("log_sum") - F.col("prices") * F.col("level")).over(
        window
    )
    return F.col("level") + residual_sum / (
        F.sum("prices").over(window) + _PRIOR_WEIGHT
    )
