"""Queries that train a model on the line tables under a root path and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.loading.typed_tables import open_ledger
from tallyweir.models import anomalies, forecast, segments
from tallyweir.models.gas_price import expected_gas_prices
from tallyweir.models.scam_classifier import classify_recipients
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import scratch_folder


def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score each recipient by how closely its activity resembles that of reported scams."""
    ledger = open_ledger(spark, root)
    model_path = join_path(scratch_folder(spark), "scam_classifier")
    return classify_recipients(ledger.transfers(), ledger.reports(), model_path)


def address_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster addresses into eight behavioural segments."""
    return segments.address_segments(open_ledger(spark, root).transfers())


def gas_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict the gas price of each held-out transaction."""
    return expected_gas_prices(open_ledger(spark, root).priced_transactions())


def daily_tx_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the transaction count for each day of the last year from the preceding days."""
    return forecast.daily_tx_forecast(open_ledger(spark, root).transactions())


def transaction_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Score each transaction by how unusual its amount, fee and recipient are for its sender."""
    return anomalies.transaction_anomalies(open_ledger(spark, root).transactions())
