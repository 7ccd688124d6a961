"""Emit one alert per reported address as soon as its total received value reaches a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import COIN, or_zero
from tallyweir.operators.joins import skew_join
from tallyweir.operators.running import (
    add_running_aggregates,
    running_count,
    running_sum,
)
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import materialize, scratch_scope
from tallyweir.storage.tables import (
    CHANGE_COLUMN,
    INSERT,
    UPDATE,
    AppendTable,
    KeyedTable,
)
from tallyweir.streaming.job import StreamJob


class ScamAlertsStream(StreamJob):
    """Sums incoming transfers, in delivery order, for each address already reported at startup.

    Per-key streaming state would send all of a hot key's rows in a batch to one task, unordered.
    Running sums are computed in slices instead, and only the latest total per address is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reports: DataFrame,
        threshold: int = 10 * COIN,
    ):
        super().__init__(spark, path)
        self.threshold = Decimal(threshold)
        self.watched = materialize(
            reports.groupBy("address").agg(F.min("scam_id").alias("scam_id"))
        )
        totals_ddl = "transfer_count bigint, total_value decimal(38,0)"
        self.takings = KeyedTable(
            spark,
            join_path(path, "takings"),
            f"address string, {totals_ddl}",
            key=["address"],
        )
        self.alerts = AppendTable(
            spark,
            join_path(path, "alerts"),
            f"address string, scam_id bigint, line_id bigint, {totals_ddl}",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        return ledger.transfers().selectExpr(
            "to_address address", "delivered_at", "line_id", "value"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            running_totals = self._running_takings(batch_df, batch_no)
            total = F.col("total_value")
            crosses_threshold = (total >= self.threshold) & (
                total - F.col("value") < self.threshold
            )
            self.alerts.write(batch_no, running_totals.filter(crosses_threshold))
            latest_totals = running_totals.groupBy("address").agg(
                F.max("transfer_count").alias("transfer_count"),
                F.max("total_value").alias("total_value"),
                F.when(F.max("earlier_count") > 0, UPDATE)
                .otherwise(INSERT)
                .alias(CHANGE_COLUMN),
            )
            self.takings.merge(batch_no, latest_totals)

    def _running_takings(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return transfers to reported addresses with no alert yet, with their running totals."""
        transfers = materialize(skew_join(batch_df, self.watched, "address"))
        previous_totals = self.takings.lookup(transfers, before=batch_no)
        unalerted_df = (
            skew_join(transfers, previous_totals, "address", "left")
            .select(
                *transfers.columns,
                or_zero("transfer_count").alias("earlier_count"),
                or_zero("total_value").alias("earlier_value"),
            )
            .filter(F.col("earlier_value") < self.threshold)
        )
        return add_running_aggregates(
            unalerted_df,
            ["address"],
            ["delivered_at", "line_id"],
            new_count=running_count(),
            new_value=running_sum("value"),
        ).selectExpr(
            "*",
            "earlier_count + new_count transfer_count",
            "earlier_value + new_value total_value",
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
