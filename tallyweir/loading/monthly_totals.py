"""Monthly totals that are updated incrementally from each new delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.plans.results import add_month_label_and_average, monthly_totals
from tallyweir.storage.files import join_path
from tallyweir.storage.tables import AppendTable, SnapshotTable

_TOTALS_SCHEMA = (
    "month_start date, added_count bigint, tx_count bigint, total_value decimal(38,0)"
)
_LOG_SCHEMA = """
    batch_no int, month string, added_count bigint, tx_count bigint, total_value decimal(38,0),
    avg_value double
"""


class MonthlyTotals:
    """Maintains ``totals`` and a ``log`` showing how late-arriving data restates earlier months."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = SnapshotTable(spark, join_path(path, "totals"), _TOTALS_SCHEMA)
        self.log = AppendTable(spark, join_path(path, "log"), _LOG_SCHEMA)

    def apply(self, batch_no: int, transactions: DataFrame) -> None:
        """Add a batch to the totals and log the affected months.

        The log is derived from the stored totals, so a failure between the writes loses no data.
        """
        delta = monthly_totals(transactions).withColumn(
            "added_count", F.col("tx_count")
        )
        previous = self.totals.read(before=batch_no).withColumn("added_count", F.lit(0))
        sums = [
            F.sum(name).alias(name)
            for name in ("added_count", "tx_count", "total_value")
        ]
        self.totals.write(
            batch_no, delta.unionByName(previous).groupBy("month_start").agg(*sums)
        )

        updated = self.totals.read(before=batch_no + 1).filter("added_count > 0")
        self.log.write(
            batch_no,
            add_month_label_and_average(updated).withColumn(
                "batch_no", F.lit(batch_no)
            ),
        )

    def read(self) -> DataFrame:
        labelled = add_month_label_and_average(self.totals.read())
        return labelled.select("month", "tx_count", "total_value", "avg_value")
