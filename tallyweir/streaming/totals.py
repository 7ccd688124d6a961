"""Running totals over the transaction stream. Late transactions are always counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import DAY_SECONDS, or_zero, sum_if, utc_day
from tallyweir.operators.ordering import first_n, ranking_order
from tallyweir.plans.results import (
    add_month_label_and_average,
    count_by_address,
    monthly_totals,
    received,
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
    SnapshotTable,
)
from tallyweir.streaming.job import StreamJob


class MonthlyTotalsStream(StreamJob):
    """Maintains the count, total and mean value by month. The state is one row per month."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = SnapshotTable(
            spark,
            join_path(path, "totals"),
            "month string, tx_count bigint, total_value decimal(38,0), avg_value double",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        return add_month_label_and_average(monthly_totals(ledger.transactions()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.needs(batch_id):
            self.table.write(batch_id, batch_df)
        else:
            # The state store only advances when a batch is computed, so evaluate replayed ones too.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()


class TopContractsStream(StreamJob):
    """Maintains the top ``k`` contracts by value received, among those known at startup.

    Values can be negative and top contracts can drop in rank, so every contract's total is stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, contracts: DataFrame, k: int = 10
    ):
        super().__init__(spark, path)
        self.k = k
        self.listings = materialize(count_by_address(contracts))
        schema = "address string, total_value decimal(38,0)"
        self.totals = KeyedTable(
            spark, join_path(path, "totals"), schema, key=["address"]
        )
        self.ranking = SnapshotTable(
            spark, join_path(path, "ranking"), f"rank_no int, {schema}"
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        return ledger.transactions().select("to_address", "value")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            received_df = materialize(received(batch_df))
            previous_totals_df = self.totals.lookup(received_df, before=batch_id).toDF(
                "address", "earlier"
            )
            new_total = or_zero("earlier") + F.col("value") * F.col("listing_count")
            change_type = F.when(F.isnull("earlier"), INSERT).otherwise(UPDATE)
            joined_df = received_df.join(self.listings, "address").join(
                previous_totals_df, "address", "left"
            )
            upserts_df = joined_df.withColumns(
                {"total_value": new_total, CHANGE_COLUMN: change_type}
            )
            self.totals.merge(batch_id, upserts_df)
        sort_order = ranking_order("address", "total_value")
        self.ranking.write(
            batch_id, first_n(self.totals.read(), sort_order, self.k, "rank_no")
        )

    def read(self) -> DataFrame:
        return self.ranking.read()


class DailyCloseStream(StreamJob):
    """Closes each UTC day after a grace period and records late transactions separately.

    Lateness is determined by each record's delivery time. A watermark would make it depend on
    batch boundaries, and would drop late records instead of keeping them.
    """

    def __init__(self, spark: SparkSession, path: str, grace_seconds: int = 3600):
        super().__init__(spark, path)
        self.grace_seconds = grace_seconds
        self.days = SnapshotTable(
            spark,
            join_path(path, "days"),
            """utc_day date, on_time_count bigint, on_time_value decimal(38,0),
            late_count bigint, late_value decimal(38,0)""",
        )
        self.late = AppendTable(
            spark,
            join_path(path, "late"),
            """utc_day date, line_id bigint, delivered_at timestamp, hash string,
            from_address string, to_address string, value decimal(38,0)""",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        next_midnight = (F.unix_date("utc_day") + 1).cast("bigint") * DAY_SECONDS
        is_late = F.unix_seconds("delivered_at") >= next_midnight + self.grace_seconds
        transactions_df = ledger.transactions().withColumn(
            "utc_day", utc_day("block_timestamp")
        )
        return transactions_df.select(*self.late.columns, is_late.alias("is_late"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("is_late")
        batch_totals_df = batch_df.groupBy("utc_day").agg(
            F.count_if(~is_late).alias("on_time_count"),
            sum_if(~is_late, "value").alias("on_time_value"),
            F.count_if(is_late).alias("late_count"),
            sum_if(is_late, "value").alias("late_value"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in batch_totals_df.columns[1:]]
        daily_totals_df = (
            batch_totals_df.unionByName(self.days.read(before=batch_id))
            .groupBy("utc_day")
            .agg(*sum_exprs)
        )
        batch_df.persist()
        try:
            self.late.write(batch_id, batch_df.filter(is_late))
            self.days.write(batch_id, daily_totals_df)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        return self.days.read()
