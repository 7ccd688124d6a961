"""Incremental sessionization of each sender's transactions, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import save, scratch_scope
from tallyweir.storage.tables import CHANGE_COLUMN, DELETE, INSERT, UPDATE, KeyedTable
from tallyweir.streaming.job import StreamJob
from tallyweir.streaming.periods import overlaps_days, collect_distinct_days

_SCHEMA = """
    from_address string, session_start bigint, session_end bigint, tx_count bigint,
    total_value decimal(38,0)
"""
_SESSION_MERGE_AGGREGATES = (
    "min(session_start) AS session_start",
    "max(session_end) AS session_end",
    "sum(tx_count) AS tx_count",
    "sum(total_value) AS total_value",
)


class SenderSessionsStream(StreamJob):
    """Maintains sender sessions, which end after more than ``gap_seconds`` of inactivity.

    A late transaction can extend a session or merge two, so none is ever final. Spark's session
    windows would have to emit all sessions in every batch; this job writes only those that change.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800):
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds
        self.sessions = KeyedTable(
            spark,
            join_path(path, "sessions"),
            _SCHEMA,
            key=["from_address", "session_start"],
            cluster_by="session_start",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        transactions_df = ledger.transactions().filter("from_address != ''")
        return transactions_df.selectExpr(
            "from_address",
            "block_timestamp AS session_start",
            "block_timestamp AS session_end",
            "1L AS tx_count",
            "value AS total_value",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A sender's transactions in one gap-sized time bucket always share a session.
        # Pre-aggregating them limits skew: even the busiest sender has at most one row per bucket.
        time_bucket = F.floor(F.col("session_start") / self.gap_seconds).alias("period")
        aggregated_df = (
            batch_df.groupBy("from_address", time_bucket)
            .agg(*map(F.expr, _SESSION_MERGE_AGGREGATES))
            .drop("period")
        )
        with scratch_scope():
            start = F.col("session_start")
            end = F.col("session_end")
            partial_sessions = save(aggregated_df, days=collect_distinct_days(start))
            if not partial_sessions.count:
                return
            # A partial session is shorter than one gap, so a two-gap margin is enough.
            # Sessions only grow, so one that matches this filter will always match it.
            time_filter = overlaps_days(
                start, end, partial_sessions.figures["days"], 2 * self.gap_seconds
            )
            existing_df = self.sessions.lookup(
                partial_sessions.rows, batch_id, ["from_address"], time_filter
            )
            intervals_df = partial_sessions.rows.withColumn(
                "is_new", F.lit(True)
            ).unionByName(existing_df.withColumn("is_new", F.lit(False)))
            self.sessions.merge(batch_id, self._changes(intervals_df))

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Merge new partial sessions with stored sessions and return the change records.

        A stored session is deleted when it is merged into one that starts earlier.
        """
        sender_window = Window.partitionBy("from_address").orderBy(
            "session_start", "is_new"
        )
        max_previous_end = F.max("session_end").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = F.coalesce(
            F.col("session_start") - max_previous_end > self.gap_seconds, F.lit(True)
        )
        merged_start = F.max(F.when(F.col("opens"), F.col("session_start"))).over(
            sender_window
        )
        sessionized_df = intervals_df.withColumn("opens", starts_session).withColumn(
            "opened_at", merged_start
        )

        has_existing_key = F.bool_or(F.col("opens") & ~F.col("is_new"))
        upserts_df = (
            sessionized_df.groupBy("from_address", "opened_at")
            .agg(
                *map(F.expr, _SESSION_MERGE_AGGREGATES),
                F.when(has_existing_key, UPDATE).otherwise(INSERT).alias(CHANGE_COLUMN),
                F.bool_or("is_new").alias("has_grown"),
            )
            .filter("has_grown")
        )
        deletes_df = sessionized_df.filter("NOT is_new AND NOT opens").withColumn(
            CHANGE_COLUMN, F.lit(DELETE)
        )
        columns = [*self.sessions.columns, CHANGE_COLUMN]
        return upserts_df.select(columns).union(deletes_df.select(columns))

    def read(self) -> DataFrame:
        return self.sessions.read()
