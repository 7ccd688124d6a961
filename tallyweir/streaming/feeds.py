"""Streaming jobs that load the raw feeds into append-only tables.

State is kept in the stored tables rather than a watermarked state store, so late data is never
dropped. Each batch pre-filters those tables by its own keys, so only candidate matches are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import DAY_SECONDS
from tallyweir.operators.joins import sift, skew_join
from tallyweir.operators.ordering import top_per_group
from tallyweir.sources.layouts import BLOCKS, TRANSACTIONS
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import materialize, save, scratch_scope
from tallyweir.storage.tables import AppendTable
from tallyweir.streaming.job import StreamJob
from tallyweir.streaming.periods import overlaps_days, collect_distinct_days

_MICROS_PER_SECOND = 10**6


class DistinctTransactionsStream(StreamJob):
    """Deduplicates transactions by hash, keeping the first arrival however late duplicates are."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = AppendTable(
            spark,
            join_path(path, "transactions"),
            """hash string, line_id bigint, from_address string, to_address string,
            value decimal(38,0), block_timestamp bigint""",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        return (
            ledger.transactions()
            .filter("hash != ''")
            .select(*self.table.columns, "delivered_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            deduped_df = materialize(
                top_per_group(batch_df, ["hash"], ["delivered_at", "line_id"])
            )
            existing_hashes_df = sift(
                self.table.read(before=batch_id).select("hash"), deduped_df, ["hash"]
            )
            self.table.write(
                batch_id, deduped_df.join(existing_hashes_df, "hash", "left_anti")
            )

    def read(self) -> DataFrame:
        return self.table.read()


class TransactionBlocksStream(StreamJob):
    """Joins each transaction, on block hash, to blocks delivered within ``within_seconds`` of it.

    A pair is written in the batch where its second record arrives, however late that is.
    """

    feeds = (TRANSACTIONS, BLOCKS)

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = DAY_SECONDS
    ):
        super().__init__(spark, path)
        self.within_seconds = within_seconds
        self.seen = AppendTable(
            spark,
            join_path(path, "seen"),
            """is_block boolean, line_id bigint, delivered_micros bigint, block_hash string,
            miner string, value decimal(38,0)""",
            cluster_by="delivered_micros",
        )
        self.table = AppendTable(
            spark,
            join_path(path, "pairs"),
            """tx_line_id bigint, block_line_id bigint, block_hash string, miner string,
            value decimal(38,0)""",
        )

    def transform(self, ledger: Ledger) -> DataFrame:
        common_columns = ("line_id", "unix_micros(delivered_at) AS delivered_micros")
        transactions_df = ledger.transactions().selectExpr(
            *common_columns, "false AS is_block", "block_hash", "value"
        )
        blocks_df = ledger.sized_blocks().selectExpr(
            *common_columns, "true is_block", "hash block_hash", "miner"
        )
        return transactions_df.unionByName(blocks_df, allowMissingColumns=True).filter(
            "block_hash != ''"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        time = F.col("delivered_micros")
        with scratch_scope():
            saved = save(batch_df, days=collect_distinct_days(time, _MICROS_PER_SECOND))
            time_filter = overlaps_days(
                time,
                time,
                saved.figures["days"],
                self.within_seconds,
                _MICROS_PER_SECOND,
            )
            new_df = saved.rows
            existing_df = sift(
                self.seen.read(before=batch_id).filter(time_filter),
                new_df,
                ["block_hash"],
            )
            pairs_df = self._pairs(new_df, existing_df.unionByName(new_df)).unionByName(
                self._pairs(existing_df, new_df)
            )
            self.table.write(batch_id, pairs_df)
            self.seen.write(batch_id, new_df)

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join transactions in ``left_df`` to blocks in ``right_df`` within the time bound."""
        transactions_df = left_df.filter("NOT is_block").selectExpr(
            "block_hash",
            "line_id AS tx_line_id",
            "delivered_micros AS tx_time",
            "value",
        )
        blocks_df = right_df.filter("is_block").selectExpr(
            "block_hash",
            "line_id AS block_line_id",
            "delivered_micros AS block_time",
            "miner",
        )
        within_time_bound = (
            F.abs(F.col("tx_time") - F.col("block_time"))
            <= self.within_seconds * _MICROS_PER_SECOND
        )
        return skew_join(transactions_df, blocks_df, "block_hash").filter(
            within_time_bound
        )

    def read(self) -> DataFrame:
        return self.table.read()
