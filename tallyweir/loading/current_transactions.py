"""A table holding the latest record for each transaction hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.storage.scratch import temporary_table
from tallyweir.storage.tables import CHANGE_COLUMN, INSERT, UPDATE, KeyedTable

_SCHEMA = """
    hash string, line_id bigint, block_hash string, from_address string, to_address string,
    value decimal(38,0), block_timestamp bigint, first_delivered_at timestamp,
    delivered_at timestamp
"""
# Columns taken from the latest record for each hash. The first two determine which is latest.
_VERSION_COLUMNS = (
    "delivered_at",
    "line_id",
    "block_hash",
    "from_address",
    "to_address",
    "value",
    "block_timestamp",
)


class CurrentTransactions:
    """Deduplicates redelivered and forked transactions, keeping the last delivered row per hash.

    The result does not depend on how the input is split into batches.
    """

    input_columns = ("hash", *_VERSION_COLUMNS)

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, key=["hash"])

    def apply(self, batch_no: int, transactions: DataFrame) -> None:
        """Upsert a batch of transactions by hash."""
        if not self.table.needs(batch_no):
            return
        incoming = transactions.filter("hash != ''").select(*self.input_columns)
        with temporary_table(incoming) as staged:
            self._merge(batch_no, staged)

    def _merge(self, batch_no: int, incoming: DataFrame) -> None:
        version = F.struct(*_VERSION_COLUMNS)
        source = incoming.groupBy("hash").agg(
            F.max(version).alias("offered"),
            F.min("delivered_at").alias("first_offered_at"),
        )
        existing = self.table.lookup(incoming, before=batch_no, exact=False)
        target = existing.select("hash", version.alias("stored"), "first_delivered_at")
        # Both sides are already partitioned and sorted by hash, so the join adds no shuffle.
        merged = source.join(target.hint("merge"), "hash", "left").select(
            "hash",
            F.greatest("offered", "stored").alias("last"),
            F.least("first_offered_at", "first_delivered_at").alias(
                "first_delivered_at"
            ),
            F.when(F.isnull("stored"), INSERT).otherwise(UPDATE).alias(CHANGE_COLUMN),
        )
        self.table.merge(
            batch_no,
            merged.select("hash", "last.*", "first_delivered_at", CHANGE_COLUMN),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("delivered_at")
