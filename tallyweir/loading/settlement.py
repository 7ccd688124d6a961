"""Reconcile the transaction export against the canonical chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.graph.chain import resolve_forks
from tallyweir.operators.aggregates import count_by_key
from tallyweir.operators.joins import split_by_bloom_filter, skew_join
from tallyweir.operators.ordering import top_per_group
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path
from tallyweir.storage.scratch import materialize, scratch_scope
from tallyweir.storage.tables import SnapshotTable

_FIELDS = (
    "line_id",
    "block_hash",
    "from_address",
    "to_address",
    "value",
    "block_timestamp",
)
_SCHEMA = """
    hash string, status string, line_id bigint, block_hash string, from_address string,
    to_address string, value decimal(38,0), block_timestamp bigint, miner string,
    confirmations bigint
"""


def settle(transactions: DataFrame, distinct_blocks: DataFrame) -> DataFrame:
    """Return one row per transaction hash, chosen by status priority and then latest delivery.

    In priority order, the status is ``confirmed`` if the block is canonical, ``unconfirmed`` if it
    is missing from the export, or ``orphaned`` if it is on a stale fork. Only confirmed rows have a
    ``miner`` and ``confirmations``, the inclusive block count from their block to its chain tip.
    """
    blocks = resolve_forks(distinct_blocks, "miner").selectExpr(
        "hash AS block_hash",
        "if(has_won, 'confirmed', 'orphaned') AS status",
        "if(has_won, miner, NULL) AS miner",
        "if(has_won, tip_number - number + 1, NULL) AS confirmations",
    )
    records = transactions.filter("hash != ''").select("hash", "delivered_at", *_FIELDS)
    with_status = skew_join(records, blocks, "block_hash", "left").fillna(
        "unconfirmed", ["status"]
    )
    with_status = materialize(with_status).withColumn("digest", F.xxhash64("hash"))

    # Most hashes occur once, so only shuffle the rows that may be duplicates.
    duplicate_keys = materialize(
        count_by_key(with_status, "digest").filter("row_count > 1")
    )
    candidates, unique_rows = split_by_bloom_filter(
        with_status, duplicate_keys, ["digest"]
    )
    priority = F.expr(
        "CASE status WHEN 'confirmed' THEN 0 WHEN 'unconfirmed' THEN 1 ELSE 2 END"
    )
    deduplicated = top_per_group(
        candidates, ["hash"], [priority, F.desc("delivered_at"), F.desc("line_id")]
    )
    settled = unique_rows.unionByName(materialize(deduplicated))
    return settled.select("hash", "status", *_FIELDS, "miner", "confirmations")


class SettledLedger:
    """Stores confirmed and unconfirmed transactions in one table and orphaned ones in another."""

    def __init__(self, spark: SparkSession, path: str):
        self.standing = SnapshotTable(spark, join_path(path, "transactions"), _SCHEMA)
        self.orphaned = SnapshotTable(spark, join_path(path, "orphaned"), _SCHEMA)

    def refresh(self, ledger: Ledger) -> None:
        """Run a full refresh, since a late-arriving block can change any earlier result."""
        batch_no = self.orphaned.next_batch_no()
        with scratch_scope():
            settled = settle(ledger.transactions(), ledger.distinct_blocks("number"))
            self.orphaned.write(batch_no, settled.filter("status = 'orphaned'"))
            self.standing.write(batch_no, settled.filter("status != 'orphaned'"))

    def read(self) -> DataFrame:
        """Return the union of both tables as of the last completed refresh."""
        next_batch_no = self.standing.next_batch_no()
        return self.standing.read(next_batch_no).union(
            self.orphaned.read(next_batch_no)
        )
