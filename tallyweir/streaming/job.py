"""Base class for streaming jobs: inbox reads, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sources.layouts import TRANSACTIONS, Layout
from tallyweir.sources.ledger import Ledger
from tallyweir.storage.files import join_path


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under one path.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Tables skip IDs
    already committed, and jobs read them as of before the batch, giving exactly-once results.
    """

    feeds: tuple[Layout, ...] = (TRANSACTIONS,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, ledger: Ledger) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, inbox: str, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(Ledger.from_inbox(self.spark, inbox))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.path, "checkpoint"))
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()
