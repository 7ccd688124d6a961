"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike an RDD checkpoint, it is
columnar and gives the optimizer accurate size statistics, so joins broadcast it only if it is small.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweir.session import temporary_settings
from tallyweir.storage.files import HadoopFileSystem, join_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_FEWEST_BUCKET_ROWS = 200_000
_MOST_BUCKET_ROWS = 1_000_000


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyweir-")
    HadoopFileSystem(spark, temp_dir).remove_at_exit(temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create a scratch directory under the shared checkpoint directory.

    If ``scoped`` is true and a ``scratch_scope`` is active, it is deleted when that scope exits.
    Otherwise it is deleted when the application exits.
    """
    folder = join_path(_shared_root(spark), f"tallyweir-{uuid.uuid4().hex}")
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(folder)
    if scoped and (scope := _scope.get()):
        scope.callback(fs.remove, folder)
    else:
        fs.remove_at_exit(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scoped scratch directories on exit, for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the block exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        HadoopFileSystem(spark, folder).remove(folder)


@dataclass(frozen=True)
class Saved:
    """A scratch table, with the row count and metrics (``figures``) observed during the write."""

    rows: DataFrame
    count: int
    figures: Mapping[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        HadoopFileSystem(self.rows.sparkSession, self._folder).remove(self._folder)

    def advance(self, rows: DataFrame, **metrics: Column) -> "Saved":
        """Save the next iteration's state and discard this one."""
        next_state = save(rows, **metrics)
        self.discard()
        return next_state


def save(rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column) -> Saved:
    """Write a scratch table, computing the aggregate ``metrics`` in the same pass."""
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    observed_df, observation = _observe_metrics(rows, metrics)
    observed_df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    metric_values = dict(observation.get)
    count = metric_values.pop("_count")
    return Saved(
        spark.read.schema(rows.schema).parquet(folder), count, metric_values, folder
    )


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS _count"), *metric_exprs),
        observation,
    )


@dataclass(frozen=True)
class BucketedScratchTables:
    """Identically bucketed scratch tables, so joins and aggregations on ``key`` avoid a shuffle."""

    key: str
    count: int

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, row_count: int) -> Self:
        """Size buckets to fit in task memory, with at least one per core given enough rows."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // _FEWEST_BUCKET_ROWS
        )
        return cls(key, max(1, parallelism, math.ceil(row_count / _MOST_BUCKET_ROWS)))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by ``key`` into one partition per bucket."""
        return (
            rows.repartition(self.count, self.key)
            if self.count > 1
            else rows.coalesce(1)
        )

    def save(self, rows: DataFrame, **metrics: Column) -> Saved:
        """Write a bucketed scratch table from ``arrange`` output or identically bucketed rows."""
        return self._write(rows, scratch_folder(rows.sparkSession), metrics)

    def append(self, table: Saved, rows: DataFrame) -> Saved:
        """Append ``arrange`` output to a table with this bucketing and return the updated table."""
        appended = self._write(rows.select(*table.rows.columns), table._folder, {})
        return replace(appended, count=table.count + appended.count)

    def _write(
        self, rows: DataFrame, folder: str, metrics: Mapping[str, Column]
    ) -> Saved:
        observed_df, observation = _observe_metrics(rows, metrics)
        write = self._write_buckets if self.count > 1 else self._write_only_bucket
        table = write(observed_df, folder)
        metric_values = dict(observation.get)
        count = metric_values.pop("_count")
        return Saved(table, count, metric_values, folder)

    def _write_buckets(self, rows: DataFrame, folder: str) -> DataFrame:
        # Bucketing requires a catalog table. The DataFrame stays valid after the table is dropped.
        spark = rows.sparkSession
        table_name = f"tallyweir_{uuid.uuid4().hex}"
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
            LOCATION :folder""",
            {"folder": HadoopFileSystem(spark, folder).qualified(folder)},
        )
        try:
            rows.write.insertInto(table_name)
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _write_only_bucket(self, rows: DataFrame, folder: str) -> DataFrame:
        # Spark estimates a join's size as the product of its inputs, which would trigger a shuffle.
        spark = rows.sparkSession
        with temporary_settings(
            spark, {"spark.sql.maxSinglePartitionBytes": str(2**63 - 1)}
        ):
            rows.write.mode("append").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder).coalesce(1)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a scratch table and delete it when the block exits."""
    saved = save(rows)
    try:
        yield saved.rows
    finally:
        saved.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to avoid recomputation when a plan reads it more than once."""
    return save(rows).rows
