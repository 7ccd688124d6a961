"""Parquet tables written in numbered batches with exactly-once semantics.

Each write attempt creates its own directory, then an empty commit marker of the same name under
``_commits``. Readers see only committed directories, so writes are atomic and idempotent: a partial
write has no effect, and a replayed batch is skipped. A table supports one writer at a time.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.operators.joins import sift
from tallyweir.operators.ordering import top_per_group
from tallyweir.storage.files import HadoopFileSystem, join_path

CHANGE_COLUMN = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_BATCH_COLUMN = "_batch"
# Commit markers are sharded into two directory levels to keep listings small as batches accumulate.
_BATCHES_PER_PAGE = (10_000, 100)


class Commit(NamedTuple):
    """A directory covering batches ``first_batch_no`` to ``batch_no``, at compaction ``level``."""

    batch_no: int
    level: int
    first_batch_no: int
    folder: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class BatchTable:
    """Base class that commits batches and resolves a table's live commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._files = HadoopFileSystem(spark, path)
        self._markers = join_path(path, "_commits")

    def next_batch_no(self, before: int | None = None) -> int:
        latest_commit = next(self._live(before), None)
        return latest_commit.batch_no + 1 if latest_commit else 0

    def needs(self, batch_no: int) -> bool:
        """Return whether a batch has yet to be committed. Batch numbers must increase from 0."""
        if batch_no >= (next_batch := self.next_batch_no()):
            return True
        if batch_no < 0 or self.next_batch_no(before=batch_no + 1) <= batch_no:
            raise ValueError(
                f"{self.path} is at batch {next_batch - 1} and cannot take {batch_no}"
            )
        return False

    def unused_folders(self) -> list[str]:
        """List uncommitted and superseded directories, safe to delete while no job is writing.

        The snapshot before the latest batch is retained, since a restart may replay that batch.
        """
        live_commits = [*self._live(), *self._live(before=self.next_batch_no() - 1)]
        in_use = {commit.folder for commit in live_commits}
        names = [
            name for name in self._files.names(self.path) if name.startswith("batch_")
        ]
        return sorted({join_path(self.path, name) for name in names} - in_use)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return self._rows_of(list(self._live(before))).selectExpr(*self.columns)

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan([commit.folder for commit in commits], self.schema)

    def _live(self, before: int | None = None) -> Iterator[Commit]:
        """Yield the commits that make up the snapshot, newest first."""
        list_dir = cache(self._files.names)

        def find_latest(folder: str, limit: float) -> Commit | None:
            commits = []
            for name in sorted(
                list_dir(folder), key=lambda name: (len(name), name), reverse=True
            ):
                if not name.isdigit():
                    commit_fields = map(int, name.split("_")[1:-1])
                    commits.append(Commit(*commit_fields, join_path(self.path, name)))
                elif int(name) < limit and (
                    latest := find_latest(join_path(folder, name), limit)
                ):
                    return latest
            return max(
                (commit for commit in commits if commit.batch_no < limit), default=None
            )

        limit = math.inf if before is None else before
        while limit > 0 and (commit := find_latest(self._markers, limit)):
            yield commit
            limit = commit.first_batch_no

    def _commit(
        self,
        batches: range,
        df: DataFrame,
        level: int = 0,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._mark(batches[-1], self._stage(batches, df, level, partition_by))

    def _stage(
        self, batches: range, df: DataFrame, level: int, partition_by: Sequence[str]
    ) -> str:
        """Write rows to a new, uncommitted directory and return its name."""
        name = f"batch_{batches[-1]:08d}_{level}_{batches[0]}_{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(join_path(self.path, name))
        return name

    def _mark(self, batch_no: int, name: str) -> None:
        shard_dirs = (str(batch_no // size * size) for size in _BATCHES_PER_PAGE)
        self._files.touch(join_path(self._markers, *shard_dirs, name))

    def _scan(
        self, folders: Sequence[str], schema: str, **options: str | bool
    ) -> DataFrame:
        if not folders:
            # The always-false filter lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], schema).filter("false")
        return self.spark.read.schema(schema).options(**options).parquet(*folders)


class SnapshotTable(BatchTable):
    """A table where each batch replaces all rows. Filters on ``partition_by`` prune partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)

    def write(self, batch_no: int, df: DataFrame) -> None:
        if not self.needs(batch_no):
            return
        df = df.selectExpr(*self.columns)
        if self.partition_by:
            # Rebalance to avoid small files and split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        self._commit(range(batch_no + 1), df, partition_by=self.partition_by)


class _LayeredTable(BatchTable):
    """A table that adds a directory per batch and uses tiered compaction.

    Once a level has ``compact_after`` directories, they are compacted into one at the next level.
    Both the live directory count and write amplification therefore grow logarithmically with the
    number of batches. Files are sorted by ``cluster_by`` to enable data skipping for filters on
    that column.
    """

    _partition_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster_by: str | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        self.cluster_by = cluster_by
        self.compact_after = compact_after

    def _add(self, batches: range, df: DataFrame, level: int = 0) -> None:
        if self.cluster_by:
            df = df.orderBy(self.cluster_by) if level else df
            df = df.sortWithinPartitions(*self._partition_by, self.cluster_by)
        self._commit(batches, df, level, self._partition_by)

        commits = list(takewhile(lambda commit: commit.level == level, self._live()))
        if len(commits) >= self.compact_after:
            self._add(
                range(commits[-1].first_batch_no, batches.stop),
                self._merged(commits),
                level + 1,
            )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._rows_of(commits)


class AppendTable(_LayeredTable):
    """An append-only table whose rows are immutable once written."""

    def write(self, batch_no: int, df: DataFrame) -> None:
        if self.needs(batch_no):
            self._add(range(batch_no, batch_no + 1), df.selectExpr(*self.columns))

    def read_newest(self) -> DataFrame:
        """Read the latest batch, including any earlier batches compacted with it."""
        return self._rows_of(list(islice(self._live(), 1)))


class KeyedTable(_LayeredTable):
    """A merge-on-read table with one current row per key. Each batch stores only changed rows."""

    _partition_by = (CHANGE_COLUMN,)

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self.key = list(key)

    def merge(self, batch_no: int, changes: DataFrame) -> None:
        """Apply a batch of rows whose ``change`` is ``insert``, ``update`` or ``delete``.

        ``changes`` must have at most one row per key, and inserted keys must not already exist.
        """
        if self.needs(batch_no):
            df = changes.selectExpr(
                *self.columns, f"{batch_no}L AS {_BATCH_COLUMN}", CHANGE_COLUMN
            )
            self._add(range(batch_no, batch_no + 1), df)

    def lookup(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        on: Sequence[str] | None = None,
        where: Column | str = "true",
        exact: bool = True,
    ) -> DataFrame:
        """Return rows that satisfy ``where`` and whose key (or subset ``on``) is in ``lookup_df``.

        The table is scanned once, and roughly only the matching rows are shuffled. ``where`` is
        pushed down to the scan, so once true for a row it must hold for all later versions.

        With ``exact=False``, the result may include current rows for a few other keys. This avoids
        an extra scan and shuffle of ``lookup_df`` for callers that join the result to it anyway.
        """
        join_keys = list(on or self.key)
        keys_df = lookup_df.select(*join_keys).distinct()
        versions = self._versions(
            list(self._live(before)), INSERT, UPDATE, DELETE
        ).filter(where)
        matched_df = sift(versions, keys_df, join_keys)
        if exact:
            matched_df = matched_df.join(keys_df, join_keys, "left_semi")
        else:
            # Each key has few versions, so ranking them before the shuffle would only add a sort.
            matched_df = matched_df.repartition(*self.key)
        latest_df = top_per_group(matched_df, self.key, [F.desc(_BATCH_COLUMN)])
        return latest_df.filter(F.col(CHANGE_COLUMN) != DELETE).selectExpr(
            *self.columns
        )

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        return self._current(commits, INSERT, UPDATE)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        if self.next_batch_no(before=commits[-1].first_batch_no):
            return self._current(commits, INSERT, UPDATE, DELETE)
        return self._rows_of(commits).withColumn(CHANGE_COLUMN, F.lit(INSERT))

    def _current(self, commits: Sequence[Commit], *changes: str) -> DataFrame:
        """Return versions of the given change types not superseded by a later update or delete."""
        df = self._versions(commits, *changes)
        later = self._versions(commits, UPDATE, DELETE)
        same_key = [df[name] == later[name] for name in self.key]
        return df.join(
            later, [*same_key, df[_BATCH_COLUMN] < later[_BATCH_COLUMN]], "left_anti"
        )

    def _versions(self, commits: Sequence[Commit], *changes: str) -> DataFrame:
        listings = {
            commit.folder: self._files.names(commit.folder) for commit in commits
        }

        def read_changes(change_type: str) -> DataFrame:
            name = f"{CHANGE_COLUMN}={change_type}"
            folders = [
                join_path(folder, name)
                for folder in listings
                if name in listings[folder]
            ]
            df = self._scan(folders, f"{self.schema}, {_BATCH_COLUMN} bigint")
            return df.withColumn(CHANGE_COLUMN, F.lit(change_type))

        return reduce(DataFrame.union, map(read_changes, changes))
