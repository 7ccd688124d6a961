"""A partitioned table that supports appends and small-file compaction."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.storage.files import join_path
from tallyweir.storage.tables import Commit, SnapshotTable

TARGET_FILE_BYTES = 128 * 2**20
_RETAINED = "_kept"


class PartitionedTable(SnapshotTable):
    """A table made of partition directories (*pieces*), each written by a single commit.

    Every commit has a manifest of the older directories it retains, so its marker switches readers
    atomically to the next snapshot. The partition column must hold non-null dates or integers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, path, schema, partition_by)
        (self._column,) = partition_by
        self._own_pieces: set[str] = set()

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch without a shuffle. Each task writes a file per partition value it has."""
        if self.needs(batch_no):
            self._extend(batch_no, 0, df, self._pieces(list(self._live())))

    def compact(self, spread_by: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition's small files into files of about ``target_bytes``.

        Directories whose files average at least half that size are skipped, so the cost scales
        with the small files rather than the table size. ``spread_by`` is a high-cardinality column
        that is hashed to distribute rows across output files.
        """
        commits = list(self._live())
        partition_dirs = self._pieces(commits)
        dirs_to_compact, file_counts = self._plan(partition_dirs, target_bytes)
        if not dirs_to_compact:
            return
        count_map = F.create_map(
            *(F.lit(item) for entry in file_counts.items() for item in entry)
        )
        file_no = F.pmod(
            F.xxhash64(spread_by), count_map[F.col(self._column).cast("string")]
        )
        num_partitions = sum(file_counts.values())
        df = self._read_pieces(dirs_to_compact).repartition(
            num_partitions, self._column, file_no
        )
        retained_dirs = sorted(set(partition_dirs) - set(dirs_to_compact))
        self._extend(commits[0].batch_no, commits[0].level + 1, df, retained_dirs)

    def free_replaced(self) -> None:
        """Delete partition directories written by this instance that are no longer referenced.

        Call this only after readers that started before a compaction have finished. Earlier
        snapshots become unreadable. Data from other runs is never deleted; see ``unused_folders``.
        """
        for partition_dir in self._own_pieces - set(self._pieces(list(self._live()))):
            self._files.remove(join_path(self.path, partition_dir))
            self._own_pieces.remove(partition_dir)

    def unused_folders(self) -> list[str]:
        """List uncommitted and superseded directories, safe to delete while no job is running."""
        commits = list(self._live())
        live_dirs = set(self._pieces(commits))
        in_use = {subdir.partition("/")[0] for subdir in live_dirs} | {
            c.name for c in commits
        }
        unused = []
        for name in self._files.names(self.path):
            if name in in_use:
                unused += [
                    subdir
                    for subdir in self._pieces_in(name)
                    if subdir not in live_dirs
                ]
            elif name.startswith("batch_"):
                unused.append(name)
        return [join_path(self.path, name) for name in unused]

    def _plan(
        self, partition_dirs: Sequence[str], target_bytes: int
    ) -> tuple[list[str], dict[str, int]]:
        """Return the directories to compact and the target file count per partition."""
        candidates = defaultdict(list)
        for subdir in partition_dirs:
            file_count, size = self._files.usage(join_path(self.path, subdir))
            if size < file_count * target_bytes / 2:
                candidates[subdir.rpartition("=")[2]].append((subdir, file_count, size))
        dirs_to_compact, target_counts = [], {}
        for partition_value, group in candidates.items():
            subdirs, file_counts, sizes = zip(*group, strict=True)
            if (target_count := max(1, sum(sizes) // target_bytes)) < sum(file_counts):
                dirs_to_compact += subdirs
                target_counts[partition_value] = target_count
        return dirs_to_compact, target_counts

    def _extend(
        self, batch_no: int, level: int, df: DataFrame, retained_dirs: Sequence[str]
    ) -> None:
        df = df.select(*self.columns)
        name = self._stage(range(batch_no + 1), df, level, self.partition_by)
        self._own_pieces.update(self._pieces_in(name))
        self._files.write(
            join_path(self.path, name, _RETAINED), "\n".join(retained_dirs).encode()
        )
        self._mark(batch_no, name)

    def _pieces(self, commits: Sequence[Commit]) -> list[str]:
        """Return the partition directories referenced by ``commits``, relative to the table."""
        partition_dirs = []
        for commit in commits:
            partition_dirs += self._pieces_in(commit.name)
            if self._files.exists(manifest_path := join_path(commit.folder, _RETAINED)):
                partition_dirs += self._files.read(manifest_path).decode().splitlines()
        return partition_dirs

    def _pieces_in(self, folder_name: str) -> list[str]:
        names = self._files.names(join_path(self.path, folder_name))
        return [
            f"{folder_name}/{name}"
            for name in names
            if name.startswith(f"{self._column}=")
        ]

    def _rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        return self._read_pieces(self._pieces(commits))

    def _read_pieces(self, partition_dirs: Sequence[str]) -> DataFrame:
        # These options enable partition discovery across multiple commit directories.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
        return self._scan(
            [join_path(self.path, d) for d in partition_dirs], self.schema, **options
        )
