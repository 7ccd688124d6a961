"""File operations that DataFrame writers lack, for any file system Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession

from tallyweir.storage.object_store import configure_object_store


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.removesuffix("/"), *parts])


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        configure_object_store(spark, root)
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        # Fetch all paths as one string, since thousands of per-entry JVM calls take seconds.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a directory tree."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self.write(path, b"")

    def write(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete recursively. Use only on uniquely named directories the caller just created."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))
