"""Path operations for any file system configured on the cluster: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters such as `*` and `[` so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{},*?])", r"\\\1", path)


class Location:
    """File operations that Spark's readers and writers do not provide. The URI scheme selects the backend."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return an Arrow file system and this path within it, for Python tasks, which cannot use Hadoop's."""
        scheme, _, remainder = self.qualified().partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), remainder.rstrip("/")
        filesystem, path = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, '/:@')}"
        )
        return filesystem, path.rstrip("/")

    def tasks_can_reach(self) -> bool:
        """Return whether Arrow can access a folder at this path. Some schemes and credentials only work with Hadoop."""
        try:
            filesystem, path = self.for_tasks()
            return filesystem.get_file_info(path).type == fs.FileType.Directory
        except (OSError, ArrowException):
            return False

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def walk(self) -> Iterator[tuple[str, int, bool]]:
        """Recursively yield `(relative_path, size, is_file)` for each entry in this folder."""
        folders = [(self._path, "")] if self.exists() else []
        while folders:
            folder, prefix = folders.pop()
            for status in self._files.listStatus(folder):
                path = prefix + status.getPath().getName()
                is_file = not status.isDirectory()
                yield path, status.getLen(), is_file
                if not is_file:
                    folders.append((status.getPath(), f"{path}/"))

    def partition_columns(self) -> tuple[str, ...]:
        """Infer the table's partition columns from a single path of nested `name=value` folders."""
        if not self.exists():
            return ()
        columns = []
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            path = entries.next().getPath()
            column, is_partition, _ = path.getName().partition("=")
            if is_partition:
                columns.append(column)
                entries = self._files.listStatusIterator(path)
        return tuple(columns)

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.qualified()}")


class TempFolder(Location):
    """A randomly named folder, created on construction. Only these locations expose delete and rename operations."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.make_folder()
        self.path = self.qualified()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry within the folder."""
        if not self._files.rename(
            self._path.suffix(f"/{old_name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def remove(self, first: str | None = None) -> None:
        """Delete the folder, starting with the file `first` if given, since object store deletes are not atomic."""
        if first:
            self._files.delete(self._path.suffix(f"/{first}"), False)
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application ends."""
        self._files.deleteOnExit(self._path)
