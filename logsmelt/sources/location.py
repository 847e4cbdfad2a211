"""Path utilities for any file system accessible to Spark."""

import copy
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or folder path, with the metadata operations that Spark's readers and writers do not provide.

    Deleting arbitrary paths is not supported: only the randomly named folders this class generates are ever removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The percent-encoded path, as Spark reports it."""
        return self._hadoop_path().toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path())

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path())

    def children(self) -> list["Location"]:
        """List this folder's entries sorted by name, excluding those that Spark treats as hidden."""
        names = sorted(status.getPath().getName() for status in self._list())
        return [self / name for name in names if not name.startswith(_HIDDEN_PREFIXES)]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path()).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not already exist."""
        stream = self._file_system.create(self._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move this folder with a single rename. Raises `FileExistsError` if `target` already exists."""
        # If the target folder is created concurrently, Hadoop moves the source into it rather than failing.
        moved = not target.exists() and self._file_system.rename(
            self._hadoop_path(), target._hadoop_path()
        )
        if not moved or (target / self.name).exists():
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"Cannot move {self} to {target}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique path under this folder and recursively delete it on exit."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._file_system.delete(folder._hadoop_path(), True)

    def application_folder(self, prefix: str) -> "Location":
        """Create a unique subfolder that is deleted when the Spark application ends."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path())
        return folder

    def _at(self, path: str) -> "Location":
        location = copy.copy(self)
        location.path = path
        return location

    def _list(self) -> list:
        statuses = self._file_system.listStatus(self._hadoop_path())
        return [statuses[index] for index in range(len(statuses))]

    def _hadoop_path(self):
        return self._new_path(self.path)


def literal_pattern(path: Location | str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def combine_glob_patterns(patterns: Iterable[str]) -> list[str]:
    """Combine glob patterns into one per file system, for readers that accept only a single pattern."""
    paths_by_root = defaultdict(list)
    for pattern in dict.fromkeys(patterns):
        root, path = re.fullmatch(r"(?s)([^/]*(?://[^/]*)?/)(.*)", pattern).groups()
        paths_by_root[root].append(path)
    # Hadoop's brace expansion consumes one level of escaping.
    return [
        root
        + (
            paths[0]
            if len(paths) == 1
            else "{"
            + ",".join(re.sub(r"([\\,{}])", r"\\\1", path) for path in paths)
            + "}"
        )
        for root, paths in paths_by_root.items()
    ]


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Location` path to a PyArrow file system and path, for Python code running on executors."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
