"""Plain Parquet tables with atomic commits and version history.

Every write adds a `table_version=<n>` folder with the new data files and a small metadata file. The metadata lists the
folders that make up that version and any files in them that have been replaced. Readers use the latest version's
metadata, so they never see a partial write. Data files are never modified or deleted, and only Spark lists them.
See `logsmelt.sources.draft` for the write path.

    agent_logs_clean/
        table_version=0/_version.json
        table_version=0/row_origin=new/part-....parquet
        table_version=1/_version.json
        table_version=1/row_origin=new/...          rows inserted by this write
        table_version=1/row_origin=rewritten/...    existing rows rewritten by this write
"""

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsmelt.sources.files import read_parquet, stream_options
from logsmelt.sources.location import Location, combine_glob_patterns, literal_pattern

VERSION_PREFIX = "table_version="
VERSION_METADATA_FILE = "_version.json"

# Version number of the empty state before the first write.
ABSENT_VERSION = -1

# COMPACT rewrites files without changing rows. ADOPT registers external data without writing data files.
COMPACT, ADOPT = "compact", "adopt"

# Whether a written row is a new insert or a rewrite of an existing row.
ORIGIN_COLUMN = "row_origin"
NEW, REWRITTEN = "new", "rewritten"

# Folder or file path -> bytes of live data. Paths inside the table's folder are relative to it.
Parts = dict[str, int]


@dataclass(frozen=True)
class Version:
    """A table snapshot. `bookmarks` track the writers' progress through their inputs.

    `replaced` maps parts to their logically removed files, percent-encoded as Spark reports them.
    """

    number: int
    operation: str
    published_at: str
    schema_json: dict
    parts: Parts
    bookmarks: dict[str, object]
    replaced: dict[str, list[str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    @property
    def size(self) -> int:
        return sum(self.parts.values())

    def missing_from(self, other: "Version") -> list[str]:
        """Return the parts and individual files that are live in this version but not in `other`."""
        shared_parts = [part for part in other.replaced if part in self.parts]
        files = [
            file
            for part in shared_parts
            for file in set(other.replaced[part]).difference(
                self.replaced.get(part, ())
            )
        ]
        return [part for part in self.parts if part not in other.parts] + list(
            map(unquote, files)
        )


class Table:
    """A versioned Parquet table. A table that does not exist reads as empty and is created on first write.

    With `partition_by`, each write creates one folder per value of that column. If the column is not in the schema,
    `partition_value` is the SQL expression that derives it. `on_change` is called after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location | str,
        schema: StructType,
        partition_by: str | None = None,
        partition_value: str | None = None,
        on_change: Callable[["Table"], None] = lambda table: None,
    ):
        self.spark = spark
        self.folder = path if isinstance(path, Location) else Location(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value
        self.on_change = on_change
        self._latest = self.version(ABSENT_VERSION)

    def current(self) -> Version:
        """Return the latest version."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        number, step = self._latest.number, 1
        while step:
            if self.version_folder(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._latest.number:
            self._latest = self.version(number)
        return self._latest

    def version(self, number: int) -> Version:
        if number == ABSENT_VERSION:
            return Version(
                ABSENT_VERSION,
                "absent",
                "",
                self.schema.jsonValue(),
                parts={},
                bookmarks={},
            )
        metadata_file = self.version_folder(number) / VERSION_METADATA_FILE
        if not metadata_file.exists():
            raise LookupError(f"{self.folder} has no version {number}")
        return Version(**json.loads(metadata_file.read_text()))

    def history(self) -> list[Version]:
        return [self.version(number) for number in range(self.current().number + 1)]

    def exists(self) -> bool:
        return self.current().number >= 0

    def read(
        self, version: Version | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to `parts`. Later writes are not visible."""
        version = version or self.current()
        parts = sorted(version.parts if parts is None else parts)
        df = read_parquet(
            self.spark,
            map(self.locate, parts),
            version.schema,
            **self._read_options(bool(parts)),
        )
        if condition := self.file_condition(version, parts):
            df = df.filter(condition)
        return df.select(*version.schema.names) if self.partition_by else df

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose string value satisfies `predicate`, plus all registered external data.

        Pruned partitions are never listed.
        """
        version = self.current()
        partition_values = {part: self.partition_of(part) for part in version.parts}
        return self.read(
            version,
            [
                part
                for part, value in partition_values.items()
                if value is None or predicate(value)
            ],
        )

    def read_difference(
        self, old: Version, new: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows from files only in `old` and the rows from files only in `new`. Shared files are skipped."""
        return self.read(old, old.missing_from(new)), self.read(
            new, new.missing_from(old)
        )

    def parts_added(self, start_version: int, end_version: int) -> list[str] | None:
        """Return the parts with rows appended between two versions, or None if any rows were updated or deleted."""
        added_parts = []
        for old, new in pairwise(
            map(self.version, range(start_version, end_version + 1))
        ):
            if new.operation != COMPACT:
                if old.missing_from(new):
                    return None
                added_parts += new.missing_from(old)
        return added_parts

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows inserted into the table. Updates and deletes are not included.

        External data registered while the stream is running is picked up after the next restart.
        """
        version = self.current()
        version_pairs = pairwise([self.version(ABSENT_VERSION), *self.history()])
        external_paths = [
            self.locate(part)
            for old, new in version_pairs
            if new.operation == ADOPT
            for part in new.missing_from(old)
        ]
        inserts_pattern = (
            f"{literal_pattern(self.folder)}/{VERSION_PREFIX}*/{ORIGIN_COLUMN}={NEW}"
        )
        patterns = combine_glob_patterns(
            [inserts_pattern, *map(literal_pattern, external_paths)]
        )
        if len(patterns) > 1:
            raise ValueError(
                f"{self.folder} cannot be streamed, since it adopted files on another file system"
            )
        options = self._read_options(bool(version.parts)) | stream_options(
            max_files_per_batch
        )
        df = (
            self.spark.readStream.schema(version.schema)
            .options(**options)
            .parquet(patterns[0])
        )
        return df.select(*version.schema.names)

    def file_condition(self, version: Version, parts: Iterable[str]) -> str | None:
        """Return a SQL predicate that prunes the replaced files in `parts` from the scan, or None if there are none."""
        replaced_files = [
            file for part in parts for file in version.replaced.get(part, ())
        ]
        if not replaced_files:
            return None
        table_uri = self.folder.uri
        uris = [
            file if ":/" in file else f"{table_uri}/{file}" for file in replaced_files
        ]
        return (
            "_metadata.file_path NOT IN ('"
            + "', '".join(uri.replace("'", "\\'") for uri in uris)
            + "')"
        )

    def partition_of(self, part: str) -> str | None:
        match = re.fullmatch(rf"{VERSION_PREFIX}.*/{self.partition_by}=([^/]*)", part)
        return match and unquote(match[1])

    def version_folder(self, number: int) -> Location:
        return self.folder / f"{VERSION_PREFIX}{number}"

    def locate(self, part: str) -> Location:
        return Location(self.spark, part) if ":/" in part else self.folder / part

    def _read_options(self, has_files: bool) -> dict[str, str]:
        use_partition_discovery = (
            has_files and self.partition_by and not self.partition_value
        )
        return (
            {"basePath": self.folder.path}
            if use_partition_discovery
            else {"recursiveFileLookup": "true"}
        )
