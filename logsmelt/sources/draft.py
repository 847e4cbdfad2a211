"""Write-audit-publish: stage the next version of a table in isolation, then commit it with a single rename."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from logsmelt.sources.files import limit_task_size, read_parquet, write_parquet
from logsmelt.sources.location import Location
from logsmelt.sources.table import (
    ABSENT_VERSION,
    NEW,
    ORIGIN_COLUMN,
    VERSION_METADATA_FILE,
    Parts,
    Table,
    Version,
)

# A writer's position in its input. Bookmarks are committed atomically with the data, so the two stay consistent.
Bookmarks = Mapping[str, object]

# Maps each file URI, as reported by Spark, to its size in bytes.
Files = dict[str, int]

_STAGED_SIDE_COLUMN = "staged_side"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target table's declared schema."""

    def __init__(
        self, table: str, column: str, expected: str | None, actual: str | None
    ):
        super().__init__(
            f"Column '{column}' is {actual or 'missing'} in the rows, but {expected or 'not declared'} in {table}"
        )
        self.column = column


@contextmanager
def new_version(
    table: Table, operation: str, bookmarks: Bookmarks | None = None
) -> Iterator["Draft"]:
    """Yield a draft of the table's next version, which is committed on exit or discarded if the block raises.

    If two drafts start from the same base version, the second to commit fails with `FileExistsError`.
    """
    with table.folder.temporary_folder("_draft") as workspace:
        draft = Draft(table, workspace)
        yield draft
        draft.bookmarks |= bookmarks or {}
        version = replace(
            draft.version,
            operation=operation,
            published_at=datetime.now(UTC).isoformat(),
        )
        (draft.folder / VERSION_METADATA_FILE).write_text(json.dumps(asdict(version)))
        draft.folder.move_to(table.version_folder(version.number))
    table.on_change(table)


class Draft:
    """The uncommitted next version of a table, initialized from the current version.

    `workspace` is a folder for intermediate results that is deleted once the draft is committed or discarded.
    """

    def __init__(self, table: Table, workspace: Location):
        base_version = table.current()
        self.table = table
        self.number = base_version.number + 1
        self.workspace = workspace
        self.folder = workspace / workspace.name
        self._stagings = 0
        self.start_from(base_version)

    @property
    def version(self) -> Version:
        return Version(
            self.number,
            "",
            "",
            self.schema.jsonValue(),
            self.parts,
            self.bookmarks,
            self.replaced,
        )

    def start_from(self, version: Version) -> None:
        self.schema, self.parts = version.schema, dict(version.parts)
        self.bookmarks, self.replaced = dict(version.bookmarks), deepcopy(
            version.replaced
        )

    def start_empty(self) -> None:
        """Drop all rows and bookmarks, and replace the stored schema with the declared one."""
        self.start_from(self.table.version(ABSENT_VERSION))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the rows inherited from earlier versions, optionally limited to the given parts or files."""
        return self.table.read(self.version, parts)

    def names_of(self, files: Files) -> list[str]:
        table_prefix = f"{self.table.folder}/"
        return [unquote(uri).removeprefix(table_prefix) for uri in files]

    def drop_parts(self, parts: Iterable[str]) -> None:
        for part in parts:
            del self.parts[part]
            self.replaced.pop(part, None)

    def take_out(self, files: Files) -> DataFrame:
        """Remove individual files from the draft and return their rows. The caller must rewrite any rows to retain."""
        relative_paths = self.names_of(files)
        uri_prefix = f"{self.table.folder.uri}/"
        removed_df = self.read(relative_paths)
        for part, (uri, size) in zip(relative_paths, files.items()):
            while part not in self.parts:
                part = part[: part.rindex("/")]
            self.parts[part] -= size
            self.replaced.setdefault(part, []).append(uri.removeprefix(uri_prefix))
        self.drop_parts([part for part in self.replaced if self.parts[part] <= 0])
        return removed_df

    def check_schema(self, df: DataFrame, *ignored_columns: str) -> None:
        """Raise `SchemaMismatchError` unless the column names and types match the table's, ignoring column order."""
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        actual = {
            name: data_type
            for name, data_type in df.dtypes
            if name not in ignored_columns
        }
        for column in expected | actual:
            if expected.get(column) != actual.get(column):
                raise SchemaMismatchError(
                    self.table.folder.name,
                    column,
                    expected.get(column),
                    actual.get(column),
                )

    def write(
        self,
        df: DataFrame,
        origin: str = NEW,
        *,
        rebalance: bool = False,
        order: Sequence[str] = (),
    ) -> Parts:
        """Write rows that all have the same origin and return the added folders.

        `rebalance` coalesces each small partition into one file and splits large ones across tasks. `order` sorts the
        rows within each file.
        """
        self.check_schema(df)
        df = self._with_partition(df)
        df = df.hint("rebalance", self.table.partition_by) if rebalance else df
        # The partition column must be the first sort key, or Spark replaces this sort with its own.
        df = (
            df.sortWithinPartitions(*filter(None, [self.table.partition_by, *order]))
            if order
            else df
        )
        return self._write(df, self.folder / f"{ORIGIN_COLUMN}={origin}")

    def write_mixed(self, df: DataFrame) -> None:
        """Write rows with different origins in one pass, partitioned by the `row_origin` column."""
        self.check_schema(df, ORIGIN_COLUMN)
        # Limit task size because each task buffers all its rows to sort them by origin.
        with limit_task_size(df):
            self._write(self._with_partition(df), self.folder, ORIGIN_COLUMN)

    def stage(
        self, df: DataFrame, valid_column: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Materialize `df` in the workspace and return its valid and invalid rows, split on `valid_column`.

        Each call supersedes the previous one, but may use the previously staged rows as input.
        """
        self.check_schema(df, valid_column)
        self._stagings += 1
        is_valid = col(valid_column).cast("int") if valid_column else lit(1)
        write_parquet(
            df.select(*self.schema.names, is_valid.alias(_STAGED_SIDE_COLUMN)),
            self._staging_folder(),
            _STAGED_SIDE_COLUMN,
        )
        staged_paths = [
            filter(Location.exists, [self._staged(valid_flag)]) for valid_flag in (1, 0)
        ]
        return tuple(
            read_parquet(self.table.spark, paths, self.schema) for paths in staged_paths
        )

    def add_staged(self) -> None:
        """Add the valid staged rows to the draft, moving their files as is unless the table is partitioned.

        The rows must not be read from staging afterwards.
        """
        if self.table.partition_by:
            self.write(
                read_parquet(
                    self.table.spark,
                    filter(Location.exists, [self._staged(1)]),
                    self.schema,
                )
            )
        elif self._staged(1).exists():
            self.folder.make_folder()
            self._staged(1).move_to(target := self.folder / f"{ORIGIN_COLUMN}={NEW}")
            self._add([target])

    def _staging_folder(self) -> Location:
        return self.workspace / f"staging-{self._stagings}"

    def _staged(self, valid_flag: int) -> Location:
        return self._staging_folder() / f"{_STAGED_SIDE_COLUMN}={valid_flag}"

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partition_expr = self.table.partition_value
        return (
            df.withColumn(self.table.partition_by, expr(partition_expr))
            if partition_expr
            else df
        )

    def _write(self, df: DataFrame, target: Location, *partition_columns: str) -> Parts:
        partition_columns = [
            column for column in (*partition_columns, self.table.partition_by) if column
        ]
        write_parquet(df, target, *partition_columns)
        folders = [target]
        for _ in partition_columns:
            folders = [child for folder in folders for child in folder.children()]
        return self._add(folders)

    def _add(self, folders: list[Location]) -> Parts:
        version_name = self.table.version_folder(self.number).name
        added_parts = {
            version_name + folder.path.removeprefix(self.folder.path): folder.size()
            for folder in folders
        }
        self.parts |= added_parts
        return added_parts
