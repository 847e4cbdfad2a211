"""Materialize intermediate results in the shared checkpoint folder, where they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from logsmelt.session import overridden
from logsmelt.sources.files import write_and_read
from logsmelt.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not needed once a result is materialized. By default, Spark keeps them until garbage collection.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. It is optional only in local mode, which defaults to the temp folder."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = f"file:{tempfile.gettempdir()}"
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty shared folder that is deleted when the Spark application ends."""
    return get_scratch_root(spark).application_folder("logsmelt")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` until the application ends. This truncates the lineage and provides size statistics.

    Use this for data that a returned DataFrame depends on. Use `ScratchSpace` for intermediate steps.
    """
    with overridden(rows.sparkSession, _DROP_SHUFFLE_FILES):
        return write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. Pass `spark` to read them back in a different session."""
    with get_scratch_root(rows.sparkSession).temporary_folder("logsmelt") as folder:
        with overridden(rows.sparkSession, _DROP_SHUFFLE_FILES):
            staged_df = write_and_read(rows, folder, spark)
        yield staged_df


class ScratchSpace(AbstractContextManager):
    """A context manager for one job's intermediate results. Each is deleted when freed or when the context exits."""

    def __init__(self):
        self._held: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows`. In a loop, pass the previous result as `replacing` so that copies do not accumulate."""
        stack = ExitStack()
        staged_df = stack.enter_context(staged(rows))
        self._held[staged_df] = stack
        self.free(replacing)
        return staged_df

    def free(self, *dfs: DataFrame | None) -> None:
        """Delete the data behind DataFrames returned by `store`. Other values are ignored."""
        for rows in dfs:
            self._held.pop(rows, ExitStack()).close()

    def __exit__(self, *error) -> None:
        self.free(*self._held)
