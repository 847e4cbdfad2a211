"""Select Parquet rows by file position, to apply the result of a key-only join without shuffling full rows.

A bitmap uses one bit per row, so it can be broadcast at row counts where the corresponding keys are far too large.
Bitmaps that are themselves too large to broadcast fall back to a shuffle join.
"""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from logsmelt.operators.lookup import join_unique
from logsmelt.sources.files import read_parquet, write_parquet
from logsmelt.sources.location import Location

ROW_POSITION = "__place"
FILE_ID = "xxhash64(_metadata.file_path)"

_BLOCK_COLUMNS = {
    "__file": f"{ROW_POSITION}.file",
    "__block": f"{ROW_POSITION}.row div 64",
}
_BIT_INDEX = f"int({ROW_POSITION}.row % 64)"


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the `ROW_POSITION` column. `df` must be read directly from files."""
    return df.withColumn(
        ROW_POSITION, F.expr(f"struct({FILE_ID} AS file, _metadata.row_index AS row)")
    )


class RowBitmaps:
    """Named row bitmaps, materialized once in `folder`. Each keyword is a nullable row position column of `df`."""

    def __init__(self, df: DataFrame, folder: Location, **positions: Column):
        named_positions = [
            struct(lit(name).alias("mark"), position.alias(ROW_POSITION))
            for name, position in positions.items()
        ]
        positions_df = df.select(inline(array(*named_positions))).filter(
            f"{ROW_POSITION} IS NOT NULL"
        )
        blocks_df = (
            _with_block_columns(positions_df)
            .groupBy("mark", *_BLOCK_COLUMNS)
            .agg(F.expr(f"bit_or(shiftleft(1L, {_BIT_INDEX})) AS __bits"))
        )
        observation = Observation()
        files_metric = F.expr("to_json(collect_set(struct(mark, __file))) AS files")
        write_parquet(blocks_df.observe(observation, files_metric), folder, "mark")
        self._folder = folder
        self._schema = blocks_df.drop("mark").schema
        self._files = json.loads(observation.get["files"])

    def file_ids(self, name: str) -> set[int]:
        """Return the `FILE_ID` of each file with at least one row in the named bitmap."""
        return {file["__file"] for file in self._files if file["mark"] == name}

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `__<name>` indicating whether each row is in the named bitmap."""
        if not self.file_ids(name):
            return df.withColumn(f"__{name}", lit(False))
        blocks_df = read_parquet(
            df.sparkSession, [self._folder / f"mark={name}"], self._schema
        )
        joined_df = join_unique(
            _with_block_columns(df), blocks_df, list(_BLOCK_COLUMNS), "left"
        )
        return joined_df.withColumn(
            f"__{name}", F.expr(f"getbit(__bits, {_BIT_INDEX}) <=> 1")
        ).drop(*_BLOCK_COLUMNS, "__bits")

    def without(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows that are not in the named bitmap."""
        return self.flag(df, name).filter(f"NOT __{name}").drop(f"__{name}")


def _with_block_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _BLOCK_COLUMNS.items()]
    )
