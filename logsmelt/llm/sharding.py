"""Partition a corpus into balanced shards clustered on multiple metadata columns.

Each column is bucketed by its exact quantiles, so all columns carry equal weight regardless of their distribution.
The Hilbert curve through the resulting grid preserves locality: consecutive rows in curve order have a small bounding
box, so a range query on any of the columns can skip most shards.

Cell boundaries and row offsets are computed from the metadata alone. The sort order is range-partitioned into *blocks*
with known start offsets, so the texts are shuffled once and no task holds an entire shard or all rows of a skewed cell.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    col,
    floor,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logsmelt.llm.batches import sizes_to_offsets
from logsmelt.llm.rows import keeping_columns, make_arrow_udf
from logsmelt.operators.ranking import with_running_totals
from logsmelt.session import get_shuffle_partitions
from logsmelt.sources.files import write_parquet
from logsmelt.sources.location import Location, literal_pattern
from logsmelt.sources.scratch import materialize, staged

# Size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 8

BalanceMode = Literal["rows", "bytes"]

# Sorting by text hash keeps identical texts adjacent within a grid cell.
_SORT_COLUMNS = ["__curve", "__text_hash", "__id"]


def row_size_bytes() -> Column:
    """Return the UTF-8 byte length of `text` (zero if null) plus the per-row overhead."""
    return zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES


@keeping_columns
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance: BalanceMode = "rows",
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the zero-based, gapless row number within the shard.

    Shards are contiguous ranges in curve order. With `balance='rows'`, row counts differ by at most one. With 'bytes',
    each shard is within one row's `row_size_bytes` of the mean. Balance takes priority, so a shard boundary may split
    identical texts. `dimensions` are columns of any orderable atomic type, each quantised into 2**`bits` cells.

    All rows are preserved, and duplicates get separate slots. Null dimension values sort first. Ties on the curve are
    broken by text hash, then by id. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError(
            f"Cannot cut {n_shards} shards that are balanced by '{balance}'"
        )
    if not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            f"{len(dimensions)} dimensions of {bits} bits need 1 to 16 bits each and at most 63 in all"
        )
    values = {f"__value_{axis}": col(name) for axis, name in enumerate(dimensions)}
    tiebreakers = {
        "__text_hash": xxhash64("text"),
        "__id": zeroifnull(col("doc_id").cast("long")),
    }
    sizes = {
        "__bytes": row_size_bytes(),
        "__weight": row_size_bytes() if balance == "bytes" else lit(1).cast("long"),
    }
    temp_columns = values | tiebreakers | sizes
    keyed = docs.withColumns(temp_columns)

    with staged(keyed.select(*temp_columns)) as metadata:
        curve_udf = make_arrow_udf(
            "long",
            _compute_curve_indexes,
            _compute_cell_boundaries(metadata, list(values), bits),
            bits,
        )
        curve_column = {"__curve": curve_udf(struct(*values))}
        with staged(metadata.withColumns(curve_column).drop(*values)) as sort_keys:
            with_shard = _make_shard_assigner(sort_keys, n_shards)
            # One row per shard.
            shard_starts = materialize(
                with_shard(sort_keys)
                .groupBy("__shard")
                .agg(F.min("__position").alias("__first"))
            )

    sharded = with_shard(keyed.withColumns(curve_column).drop(*values)).join(
        broadcast(shard_starts), "__shard", "left"
    )
    slot = col("__position") - col("__first")
    output_columns = {
        "curve_index": col("__curve"),
        "shard": col("__shard"),
        "slot": slot,
    }
    return sharded.withColumns(output_columns).drop(
        *(set(sharded.columns) - set(docs.columns))
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance: BalanceMode = "rows",
) -> None:
    """Write the output of `assign_shards` to a new directory: first `rows`, partitioned by shard, then `bounds`.

    Files are sorted by slot, so Parquet statistics also allow pruning within a shard. `bounds` stores the minimum
    (`lowest`) and maximum (`highest`) of every dimension for each shard.
    """
    root = Location(docs.sparkSession, path)
    if root.exists() and root.children():
        raise FileExistsError(f"{root} is not empty")
    sharded = assign_shards(docs, dimensions, n_shards, balance)
    write_parquet(sharded.sortWithinPartitions("shard", "slot"), root / "rows", "shard")
    if not (root / "rows").children():
        write_parquet(sharded.limit(0).drop("shard"), root / "rows" / "shard=0")
    aggs = {"lowest": F.min, "highest": F.max}
    bounds = [
        struct(*[agg(name).alias(name) for name in dimensions]).alias(bound)
        for bound, agg in aggs.items()
    ]
    write_parquet(
        _read_parquet(root / "rows", docs.sparkSession).groupBy("shard").agg(*bounds),
        root / "bounds",
    )


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read the output of `write_shards`, filtering rows and pruning shards by inclusive per-dimension `ranges`."""
    root = Location(spark, path)
    df, bounds = _read_parquet(root / "rows", spark), _read_parquet(
        root / "bounds", spark
    )
    for name, (low, high) in (ranges or {}).items():
        df = df.filter(col(name).between(low, high))
        bounds = bounds.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
    return (
        df.filter(
            col("shard").isin([shard for (shard,) in bounds.select("shard").collect()])
        )
        if ranges
        else df
    )


def hilbert_indexes(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert indexes of grid points, given one array per axis (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray_code = reduce(
        lambda code, digit: code << 1 | digit,
        (a >> b & 1 for b in reversed(range(bits)) for a in axes),
    )
    return reduce(
        lambda code, shift: code ^ code >> shift, (1, 2, 4, 8, 16, 32), gray_code
    )


def _read_parquet(location: Location, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(literal_pattern(location))


def _compute_cell_boundaries(
    metadata: DataFrame, columns: list[str], bits: int
) -> list[pa.Table]:
    """Return the minimum `value` of each non-empty `cell`, per column. Values are assigned to cells by midrank."""
    axis_structs = [
        struct(
            lit(axis).alias("axis"),
            *[when(lit(name == axis_col), col(name)).alias(name) for name in columns],
        )
        for axis, axis_col in enumerate(columns)
    ]
    counts = (
        metadata.select(inline(array(*axis_structs))).groupBy("axis", *columns).count()
    )
    ranked = with_running_totals(counts, ["axis", *columns], {"rank": col("count")})
    quantile = (col("rank") - col("count") / 2) * len(columns) / col(
        "rank_overall"
    ) - col("axis")
    cells = ranked.groupBy("axis", floor(quantile * 2**bits).alias("cell"))
    boundaries = (
        cells.agg(*[F.min(name).alias(name) for name in columns])
        .toArrow()
        .sort_by("cell")
    )
    return [
        boundaries.select([name, "cell"]).rename_columns(["value", "cell"]).drop_null()
        for name in columns
    ]


def _compute_curve_indexes(
    borders: list[pa.Table], bits: int, values: pa.Array
) -> pa.Array:
    cells = []
    for bounds, column in zip(borders, values.flatten()):
        indices = _search_boundaries(
            bounds.select(["value"]), pa.table({"value": column})
        )
        cells.append(
            np.append(0, bounds["cell"].to_numpy())[indices]
            * column.is_valid().to_numpy(zero_copy_only=False)
        )
    return pa.array(hilbert_indexes(cells, bits))


def _search_boundaries(borders: pa.Table, rows: pa.Table) -> np.ndarray:
    """Count the boundaries less than or equal to each row, comparing columns lexicographically."""
    combined = pa.concat_tables([borders, rows], promote_options="permissive")
    order = pc.sort_indices(
        combined, [(name, "ascending") for name in combined.column_names]
    ).to_numpy()
    boundary_counts = np.empty(len(combined), np.int32)
    boundary_counts[order] = np.cumsum(order < len(borders))
    return boundary_counts[len(borders) :]


def _compute_range_blocks(sort_keys: DataFrame) -> pa.Table:
    """Return the first key, `rows` and `weight` of each block in order, with at most one block per shuffle partition.

    Blocks are balanced by bytes rather than row count, because the curve may cluster all the long texts together.
    """
    sums = [F.sum(name).alias(name) for name in ("rows", "weight", "bytes")]
    key_totals = (
        sort_keys.selectExpr(
            *_SORT_COLUMNS, "1 AS rows", "__weight AS weight", "__bytes AS bytes"
        )
        .groupBy(_SORT_COLUMNS)
        .agg(*sums)
    )
    cumulative = with_running_totals(key_totals, _SORT_COLUMNS, {"end": col("bytes")})
    block_id = floor(
        (col("end") - col("bytes"))
        / col("end_overall")
        * get_shuffle_partitions(sort_keys.sparkSession)
    )
    blocks = cumulative.groupBy(block_id.alias("number")).agg(
        F.min(struct(*_SORT_COLUMNS)).alias("first"), *sums
    )
    return (
        blocks.select("number", "first.*", "rows", "weight").toArrow().sort_by("number")
    )


def _make_shard_assigner(
    sort_keys: DataFrame, n_shards: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds the global `__position` and `__shard` to any DataFrame with these `sort_keys`."""
    blocks = _compute_range_blocks(sort_keys)
    rows_before, weight_before = (
        sizes_to_offsets(blocks[name].to_numpy()) for name in ("rows", "weight")
    )

    @arrow_udf("number int, rows_before long, weight_before long")
    def find_block(keys: pa.Array) -> pa.Array:
        block_ids = _search_boundaries(
            blocks.select(_SORT_COLUMNS)[1:], pa.Table.from_struct_array(keys)
        )
        fields = {
            "number": block_ids,
            "rows_before": rows_before[block_ids],
            "weight_before": weight_before[block_ids],
        }
        return pa.record_batch(fields).to_struct_array()

    def with_shard(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            "__block", find_block(struct(*_SORT_COLUMNS))
        ).withColumn("__task", col("__block.number"))
        window = (
            Window.partitionBy("__task")
            .orderBy(*_SORT_COLUMNS)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        weight_offset = (
            col("__block.weight_before")
            + F.sum("__weight").over(window)
            - col("__weight")
        )
        shard = call_function(
            "div",
            weight_offset.cast("decimal(20)") * n_shards,
            lit(max(int(weight_before[-1]), 1)),
        )
        return bucketed.repartitionById(max(len(blocks), 1), "__task").withColumns(
            {
                "__position": col("__block.rows_before")
                + row_number().over(window)
                - 1,
                "__shard": shard.cast("int"),
            }
        )

    return with_shard
