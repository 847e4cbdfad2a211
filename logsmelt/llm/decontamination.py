"""Flag and drop documents that contain a benchmark item, either verbatim or lightly edited.

The benchmark is broadcast so that document texts are never shuffled. Its size is computed first and it is split into
bounded blocks, so each additional block costs another pass over the corpus but no extra memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    octet_length,
    size,
    sort_array,
)

from logsmelt.llm.batches import SLICE_BYTES, slice_batches
from logsmelt.llm.edit_matching import SegmentIndex
from logsmelt.llm.rows import sanitize_utf8_text, keeping_columns
from logsmelt.operators.ranking import with_running_totals
from logsmelt.sources.scratch import ScratchSpace, materialize

_MATCHES_SCHEMA = "array<struct<edit_distance: int, item_id: long, passage: string>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    Matching is word-level and ignores case and punctuation. Up to `edit_percent` of an item's words, rounded down, may
    be inserted, deleted or substituted. Items shorter than `min_words` words are skipped, as they would match by
    chance. Each broadcast block holds at most `block_bytes` of items, plus one item.
    """

    edit_percent: int = 20
    min_words: int = 5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.edit_percent < 100:
            raise ValueError(
                f"edit_percent must be at least 0 and below 100, not {self.edit_percent}"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_matches` and `matches` (`edit_distance`, `item_id`, `passage`) per row.

    Every text is searched in full for each item of `benchmark` (`item_id`, `text`). An item is reported once per
    document with its closest passage as normalized words; ties go to the earliest passage. Matches are sorted by
    ascending edit distance.

    Null or empty texts on either side produce no matches, as does an empty benchmark. Items are deduplicated and may
    have a null id. Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, matching).select(
        "doc_id",
        (size("__matches") > 0).alias("contaminated"),
        size("__matches").alias("n_matches"),
        sort_array("__matches").alias("matches"),
    )


@keeping_columns
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that `flag_contaminated` does not flag, preserving all columns."""
    return (
        _with_matches(docs, benchmark, matching)
        .filter(size("__matches") == 0)
        .drop("__matches")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add `__matches`, materializing the rows between blocks so that no task holds more than one block."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8_text()
    ).distinct()
    item_offsets = with_running_totals(
        items, ["item_id", "text"], {"end": octet_length("text") + 16}
    )
    n_blocks = math.ceil(
        (item_offsets.agg(F.max("end")).first()[0] or 1) / matching.block_bytes
    )
    docs = docs.withColumn("__matches", array().cast(_MATCHES_SCHEMA))
    with ScratchSpace() as scratch:
        for block_idx in reversed(range(n_blocks)):
            block = item_offsets.filter(
                f"(end - 1) div {matching.block_bytes} = {block_idx}"
            ).select("item_id", "text")
            block_bc = docs.sparkSession.sparkContext.broadcast(block.toArrow())
            annotated = docs.withColumn(
                "__matches", array_union("__matches", _find_matches(block_bc, matching))
            )
            if block_idx:
                docs = (
                    scratch.store(annotated, replacing=docs)
                    if block_idx > 1
                    else materialize(annotated)
                )
                block_bc.destroy()
    return annotated


def _find_matches(block_bc: Broadcast, matching: MatchConfig) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = block_bc.value["item_id"].to_pylist()
        items = block_bc.value["text"].combine_chunks()
        index = SegmentIndex(items, matching.edit_percent, matching.min_words)
        match_type = pa.struct(
            {"edit_distance": pa.int32(), "item_id": pa.int64(), "passage": pa.string()}
        )
        # The block's vocabulary is rehashed for every slice, so slices must not be much smaller than the block.
        slice_bytes = max(SLICE_BYTES, items.nbytes // 2)
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), slice_bytes
        ):
            matches_by_row = [[] for _ in range(len(batch))]
            for row, item, distance, passage in index.search(batch["text"]):
                matches_by_row[row].append((distance, item_ids[item], passage))
            yield pa.array(matches_by_row, pa.list_(match_type))

    return search(sanitize_utf8_text())
