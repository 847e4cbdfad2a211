import itertools
import random
import zlib
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from logsmelt.llm import queries
from logsmelt.llm.sharding import (
    assign_shards,
    hilbert_indexes,
    read_shards,
    write_shards,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, with_extra_columns

SCHEMA = "doc_id long, text string, source string, score double, day date"
DIMENSIONS = ["source", "score", "day"]


def make_skewed_rows() -> list[tuple]:
    """Build rows with duplicates, nulls in every column, and half the data in one hot cell with repeated text."""
    rng = random.Random(0)
    rows = [
        (doc_id, "copy" if doc_id % 2 else "x" * doc_id, "hot", 1.0, date(2025, 1, 1))
        for doc_id in range(150)
    ]
    for doc_id in range(150, 290):
        source = rng.choice([None, "", "a", "é", "z"])
        score = rng.choice([None, -1.5, 0.0, float("inf"), 7.0])
        rows.append(
            (
                doc_id,
                rng.choice(EDGE_CASE_TEXTS),
                source,
                score,
                rng.choice([None, date(2024, 5, 6)]),
            )
        )
    return [
        *rows,
        *[rows[3]] * 30,
        (None, None, None, None, None),
        (-1, "long " * 2_000, "a", float("nan"), None),
    ]


def group_by_shard(rows: list) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that slots are contiguous and shards follow Hilbert curve order."""
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in itertools.pairwise(sorted_rows)
    )
    return shards


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_axes)))
    indexes = hilbert_indexes(list(cells.T), bits)
    assert sorted(indexes) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(indexes)], axis=0)).sum(axis=1) == 1).all()


def test_sample_is_sharded_evenly_without_data_loss(spark, extract):
    result = queries.curve_shards(spark, str(extract))
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(extract, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    sizes = {
        shard: len(rows) for shard, rows in group_by_shard(result.collect()).items()
    }
    assert (
        list(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_skewed_rows_are_balanced_by_count_regardless_of_partitioning(spark, set_conf):
    docs = with_extra_columns(
        make_df(spark, SCHEMA, make_skewed_rows()), "Shard", "slot", "block", "count"
    )
    result = assign_shards(docs, DIMENSIONS, 7)
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in make_skewed_rows()
    )
    assert {len(shard_rows) for shard_rows in group_by_shard(rows).values()} == {46}
    assert collect_sorted(result.select("block", "`dotted.name`").distinct()) == [
        ("mine", "mine")
    ]

    set_conf("spark.sql.shuffle.partitions", 13)
    rerun_df = assign_shards(docs.repartition(5), DIMENSIONS, 7)
    assert collect_sorted(rerun_df, "shard", "slot", "doc_id") == sorted(
        (row.shard, row.slot, row.doc_id) for row in rows
    )


def test_shards_are_balanced_by_bytes_to_within_one_row(spark):
    rows = assign_shards(
        make_df(spark, SCHEMA, make_skewed_rows()[:-1]), DIMENSIONS, 5, "bytes"
    ).collect()
    sizes = [
        [len((row.text or "").encode()) + 8 for row in shard_rows]
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(sizes) == 5
    assert all(
        abs(sum(row_sizes) - sum(map(sum, sizes)) / 5) <= max(map(max, sizes))
        for row_sizes in sizes
    )


def test_range_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "", rng.random() ** 4, rng.randrange(1000)) for doc_id in range(3000)
    ]
    docs = make_df(spark, "doc_id long, text string, skewed double, even int", rows)
    write_shards(docs, str(tmp_path), ["skewed", "even"], 16)
    bounds = spark.read.parquet(str(tmp_path / "bounds")).collect()
    for name, column_index, (low, high) in [
        ("skewed", 2, (0.0, 0.001)),
        ("even", 3, (800, 950)),
    ]:
        filtered_df = read_shards(spark, str(tmp_path), {name: (low, high)})
        assert collect_sorted(filtered_df, "doc_id") == [
            row[:1] for row in rows if low <= row[column_index] <= high
        ]
        assert (
            sum(
                shard.lowest[name] <= high and shard.highest[name] >= low
                for shard in bounds
            )
            <= 7
        )
        assert (
            "PartitionFilters: [shard"
            in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert (
        len(
            group_by_shard(
                assign_shards(
                    make_df(spark, SCHEMA, make_skewed_rows()[:3]), DIMENSIONS, 24
                ).collect()
            )
        )
        == 3
    )
    write_shards(make_df(spark, SCHEMA, []), str(tmp_path), DIMENSIONS, 24)
    assert read_shards(spark, str(tmp_path)).select("doc_id", "shard", "slot").isEmpty()
