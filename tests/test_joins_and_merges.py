"""Tests that skew-resistant joins, rankings and upserts match their naive equivalents."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from logsmelt.functions.payload import KEY_IS_AMBIGUOUS, record_id
from logsmelt.operators import lookup
from logsmelt.operators.merge import (
    OnMatch,
    deduplicate_lines_with_counts,
    deduplicate_colliding_keys,
    deduplicate_records,
)
from logsmelt.operators.ranking import with_running_totals
from logsmelt.schemas import BRONZE
from logsmelt.sources.scratch import materialize
from logsmelt.sources.table import Table
from logsmelt.sources.writes import append, upsert_records
from tests.builders import at, bronze_row, make_df, collect_sorted


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_join, how):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "IF(id % 2 = 0, 1, nullif(id % 17, 3)) AS key", "id div 100 AS value"
    )
    lookup_df = materialize(
        make_df(
            spark,
            "key long, label string",
            [(1, "a"), (1, "b"), (5, "c"), (None, "d"), (99, "e")],
        )
    )
    assert collect_sorted(
        lookup.join_lookup(df, lookup_df, "key", how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_handles_empty_input(spark, either_join):
    assert (
        lookup.join_lookup(spark.range(0), materialize(spark.range(3)), "id").collect()
        == []
    )


def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", 10)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key"
    )
    joined_df = lookup.join_lookup(
        skewed_df, materialize(spark.range(1000).toDF("key")), "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 6


def test_only_lookups_of_known_size_are_broadcast(spark):
    assert lookup.fits_broadcast(materialize(spark.range(10)))
    assert not lookup.fits_broadcast(spark.sparkContext.emptyRDD().toDF("id long"))


def test_running_totals_across_blocks(spark, either_join):
    amounts = random.Random(4).choices(range(5), k=300)
    sorted_rows = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    df = make_df(spark, "id int, amount int", enumerate(amounts))
    ranked_df = with_running_totals(
        df, [desc("amount"), "id"], {"rank": lit(1), "sum": col("amount")}
    )
    running_totals = accumulate(amount for _, amount in sorted_rows)
    expected = [
        (rank, row[0], total, sum(amounts))
        for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), start=1)
    ]
    assert collect_sorted(ranked_df, "rank", "id", "sum", "sum_overall") == expected


@pytest.mark.parametrize(
    ("on_match", "winners"),
    [
        (
            OnMatch.REPLACE,
            {
                "older": "x",
                "tied": "x",
                "newer": "x",
                "new": "b",
                "untouched": "stored",
            },
        ),
        (
            OnMatch.KEEP_LATEST,
            {
                "older": "stored",
                "tied": "stored",
                "newer": "x",
                "new": "b",
                "untouched": "stored",
            },
        ),
        (
            OnMatch.KEEP_STORED,
            dict.fromkeys(["older", "tied", "newer", "untouched"], "stored")
            | {"new": "d"},
        ),
    ],
)
def test_upsert_resolves_conflicts_by_match_policy(
    spark, tmp_path, either_join, on_match, winners
):
    schema = "record_id string, source_file string, ingested_at timestamp_ntz"
    existing_rows = [
        (key, "stored", at(5)) for key in ("older", "tied", "newer", "untouched")
    ]
    matching_rows = [("older", "x", at(4)), ("tied", "x", at(5)), ("newer", "x", at(6))]
    new_rows = [
        ("new", "c", at(2)),
        ("new", "b", at(2)),
        ("new", "b", at(2)),
        ("new", "d", at(1)),
    ]
    table = Table(spark, str(tmp_path), StructType.fromDDL(schema))
    append(table, make_df(spark, schema, existing_rows))
    upsert_records(table, make_df(spark, schema, matching_rows + new_rows), on_match)
    assert collect_sorted(table.read(), "record_id", "source_file") == sorted(
        winners.items()
    )
    assert collect_sorted(
        table.read(parts=["table_version=1/row_origin=new"]), "record_id"
    ) == [("new",)]


@pytest.mark.parametrize("on_match", OnMatch)
def test_hash_based_deduplication_matches_rank_based_deduplication(spark, on_match):
    rng = random.Random(2)
    files = ["a", "a||b", "a|", "", "é🙂"]
    payloads = ["", "c", "b||c", "|b||c", "|c", "é"]
    rows = [
        bronze_row(
            rng.choice(payloads), rng.choice(files), at(rng.choice([-40_000, 1, 2]))
        )
        for _ in range(150)
    ]
    bronze_df = make_df(
        spark, BRONZE, [*rows, bronze_row(None, "alone"), bronze_row("nameless", None)]
    )
    columns = ["record_id", "source_file", "raw_payload", "ingested_at", "copies"]
    ranked_df = deduplicate_records(
        bronze_df.withColumn("record_id", record_id()), on_match, copies="count(*)"
    )
    counted_df = deduplicate_lines_with_counts(bronze_df, on_match)
    assert collect_sorted(
        deduplicate_colliding_keys(counted_df, on_match), *columns[:-1]
    ) == collect_sorted(ranked_df, *columns[:-1])
    assert collect_sorted(
        counted_df.groupBy("record_id").sum("copies")
    ) == collect_sorted(ranked_df, "record_id", "copies")
    unambiguous_keys = collect_sorted(
        counted_df.filter(~expr(KEY_IS_AMBIGUOUS)), "record_id"
    )
    assert unambiguous_keys and len(set(unambiguous_keys)) == len(unambiguous_keys)
    assert "Sort" not in counted_df._jdf.queryExecution().executedPlan().toString()
