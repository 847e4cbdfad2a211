"""Exact percentiles, checked against a sort-based reference, and the performance metrics built on them."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from logsmelt.operators.percentiles import (
    BUCKET_WIDTH,
    exact_percentiles,
    trailing_percentiles,
)
from logsmelt.operators.performance import compute_entity_performance
from tests.builders import at, make_df, collect_sorted

PERCENTILES = {f"p{percent}": percent for percent in (0, 1, 50, 95, 99, 100)}


def reference_percentiles(values: list) -> tuple:
    sorted_values = sorted(value for value in values if value is not None)
    ranks = [
        max(-(-percent * len(sorted_values) // 100), 1)
        for percent in PERCENTILES.values()
    ]
    return (
        len(sorted_values),
        len(values),
        *[sorted_values[rank - 1] if sorted_values else None for rank in ranks],
    )


def random_value(rng: random.Random) -> int | None:
    near_boundary = rng.choice([-2, -1, 0, 1, 2, 30]) * BUCKET_WIDTH + rng.randrange(
        -3, 4
    )
    return rng.choice(
        [near_boundary] * 6
        + [rng.randrange(-(2**31), 2**31), -(2**31), 2**31 - 1, None]
    )


def test_exact_percentiles(spark, either_join):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 0, 0, rng.randrange(200)]), random_value(rng))
        for _ in range(4000)
    ] + [(-1, None)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    result_df = exact_percentiles(
        make_df(spark, "key int, value int", rows),
        ["key"],
        "value",
        PERCENTILES,
        {"n": lit(1)},
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        key: reference_percentiles(group) for key, group in groups.items()
    }


def test_trailing_percentiles(spark, either_join):
    rng = random.Random(2)
    rows = [
        (
            rng.randrange(9),
            at(rng.choice([1, 2, 3, 7, 8, 9, 20])).date(),
            random_value(rng),
        )
        for _ in range(300)
    ]
    expected = {
        (key, end): reference_percentiles(
            [
                v
                for k, day, v in rows
                if k == key and end - timedelta(days=7) < day <= end
            ]
        )
        for key, end, _ in rows
    }
    df = make_df(spark, "key int, day date, value int", rows)
    result_df = trailing_percentiles(
        df, ["key"], "day", 7, "value", PERCENTILES, {"n": lit(1)}
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected


def test_exact_percentiles_rejects_non_integer_column(spark):
    with pytest.raises(TypeError, match="whole numbers"):
        exact_percentiles(
            make_df(spark, "key int, value double", []), ["key"], "value", PERCENTILES
        )


def test_metrics_round_half_away_from_zero(spark):
    rows = [
        (sign, index < 23, sign * (index < 23))
        for sign in (1, -1)
        for index in range(40)
    ]
    metrics_df = compute_entity_performance(
        make_df(spark, "key int, ok boolean, value int", rows),
        ["key"],
        "ok",
        True,
        "value",
    )
    assert collect_sorted(metrics_df) == [
        (-1, 40, 23, 0.58, -0.58, 0, 0),
        (1, 40, 23, 0.58, 0.58, 1, 1),
    ]


def test_metrics_support_floating_point_measure(spark):
    df = make_df(
        spark,
        "key int, state string, cost double",
        [(1, "paid", 0.5), (1, None, 1.75), (1, "open", None)],
    )
    assert collect_sorted(
        compute_entity_performance(df, ["key"], "state", "paid", "cost")
    ) == [(1, 3, 1, 0.33, 1.13, 1.75, 1.75)]


def test_p95_is_exact_for_large_group(spark):
    df = spark.range(1, 300_001).selectExpr(
        "0 AS key", "true AS ok", "int(id) AS value"
    )
    assert collect_sorted(
        compute_entity_performance(df, ["key"], "ok", True, "value"), "p95", "mean"
    ) == [(285_000, 150_000.5)]
