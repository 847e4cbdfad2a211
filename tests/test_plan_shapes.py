"""Physical plan properties that determine query performance on a large cluster."""

import re

import pytest

from logsmelt.functions.times import ingested_between
from logsmelt.operators.performance import agent_performance
from logsmelt.queries import agents, audit, bronze, quality, silver
from logsmelt.sources.extract import BRONZE, SILVER, read
from tests.builders import at


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_report,
        quality.quality_tag_failures,
        quality.payload_defect_diagnosis,
        silver.silver_merge_changes,
        audit.collapsed_runs_by_agent,
        agents.agent_token_usage,
    ],
)
def test_payload_is_parsed_once_without_python_udfs(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert plan.count("from_json(StructField(agent,") == 1
    assert "Python" not in plan


def test_schema_drift_aggregates_before_parsing(spark, sample, plan_of):
    plan = plan_of(quality.payload_schema_drift(spark, sample))
    assert plan.count("from_json") == 1
    assert plan.index("from_json") < plan.rindex("Exchange")


def test_gold_prunes_unused_columns_and_aggregates_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(agent_performance(read(spark, sample, SILVER)))
    assert "raw_payload" not in plan and "record_id" not in plan
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_sum", plan)


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(bronze.dedupe_records(spark, sample))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(record_id.*\n.*partial_min_by", plan)


def test_slowest_runs_applies_window_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(agents.slowest_runs_per_agent(spark, sample)),
    )


def test_date_range_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    filtered_df = read(spark, sample, BRONZE).filter(
        ingested_between(at(7).date(), at(20).date())
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(ingested_at.*LessThan\(ingested_at",
        plan_of(filtered_df),
    )


def test_parsing_does_not_shuffle_at_any_scale_factor(spark, data_root, plan_of):
    for scale_factor in ("sf0.001", "sf0.1"):
        assert "Exchange" not in plan_of(
            bronze.parse_payloads(spark, str(data_root / scale_factor))
        )
