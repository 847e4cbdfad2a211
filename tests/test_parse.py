"""Parsing and validation of individual log lines. All malformed lines are synthetic test data."""

import json
import random
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from logsmelt.log_format import AGENT_LOG_RULES, PAYLOAD_FORMATS, WIDE_AGENT_LOG_FORMAT
from logsmelt.operators.parse import parse_payloads, read_fields
from logsmelt.operators.quality import (
    QualityCounts,
    QualityGateError,
    split_rows,
    tag_failures,
)
from logsmelt.operators.repair import repair_records
from logsmelt.reports.payloads import diagnose_defects, schema_drift
from logsmelt.schemas import BRONZE, QUARANTINE
from tests.builders import (
    bronze_row,
    make_df,
    make_record_id,
    log_line,
    quarantine_row,
    collect_sorted,
)

JSON, AGENT, STATUS, DURATION = EVERY_RULE = list(AGENT_LOG_RULES)
GOOD = ("alpha", "success", 100)
NOTHING = (None, None, None)


def line_with_extra_entries(entries: str) -> str:
    return f"{log_line()[:-1]}, {entries}}}"


# Raw line -> (parsed fields, failed rules, root cause).
CASES = {
    log_line(): (GOOD, [], None),
    f" \t{log_line()}  ": (GOOD, [], None),
    f"{log_line()} and more": (GOOD, [], None),
    log_line().replace('"', "'"): (GOOD, [], None),
    log_line().replace("alpha", r"\u0061lpha"): (GOOD, [], None),
    log_line(usage={"status": "metered"}): (GOOD, [], None),
    log_line(agent=7): (("7", "success", 100), [], None),
    log_line(agent={"x": 1}): (('{"x":1}', "success", 100), [], None),
    log_line(agent="\t"): (("\t", "success", 100), [], None),
    log_line(duration_ms=2**31 - 1): (("alpha", "success", 2**31 - 1), [], None),
    line_with_extra_entries('"agent": "beta"'): (("beta", "success", 100), [], None),
    line_with_extra_entries('"duration_ms": "x", "duration_ms": 5'): (
        ("alpha", "success", 5),
        [],
        None,
    ),
    "": (NOTHING, EVERY_RULE, "blank"),
    " \t": (NOTHING, EVERY_RULE, "blank"),
    "BAD": (NOTHING, EVERY_RULE, "not_object"),
    "null": (NOTHING, EVERY_RULE, "not_object"),
    "[]": (NOTHING, EVERY_RULE, "not_object"),
    f"[{log_line()}]": (NOTHING, EVERY_RULE, "not_object"),
    log_line()[:-1]: (NOTHING, EVERY_RULE, "broken_json"),
    log_line()[:30]: (NOTHING, EVERY_RULE, "broken_json"),
    line_with_extra_entries('"note": "cut off')[:-1]: (
        NOTHING,
        EVERY_RULE,
        "broken_json",
    ),
    "{}": (NOTHING, EVERY_RULE, "agent_missing"),
    log_line().replace("agent", "AGENT"): (
        (None, "success", 100),
        [JSON, AGENT],
        "agent_missing",
    ),
    log_line(agent="  "): (("  ", "success", 100), [AGENT], "agent_blank"),
    log_line(status=None): (("alpha", None, 100), [STATUS], "status_missing"),
    log_line(status="Success"): (("alpha", "Success", 100), [STATUS], "status_unknown"),
    line_with_extra_entries('"duration_ms": null'): (
        ("alpha", "success", None),
        [DURATION],
        "duration_missing",
    ),
    line_with_extra_entries('"duration_ms": "45"'): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms="120"): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms=120.0): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms=[1]): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms={"agent": "x"}): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms=2**31): (
        ("alpha", "success", None),
        [DURATION],
        "duration_not_int",
    ),
    log_line(duration_ms=-5): (
        ("alpha", "success", -5),
        [DURATION],
        "duration_negative",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    bronze_df = make_df(spark, BRONZE, [bronze_row(text, feed=text) for text in CASES])
    causes = dict(collect_sorted(diagnose_defects(bronze_df), "source_system", "cause"))
    return {
        row.raw_payload: (row[:3], row.dq_failed_rules, causes.get(row.raw_payload))
        for row in tag_failures(parse_payloads(bronze_df), AGENT_LOG_RULES).collect()
    }


@pytest.mark.parametrize("text", CASES)
def test_parsed_fields_failed_rules_and_root_cause(verdicts, text):
    assert verdicts[text] == CASES[text]


def test_record_id_hashes_source_file_and_full_payload(spark):
    text = log_line(agent="日本", note="x" * 100_000)
    parsed_df = parse_payloads(make_df(spark, BRONZE, [bronze_row(text, "ü.jsonl")]))
    assert collect_sorted(parsed_df, "record_id", "agent_id") == [
        (make_record_id("ü.jsonl", text), "日本")
    ]


def test_optional_field_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        log_line(
            duration_ms=1,
            trace="t",
            error={"code": 5},
            usage={"tokens": 9},
            cached=True,
        ),
        log_line(duration_ms=2, usage={"tokens": "9"}, cached="true", trace=7),
        log_line(duration_ms=3, usage=[{"tokens": 9}], cached=False),
        json.dumps(
            {"usage": "none", "cached": 1} | json.loads(log_line(duration_ms=4))
        ),
    ]
    parsed_df = read_fields(
        make_df(spark, BRONZE, map(bronze_row, lines)), WIDE_AGENT_LOG_FORMAT
    )
    assert collect_sorted(parsed_df, *WIDE_AGENT_LOG_FORMAT.columns) == [
        ("alpha", "success", 1, "t", '{"code":5}', 9, True),
        ("alpha", "success", 2, "7", None, None, None),
        ("alpha", "success", 3, None, None, None, False),
        ("alpha", "success", 4, None, None, None, None),
    ]


def reference_parse(text: str) -> tuple:
    """Parse a line into the wide-format columns using Python's standard JSON decoder."""
    try:
        payload = json.JSONDecoder().raw_decode(text)[0]
    except ValueError:
        payload = {}

    def to_string(value: object) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def typed_or_none(value: object, expected_type: type) -> object:
        return (
            value
            if type(value) is expected_type and -(2**31) <= value < 2**31
            else None
        )

    agent, status, trace, error = (
        to_string(payload.get(key)) for key in ("agent", "status", "trace", "error")
    )
    tokens = (
        payload["usage"].get("tokens")
        if isinstance(payload.get("usage"), dict)
        else None
    )
    duration = typed_or_none(payload.get("duration_ms"), int)
    cached = typed_or_none(payload.get("cached"), bool)
    return agent, status, duration, trace, error, typed_or_none(tokens, int), cached


@pytest.mark.parametrize(
    "payload_format", PAYLOAD_FORMATS.values(), ids=PAYLOAD_FORMATS
)
def test_parser_matches_reference_on_truncated_nested_json_with_duplicate_keys(
    spark, payload_format
):
    rng = random.Random(9)
    keys = [
        "agent",
        "status",
        "duration_ms",
        "trace",
        "error",
        "usage",
        "usage",
        "cached",
        "other",
    ]
    values = [
        '"a"',
        "7",
        "4.5",
        "true",
        "null",
        '"7"',
        "3000000000",
        '{"x":{"y":[1,"z"]}}',
        '[{"tokens":2}]',
    ]
    values += ['{"tokens":3}', r'"{\"tokens\":4}"']
    entries = [f'"{key}":{value}' for key in keys for value in values]
    entries += [
        '"usage":{"tokens":3,"tokens":"x"}',
        '"usage":{"tokens":[],"tokens":5}',
        '"usage":{"tokens":8}',
    ] * 4
    full_lines = [
        '{"status":"success","duration_ms":5,"agent":{"x":1}}',
        '{"agent":"a","status":{"code":tru}}',
        '{"agent":"a","usage":{"tokens":3},"usage":7}',
        *["{" + ",".join(rng.choices(entries, k=7)) + "}" for _ in range(300)],
    ]
    lines = {
        *full_lines,
        *[text[:end] for text in full_lines[:40] for end in range(len(text))],
    }
    parsed_df = read_fields(
        make_df(spark, BRONZE, map(bronze_row, lines)), payload_format
    )
    num_columns = len(payload_format.columns)
    actual = {row.raw_payload: row[:num_columns] for row in parsed_df.collect()}
    assert actual == {text: reference_parse(text)[:num_columns] for text in lines}


def test_repair_fixes_only_formatting_errors(spark):
    expected = {
        log_line(status=" TimeOut "): ("timeout", 100),
        log_line(status="\tfailed"): ("\tfailed", 100),
        log_line(duration_ms="045"): ("success", 45),
        log_line(duration_ms=45.0): ("success", 45),
        log_line(duration_ms=2e9): ("success", 2_000_000_000),
        log_line(duration_ms="45.0"): ("success", None),
        log_line(duration_ms="45 ms"): ("success", None),
        log_line(duration_ms="45\n"): ("success", None),
        log_line(duration_ms=45.5): ("success", None),
        log_line(duration_ms=str(2**31)): ("success", None),
    }
    repaired_df = repair_records(
        make_df(spark, QUARANTINE, map(quarantine_row, [*expected, *expected]))
    )
    assert repaired_df.count() == len(expected)
    assert {
        row.raw_payload: (row.execution_status, row.duration_ms)
        for row in repaired_df.collect()
    } == expected


def test_split_rejects_rows_when_rule_evaluates_to_null(spark):
    df = make_df(spark, "id int, price int", [(1, 5), (2, None), (3, -1), (4, 500)])
    valid_df, rejected_df = split_rows(
        df, {"positive": col("price") > 0, "plausible": "price < 100"}
    )
    assert collect_sorted(valid_df) == [(1, 5)]
    expected_failures = [
        (2, ["positive", "plausible"]),
        (3, ["positive"]),
        (4, ["plausible"]),
    ]
    assert collect_sorted(rejected_df, "id", "dq_failed_rules") == expected_failures


def test_quality_gate_passes_at_threshold_and_fails_above_it():
    QualityCounts().enforce(0.25, "nothing")
    QualityCounts(total=8, invalid=2).enforce(0.25, "a quarter")
    with pytest.raises(QualityGateError, match=r"a load.*0\.3750.*0\.25"):
        QualityCounts(total=8, invalid=3).enforce(0.25, "a load")


def test_schema_drift_matches_standard_json_parsing(spark):
    rng = random.Random(3)
    keys = ['"a"', '"A"', '""', '"k12"', r'"\u0061"', r'"q\": 12, \"x"', '"it\'s"']
    values_by_type = {
        "string": [
            '""',
            '"45"',
            "\"a: 1, 'b'\"",
            r'"\"{\\"',
            r'"\u00e9 12"',
            '"' + "long\\n" * 10_000 + '"',
        ],
        "integer": ["0", "-0", "1090", "-7", "9" * 40],
        "decimal": ["45.0", "0.05", "1e5", "-12E-30"],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", '["x", 12, {"a": "y"}]'],
        "object": ["{}", '{"agent": "x", "n": 10}'],
        "broken": ["012", "1.", r'"\x"', '"tab\there"', "tru", "12 34", '"a" "b"'],
    }
    lines, expected = ["", "[]", "17"], Counter()
    for _ in range(400):
        entries = [
            (rng.choice(keys), rng.choice(list(values_by_type)))
            for _ in range(rng.randrange(5))
        ]
        colon = rng.choice([":", ": ", " :\t"])
        text = (
            "{"
            + ", ".join(
                key + colon + rng.choice(values_by_type[value_type])
                for key, value_type in entries
            )
            + "}"
        )
        lines += [text, text[: rng.randrange(len(text))]]
        if all(value_type != "broken" for _, value_type in entries):
            expected.update(
                {json.loads(key): value_type for key, value_type in entries}.items()
            )
    drift_rows = schema_drift(make_df(spark, BRONZE, map(bronze_row, lines))).collect()
    assert {
        (row.key_name, row.value_type): row.row_count for row in drift_rows
    } == expected


def test_large_payloads_are_processed_within_time_limit(spark):
    many_keys_line = json.dumps({f"key {n}": n for n in range(50_000)})
    truncated_quotes_line = log_line(note='"' * 500_000)[:-2]
    start_time = time.monotonic()
    assert (
        schema_drift(
            make_df(
                spark, BRONZE, map(bronze_row, [many_keys_line, truncated_quotes_line])
            )
        ).count()
        == 50_000
    )
    repaired_df = repair_records(
        make_df(spark, QUARANTINE, [quarantine_row(truncated_quotes_line)])
    )
    assert collect_sorted(repaired_df, "duration_ms") == [(None,)]
    assert time.monotonic() - start_time < 60
