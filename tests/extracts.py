"""Test extracts: an empty one, and one of synthetic edge-case rows, many of them deliberately malformed."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from logsmelt import schemas
from logsmelt.log_format import STATUSES
from logsmelt.schemas import DOUBLE, LONG, STRING, schema_of
from tests.builders import (
    arrow_table,
    at,
    bronze_row,
    log_line,
    quarantine_row,
    silver_row,
)

_SCHEMAS = {
    "landing_lines": schemas.LANDING_LINES,
    "agent_logs_raw": schemas.BRONZE,
    "agent_logs_clean": schemas.SILVER,
    "agent_logs_quarantine": schemas.QUARANTINE,
    "orders": schema_of(
        o_orderkey=LONG,
        o_custkey=LONG,
        o_orderstatus=STRING,
        o_totalprice=DOUBLE,
        o_orderpriority=STRING,
    ),
    "lineitem": schema_of(l_suppkey=LONG, l_linestatus=STRING, l_quantity=DOUBLE),
}

_EDGE_CASE_AGENTS = [
    "Alpha",
    " alpha ",
    "café",
    "cafe\u0301",
    "\t",
    "a||b",
    "\U0001f916",
    "\uff5e",
]
_AGENTS = ["alpha"] * 8 + ["beta"] * 4 + _EDGE_CASE_AGENTS
_DURATIONS = [
    0,
    99,
    100,
    30_000,
    30_000,
    60_000,
    65_535,
    65_536,
    70_000,
    70_001,
    2**31 - 1,
]
_FILES = ["a.jsonl", "b [1] +%20.jsonl", "_hidden.jsonl", "c:d/e.gz", "ü*.jsonl", "x=1"]
_BAD_LINES = [
    "",
    "  ",
    "{}",
    "null",
    "17",
    "worker 3 lost its lease",
    f"[{log_line()}]",
    log_line()[:-5],
    log_line(agent=None),
    log_line(agent="  "),
    log_line(status=None),
    log_line(status=" Failed "),
    log_line(status="cancelled"),
    log_line(duration_ms=None),
    log_line(duration_ms="45"),
    log_line(duration_ms=45.0),
    log_line(duration_ms=45.5),
    log_line(duration_ms=-1),
    log_line(duration_ms=2**31),
]


def write_empty_extract(output_dir: Path) -> Path:
    return _write(output_dir, dict.fromkeys(_SCHEMAS, ()))


def write_edge_case_extract(output_dir: Path) -> Path:
    """Write an extract with duplicates, ties, nulls, extreme values, adversarial names and invalid stored rows."""
    rng = random.Random(7)
    valid_lines = [_random_valid_line(rng, serial) for serial in range(700)]

    def random_payload(bad_ratio: float = 0.1) -> str:
        return rng.choice(_BAD_LINES if rng.random() < bad_ratio else valid_lines[550:])

    def random_timestamp(day: int):
        return at(day, rng.choice([0, 0, 6, 23.999]))

    bronze = [
        bronze_row(
            random_payload(bad_ratio),
            rng.choice(_FILES[:4]),
            random_timestamp(day),
            rng.choice(["api", "API", ""]),
        )
        for day, bad_ratio in [(6, 0.1), (20, 0.1), (21, 0.5), (22, 0.1)]
        for _ in range(100)
    ]
    redelivered = [
        bronze_row(row[0], "copy.jsonl", at(22))
        for row in bronze
        if row[1] == _FILES[0]
    ]
    invalid_lines = [
        log_line("alpha", "unknown", -5),
        log_line("", "success", 1),
        log_line("gamma", "failed", -(2**31)),
    ]
    days = [*range(1, 16), 21]
    silver = [
        silver_row(text, rng.choice(_FILES), random_timestamp(rng.choice(days)))
        for text in valid_lines[:650] + invalid_lines
    ]
    quarantine = [
        quarantine_row(
            rng.choice(_BAD_LINES),
            rng.choice([*_FILES[:2], "broken.jsonl"]),
            random_timestamp(rng.randrange(1, 4)),
            agent=rng.choice([None, "", "alpha", "ghost"]),
            status=rng.choice(
                [None, "", "success", "Sucess", " TIMEOUT ", "cancelled"]
            ),
            reasons=rng.choice(
                [
                    None,
                    (),
                    (None,),
                    ("valid_json", None),
                    ("valid_json", "agent_id_present"),
                ]
            ),
        )
        for _ in range(120)
    ]
    landing = [
        (
            file,
            line_no,
            random_payload(0.6 if file == _FILES[-1] else 0.1),
            at(27 + index),
        )
        for index, file in enumerate(_FILES)
        for line_no in range(1, 60, 2)
    ]
    prices = [0.0, -0.01, math.nan, None, *[9.5] * 40]
    quantities = [
        None,
        math.nan,
        math.inf,
        2.0**31,
        -0.5,
        1.9,
        3.0,
        -70_000.5,
        70_000.0,
    ]
    return _write(
        output_dir,
        {
            "landing_lines": [
                *landing,
                ("breaks.jsonl", 1, f"{valid_lines[0]}\r{valid_lines[1]}\r\n", at(29)),
            ],
            "agent_logs_raw": [*bronze, *bronze[:40], *redelivered],
            "agent_logs_clean": [*silver, silver_row(log_line(), "broken.jsonl")],
            "agent_logs_quarantine": [*quarantine, *quarantine[:20]],
            "orders": [
                (
                    key,
                    key % 29 or None,
                    rng.choice([*"FOP" * 9, "f", None]),
                    rng.choice(prices),
                    "2-HIGH",
                )
                for key in range(100)
            ],
            "lineitem": [
                (9, "F", None),
                *[
                    (
                        rng.choice([None, 1, 2]),
                        rng.choice(["F", "O", None]),
                        rng.choice(quantities),
                    )
                    for _ in range(90)
                ],
            ],
        },
    )


def _random_valid_line(rng: random.Random, serial: int) -> str:
    duration = (
        rng.choice(_DURATIONS) if rng.random() < 0.15 else rng.randrange(200, 260)
    )
    extras = {
        "trace": serial,
        "error": rng.choice([None, f"gave up after {serial} tries", "quota used up"]),
        "usage": rng.choice(
            [{"status": "metered", "tokens": serial}, {"tokens": "7"}, 7]
        ),
        "cached": rng.choice([True, False, None, "true"]),
    }
    return log_line(
        rng.choice(_AGENTS), rng.choices(STATUSES, [6, 1, 2])[0], duration, **extras
    )


def _write(output_dir: Path, tables: dict) -> Path:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return output_dir
