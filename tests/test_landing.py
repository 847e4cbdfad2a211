"""Tests that landing files round-trip arbitrary file names and lines unchanged."""

import gzip

from logsmelt.schemas import LANDING_LINES
from logsmelt.sources.landing import list_files, read_lines, write_files
from logsmelt.sources.location import Location
from tests.builders import at, make_df, collect_sorted

FILE_NAMES = [
    "a.jsonl",
    "a b+c%20[1]{2}*?#",
    "_hidden",
    ".dot",
    "a/b:c",
    "x.gz",
    "escaped~x~",
    "k=v",
    "日本",
    "",
    "..",
]
LINES = [
    "\ufeffbyte order mark",
    "",
    "  padded\t",
    '"quoted", \\n',
    "same",
    "same",
    "\u2028\x00",
    "x" * 70_000,
]


def test_round_trip(spark, tmp_path):
    landing_dir = Location(spark, str(tmp_path / "drop [1] %41 ü"))
    lines = [
        (name, line_no, text, at(1))
        for name in FILE_NAMES
        for line_no, text in enumerate(LINES, start=1)
    ]
    write_files(make_df(spark, LANDING_LINES, lines), landing_dir)

    assert collect_sorted(
        read_lines(spark, landing_dir), "source_file", "raw_payload"
    ) == sorted(row[::2] for row in lines)
    assert collect_sorted(list_files(spark, landing_dir), "source_file") == [
        (name,) for name in sorted(FILE_NAMES)
    ]


def test_chunked_write_preserves_line_order(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    lines = [
        ("big.jsonl", line_no, str(line_no), at(1)) for line_no in range(100, 0, -1)
    ]
    write_files(
        make_df(spark, LANDING_LINES, lines),
        Location(spark, str(tmp_path)),
        lines_per_piece=7,
    )

    assert [file.name for file in tmp_path.iterdir()] == ["big.jsonl"]
    assert (tmp_path / "big.jsonl").read_text() == "".join(
        f"{line_no}\n" for line_no in range(1, 101)
    )


def test_existing_file_is_not_overwritten(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text("newer\n")
    write_files(
        make_df(spark, LANDING_LINES, [("a.jsonl", 1, "archived", at(1))]),
        Location(spark, str(tmp_path)),
    )
    assert (tmp_path / "a.jsonl").read_text() == "newer\n"


def test_reads_mixed_line_endings_subdirectories_and_compressed_files(spark, tmp_path):
    (tmp_path / "mixed.jsonl").write_bytes(b"a\r\nb\rc\n\nd")
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b"e\n"))
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "mixed.jsonl").write_bytes(b"g\n")
    (tmp_path / ".still_uploading").write_bytes(b"f\n")
    assert collect_sorted(
        read_lines(spark, Location(spark, str(tmp_path))), "source_file", "raw_payload"
    ) == [
        ("day=1/mixed.jsonl", "g"),
        *[("mixed.jsonl", text) for text in ["", "a", "b", "c", "d"]],
        ("packed.jsonl.gz", "e"),
    ]
