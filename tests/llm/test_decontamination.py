import random
import re
from itertools import product

import pyarrow as pa
import pytest

from logsmelt.llm import edit_matching, queries
from logsmelt.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from logsmelt.llm.edit_matching import SegmentIndex, find_best_match_end
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    random_words,
    read_table_rows,
    with_extra_columns,
)


def edit_distance_last_row(
    pattern: list, text: list, allow_any_start: bool = True
) -> list[int]:
    """Return the last row of the edit distance matrix. Unless `allow_any_start`, matches are anchored at the start."""
    row = [0 if allow_any_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices("abc", k=rng.randint(min_length, 90)) for min_length in (1, 0)
        )
        row = edit_distance_last_row(pattern, text)
        assert find_best_match_end(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize("edit_percent", [0, 20, 45])
def test_segment_index_finds_all_matches_within_max_edit_distance(
    edit_percent, monkeypatch
):
    monkeypatch.setattr(edit_matching, "_HITS_AT_ONCE", 50)
    rng = random.Random(edit_percent)
    patterns = [rng.choices("abcd", k=rng.randint(0, 22)) for _ in range(40)]
    texts = [rng.choices("abcde", k=rng.randint(0, 70)) for _ in range(60)] + [
        pattern[1:] for pattern in patterns
    ]
    index = SegmentIndex(pa.array(map(" ".join, patterns)), edit_percent, min_words=3)
    matches = list(index.search(pa.array(map(" ".join, texts))))
    pairs = product(range(len(texts)), range(len(patterns)))
    distances = [
        (row, item, min(edit_distance_last_row(patterns[item], texts[row])))
        for row, item in pairs
    ]
    max_edits = [
        len(pattern) * edit_percent // 100 if len(pattern) >= 3 else -1
        for pattern in patterns
    ]
    assert sorted(match[:3] for match in matches) == [
        pair for pair in distances if pair[2] <= max_edits[pair[1]]
    ]
    for row, item, distance, passage in matches:
        assert (
            passage in " ".join(texts[row])
            and edit_distance_last_row(patterns[item], passage.split(), False)[-1]
            == distance
        )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, extract):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    benchmark = [
        (item_id, normalize(text))
        for item_id, text in read_table_rows(extract, "benchmark", "item_id", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(extract, "documents", "doc_id", "text")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in benchmark
        if item in text
    }
    flagged = queries.benchmark_leaks(spark, str(extract)).collect()
    assert len(flagged) == len(texts) and expected
    assert {
        (row.doc_id, match.item_id) for row in flagged for match in row.matches
    } == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_fuzzy_matches_in_edge_case_rows(spark, block_bytes):
    item = random_words("item", 20)
    other_item = random_words("other", 30)

    def with_typos(count: int) -> str:
        return " ".join(
            "typo" if i % 4 == 2 and i < 4 * count else word
            for i, word in enumerate(item)
        )

    chinese = "这是一道为测试而编写的题目"
    benchmark = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, " ".join(other_item)),
        (3, None),
        (4, "one"),
        (5, chinese),
    ]
    rows = [
        (1, f"{prose(1, 150_000)} “{', '.join(item).upper()}”"),
        (2, f"{with_typos(4)}\n{' '.join(other_item[:9] + other_item[11:])}"),
        (2, with_typos(5)),
        (None, f"前言{chinese}。"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs = with_extra_columns(make_documents_df(spark, rows), "matches", "item_id")
    config = MatchConfig(block_bytes=block_bytes)
    flagged = flag_contaminated(docs, items(spark, benchmark), config)
    assert flagged.count() == len(rows)
    actual = collect_sorted(
        flagged.filter("contaminated"),
        "doc_id",
        "n_matches",
        "matches.item_id",
        "matches.edit_distance",
    )
    assert actual == [(None, 1, [5], [0]), (1, 1, [1], [0]), (2, 2, [None, 1], [2, 4])]

    clean = drop_contaminated(docs, items(spark, benchmark), config)
    assert clean.columns == docs.columns and collect_sorted(
        clean, "doc_id", "text"
    ) == [rows[2], *rows[4:]]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, prose(1))]), items(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_documents_df(spark, []), items(spark, [(1, prose(1))])
    ).isEmpty()
