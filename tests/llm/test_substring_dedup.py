import hashlib
import random

import numpy as np
import pytest

from logsmelt.llm import queries
from logsmelt.llm.batches import mix64
from logsmelt.llm.recompression import compute_anchors
from logsmelt.llm.substring_dedup import remove_repeats
from tests.builders import collect_sorted
from tests.llm.corpus import (
    HELPER_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_table_rows,
    with_extra_columns,
    split_words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's doc_id, original word count and the words retained after deduplication."""
    first_doc_id_by_hash, results = {}, []
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_id_by_hash.setdefault(
                hash(tuple(words[start : start + window])), doc_id
            )
    for doc_id, words in docs:
        retained = list(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_id_by_hash[hash(tuple(words[start : start + window]))]
                < doc_id
            ):
                retained[start : start + window] = [None] * window
        results.append(
            (doc_id, len(words), [word for word in retained if word is not None])
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeats(make_documents_df(spark, rows), window).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)
    for row in result:
        assert (
            row.n_removed
            == row.n_words - len(split_words(row.text))
            == sum(span.n_words for span in row.removed_spans)
        )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_anchor_depends_only_on_its_window(alphabet, window):
    rng = np.random.default_rng(alphabet)
    word_hashes = mix64(
        np.repeat(rng.integers(1, alphabet + 1, 200), rng.geometric(0.7, 200)).astype(
            np.uint64
        )
    )
    full_text_anchors = compute_anchors(word_hashes, window)
    for start in range(len(word_hashes) - window + 1):
        assert (
            compute_anchors(word_hashes[start : start + window], window)[0]
            == full_text_anchors[start]
        )


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = mix64(np.random.default_rng(0).zipf(1.2, 100_000).astype(np.uint64))
    anchors = compute_anchors(word_hashes, 50)[:-49]
    anchor_runs = anchors[np.append(True, anchors[1:] != anchors[:-1])]
    assert len(anchor_runs) < len(word_hashes) / 12
    assert len(np.unique(anchor_runs)) > 0.97 * len(anchor_runs)


def test_sample_matches_brute_force(spark, extract):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in brute_force(
            read_table_rows(extract, "documents", "doc_id", "text"), 50
        )
    ]
    result = queries.repeated_passages(spark, str(extract))
    assert collect_sorted(
        result, "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == sorted(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_boundary_lengths_periodic_text_and_edge_cases_match_brute_force(
    spark, either_join
):
    source = random_words("source", 300)
    long_doc = random_words("long", 200_000)
    texts = [
        source,
        ["la"] * 70,
        ["tick", "tock"] * 40,
        long_doc,
        long_doc[150_000:150_060],
        ["x", *["la"] * 50],
        ["la"] * 49,
    ]
    texts += [
        ["tock", "tick"] * 25,
        source,
        source[:60] + source[:60],
        random_words("own", 60) * 2,
    ]
    for size in range(48, 54):
        texts.append(
            random_words(size, 20)
            + source[size * 3 : size * 4]
            + random_words(-size, 20)
        )
    texts += [
        random_words(seed, seed % 7) + source[100:180] + random_words(-seed, seed % 5)
        for seed in range(60)
    ]
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS], start=-3))
    rows += [(None, " ".join(source)), rows[0], rows[8], (5, " ".join(source[::-1]))]
    assert_matches_brute_force(spark, rows, 50)


def test_two_word_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "b c d"), (2, " a\n\nb  c\td e\r\nf"), (3, None), (4, "x b c d")]
    result = remove_repeats(
        with_extra_columns(
            make_documents_df(spark, rows), "n_removed", "symbol", "content"
        ),
        window=3,
    )
    assert collect_sorted(
        result,
        "doc_id",
        "text",
        "n_removed",
        "removed_spans",
        "symbol",
        "`dotted.name`",
    ) == [
        (1, "b c d", 0, [], "mine", "mine"),
        (2, " a\n\ne\r\nf", 3, [(1, 3)], "mine", "mine"),
        (3, None, 0, [], "mine", "mine"),
        (4, "x ", 3, [(1, 3)], "mine", "mine"),
    ]
    assert set(result.select(HELPER_COLUMN_NAMES).first()) == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
