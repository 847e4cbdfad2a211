import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from logsmelt.llm import queries
from logsmelt.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from logsmelt.llm.quality import evaluate_quality, filter_quality_docs, measure
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    prose,
    read_table_rows,
    with_extra_columns,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_edge_case_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*"ab#< \n\n", "\r", "é", "🙂"], k=size))
        for size in range(0, 400, 7)
    ]
    boundary_texts = [
        " ".join(map(str, [*range(25), *range(100, 100 + n_unique), *range(25)]))
        for n_unique in (49, 50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a",
        "a a a a",
        prose(1, 49),
        prose(1, 50),
        prose(2, 150_000),
        "la " * 100_000,
    ]
    rows = list(enumerate(texts))
    docs = with_extra_columns(
        make_documents_df(spark, rows), "n_words", "votes", "kept"
    )
    verdicts = evaluate_quality(docs).verdicts
    assert collect_sorted(verdicts, *COUNT_COLUMNS) == [
        reference_counts(*row) for row in rows
    ]
    assert verdicts.filter(
        "kept AND base_failed OR kept IS NULL OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()
    assert_no_python_udfs(measure(docs))
    assert_no_python_udfs(verdicts)


def test_sample_matches_reference_counts_and_labels(spark, extract):
    verdicts = queries.quality_verdicts(spark, str(extract))
    rows = read_table_rows(extract, "documents", "doc_id", "text")
    assert collect_sorted(verdicts, *COUNT_COLUMNS) == sorted(
        reference_counts(*row) for row in rows
    )
    labels = dict(read_table_rows(extract, "labels", "doc_id", "quality"))
    confusion = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in verdicts.filter("NOT base_failed").collect()
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracy_on_good = (0.95, 0.9, 0.7, 0.99, 0.5)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.4, 0.5)
    rows = []
    for _ in range(30_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        rows.append(
            ([ABSTAIN if rng.random() < 0.2 else vote for vote in votes], label)
        )
    votes_df = make_df(spark, "votes array<int>, truth int", rows)
    model = fit_label_model(votes_df, col("votes"), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)

    n_correct = votes_df.filter(
        (model.posterior(col("votes")) >= 0.5) == (col("truth") == GOOD)
    ).count()
    assert n_correct == sum(
        (model.posterior_of(votes) >= 0.5) == (label == GOOD) for votes, label in rows
    )
    assert n_correct > 1.3 * sum(
        (BAD not in votes) == (label == GOOD) for votes, label in rows
    )


def test_drops_low_quality_docs_but_tolerates_one_failed_rule(spark):
    # Synthetic low-quality text: all caps, symbols and digits.
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word[:2]}9173",
    ]
    low_quality = [
        " ".join(map(corruptions[seed % 3], split_words(prose(-seed))))
        for seed in range(1, 31)
    ]
    clean = [*map(prose, range(100)), prose("no full stops").replace(".", "")]
    docs = with_extra_columns(
        make_documents_df(spark, enumerate(clean + low_quality)), "kept"
    )
    evaluation = evaluate_quality(docs)
    assert BAD in evaluation.verdicts.filter("doc_id = 100").first().votes
    assert evaluation.apply(docs).columns == docs.columns
    assert collect_sorted(evaluation.apply(docs), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in range(101)
    ]
    assert filter_quality_docs(
        make_documents_df(spark, enumerate(low_quality))
    ).isEmpty()


def test_keeps_all_clean_docs_and_evaluates_rows_with_same_id_independently(spark):
    rows = [
        (None, prose(0)),
        (1, prose(1)),
        (1, prose(1)),
        *[(seed, prose(seed)) for seed in range(2, 40)],
    ]
    assert (
        collect_sorted(
            filter_quality_docs(
                make_documents_df(spark, [*rows, (1, "short"), (None, None)])
            )
        )
        == rows
    )
    assert filter_quality_docs(make_documents_df(spark, [])).isEmpty()
