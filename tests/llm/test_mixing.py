import random
from collections import Counter

import pytest
import xxhash

from logsmelt.llm import queries, recipe
from logsmelt.llm.mixing import TOLERANCE, Marginal, fit_mixture
from logsmelt.llm.topics import with_tokens_and_topic
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string, lang string, topic int, size long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.5, 1: 0.25, 2: 0.25},
}


def make_correlated_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "books", None, "spam"])
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice([0, 1, 2, 2 * (lang == "de")]),
                rng.randint(1, 200),
            )
        )
    return rows


def compute_token_shares(rows: list, column: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row.size
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_mixture_satisfies_all_marginals(spark, either_join):
    rows = make_correlated_rows()
    docs = with_extra_columns(make_df(spark, SCHEMA, rows), "cell", "tokens", "epoch")
    mixture = fit_mixture(
        docs, [Marginal(*target) for target in TARGETS.items()], "size", token_share=0.3
    )
    assert mixture.gap <= TOLERANCE and mixture.budget == pytest.approx(
        0.3 * sum(row[-1] for row in rows)
    )

    sampled = mixture.sample(docs).collect()
    rates = {(row.source, row.lang, row.topic): row.sampling_rate for row in sampled}
    for column_index, (column, targets) in enumerate(TARGETS.items(), start=2):
        assert compute_token_shares(sampled, column) == pytest.approx(targets, abs=0.02)
        for value, target in targets.items():
            expected_tokens = sum(
                row[-1] * rates.get(row[2:5], 0)
                for row in rows
                if row[column_index] == value
            )
            assert expected_tokens == pytest.approx(target * mixture.budget, rel=1e-3)
    # Raking preserves the corpus's odds ratios: each rate is a product of one factor per column.
    assert rates["web", "en", 1] * rates[None, "de", 1] == pytest.approx(
        rates["web", "de", 1] * rates[None, "en", 1]
    )
    assert {(row.cell, row.tokens, row.epoch) for row in sampled} == {
        ("mine", "mine", 0)
    }
    assert collect_sorted(mixture.sample(docs.repartition(7)), "doc_id") == sorted(
        row[:1] for row in sampled
    )


def test_small_source_is_upsampled_up_to_max_epochs(spark):
    docs = make_df(
        spark,
        SCHEMA,
        [(n, "", "big" if n >= 100 else "small", "en", 0, 10) for n in range(1000)],
    )
    uniform_marginals = [Marginal("source", exponent=0)]
    for max_epochs, expected in [
        (1, {"small": 1, "big": 4 / 9}),
        (4, {"small": 2.5, "big": 2.5 / 9}),
    ]:
        sampled = (
            fit_mixture(docs, uniform_marginals, "size", 0.5, max_epochs)
            .sample(docs)
            .collect()
        )
        assert {row.source: row.sampling_rate for row in sampled} == pytest.approx(
            expected
        )
    assert set(
        Counter(row.doc_id for row in sampled if row.source == "small").values()
    ) == {2, 3}


def test_conflicting_targets_are_logged(spark, caplog):
    docs = make_df(
        spark, SCHEMA, [(1, "", "a", "en", 0, 10), (2, "", "b", "de", 0, 10)]
    )
    marginals = [
        Marginal("source", {"a": 9, "b": 1}),
        Marginal("lang", {"en": 1, "de": 9}),
    ]
    assert fit_mixture(docs, marginals, "size", 0.5).gap > 0.5
    assert "cannot all be met" in caplog.text


def test_handles_nulls_duplicates_and_empty_input(spark, either_join):
    rows = [
        (None, None, None, None, None, 5),
        (1, "a", "null", "en", 0, 5),
        (1, "a", "null", "en", 0, 5),
    ]
    docs = make_df(
        spark,
        SCHEMA,
        [*rows, (2, "", "empty", "en", 0, None), (3, "", "empty", "en", 0, -4)],
    )
    marginals = [Marginal("source"), Marginal("topic")]
    assert (
        collect_sorted(
            fit_mixture(docs, marginals, "size", 1.0).sample(docs), *docs.columns
        )
        == rows
    )
    assert (
        fit_mixture(docs.limit(0), marginals, "size", 1.0)
        .sample(docs.limit(0))
        .isEmpty()
    )


def test_topic_is_derived_from_most_frequent_long_word(spark):
    def reference_profile(text: str | None) -> tuple:
        counts = Counter(
            xxhash.xxh3_64_intdigest(word.encode())
            for word in split_words(text)
            if len(word.encode()) >= 7
        )
        return len(split_words(text)), (
            min(counts, key=lambda word_hash: (-counts[word_hash], word_hash)) % 8
            if counts
            else None
        )

    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *map(prose, range(30)), prose("long", 200_000)])
    )
    profiled = with_tokens_and_topic(
        with_extra_columns(make_documents_df(spark, rows), "topic")
    )
    assert collect_sorted(profiled, "doc_id", "n_tokens", "topic") == [
        (doc_id, *reference_profile(text)) for doc_id, text in rows
    ]


def test_default_mixture_meets_token_budget_and_upweights_low_resource_languages(
    spark, extract
):
    corpus = [
        (lang, len(split_words(text)))
        for lang, text in read_table_rows(extract, "documents", "lang", "text")
    ]
    total_tokens = sum(size for _, size in corpus)
    english_tokens = sum(size for lang, size in corpus if lang == "en")
    sampled = (
        queries.raked_mixture(spark, str(extract))
        .withColumnRenamed("n_tokens", "size")
        .collect()
    )
    assert len({row.doc_id for row in sampled}) == len(sampled)
    assert sum(row.size for row in sampled) == pytest.approx(
        recipe.TOKEN_SHARE * total_tokens, rel=0.08
    )
    assert (
        compute_token_shares(sampled, "lang")["en"]
        < english_tokens / total_tokens - 0.05
    )
