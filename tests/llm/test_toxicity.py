import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsmelt.llm import queries
from logsmelt.llm.subwords import Subwords
from logsmelt.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_extra_columns,
    split_words,
)

# Synthetic insults, plus misspellings that the model is never trained on.
INSULTS = ["zqwarglox", "jyxthrumk", "krzywoblj"]
MISSPELT_INSULTS = ["ZQWARGLOXES", "jyxthrumkk", "krzyw0blj"]


def make_toxic_text(
    seed: int, insults: list[str], n_words: int = 120, every: int = 40
) -> str:
    words = split_words(prose(seed, n_words))
    rng = random.Random(seed)
    return " ".join(
        rng.choice(insults) if i % every == 7 else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_toxic_text(seed, INSULTS) if seed % 8 == 0 else prose(seed))
        for seed in range(400)
    ]
    labels = [
        *[(seed, int(seed % 8 == 0)) for seed in range(403)],
        (0, 1),
        (None, 1),
        (403, None),
        (999, 1),
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (400, None),
            (401, ""),
            (None, "x"),
            (403, make_toxic_text(1, MISSPELT_INSULTS)),
        ],
    )
    return fit_toxicity(
        with_extra_columns(docs, "toxic"),
        make_df(spark, "doc_id long, toxic int", labels),
        200,
    )


def test_words_are_split_into_character_ngrams_with_boundary_markers():
    words = ["a", "été", "banana", "bananas"]
    subwords = Subwords(pa.array([" ".join(words).upper(), None, "a, a!"]))
    expected_ngrams = [
        [f"<{word}>"[i : i + n] for n in range(3, 7) for i in range(len(word) + 3 - n)]
        for word in words
    ]
    word_buckets = [
        subwords.buckets[subwords.owners == word_index].tolist()
        for word_index in range(len(words))
    ]
    pairs = {
        pair
        for ngrams, buckets in zip(expected_ngrams, word_buckets)
        for pair in zip(ngrams, buckets, strict=True)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({bucket for _, bucket in pairs})
    )
    assert (subwords.texts.tolist(), subwords.counts.tolist()) == (
        [0, 0, 0, 0, 2],
        [1, 1, 1, 1, 2],
    )


def test_flags_unseen_misspellings_without_false_positives(spark, model):
    rows = [
        (seed, make_toxic_text(seed, MISSPELT_INSULTS) if seed % 2 else prose(seed))
        for seed in range(1000, 1100)
    ]
    predictions = collect_sorted(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "predicted"
    )
    assert sum(predicted for seed, predicted in predictions if seed % 2) >= 47
    assert not any(predicted for seed, predicted in predictions if seed % 2 == 0)
    assert np.abs(model.embeddings).sum() > 0


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    toxic_tail_text = f"{prose(1, 150_000)} {' '.join(f'{insult}{i}' for insult in INSULTS for i in range(2000))}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (10, prose(1, 150_000)),
        (11, toxic_tail_text),
    ]
    scored = score_toxicity(
        with_extra_columns(make_documents_df(spark, rows), "score", "key"), model
    ).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.key == "mine" for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [11]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("count", [300, 20_000, 150_000])
def test_flags_same_insult_density_at_any_text_length(spark, model, count):
    docs = make_documents_df(
        spark,
        [(0, prose(2000, count)), (1, make_toxic_text(2000, INSULTS, count, every=60))],
    )
    assert collect_sorted(score_toxicity(docs, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_learns_rare_words_in_large_toxic_vocabulary(spark):
    # Synthetic insults. The 80 common ones alone have over 2,000 n-grams.
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12)) for _ in range(100)
    ]
    common, rare = vocabulary[:80], vocabulary[80:]
    toxic_rows = [
        (seed, make_toxic_text(seed, [insult]))
        for seed, insult in enumerate(common * 8 + rare * 5)
    ]
    rows = [
        *toxic_rows,
        *[(seed, prose(seed)) for seed in range(len(toxic_rows), 3200)],
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(seed, int(seed < len(toxic_rows))) for seed, _ in rows],
    )
    model = fit_toxicity(make_documents_df(spark, rows), labels)

    held_out_rows = [
        (1, make_toxic_text(seed, [insult])) for seed, insult in enumerate(rare, 5000)
    ]
    held_out_rows += [(0, prose(seed)) for seed in range(5000, 5020)]
    predictions = collect_sorted(
        score_toxicity(make_documents_df(spark, held_out_rows), model),
        "doc_id",
        "predicted",
    )
    assert (predictions.count((1, 1)), predictions.count((0, 0))) == (20, 20)


def test_fit_handles_empty_and_single_class_labels(spark):
    docs = make_documents_df(spark, [(1, prose(1)), (2, prose(2))])
    no_label_model, one_class_model = (
        fit_toxicity(docs, make_df(spark, "doc_id long, toxic int", rows))
        for rows in ([], [(1, 0), (2, 0)])
    )
    assert collect_sorted(score_toxicity(docs, no_label_model), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert collect_sorted(score_toxicity(docs, one_class_model), "predicted") == [
        (0,),
        (0,),
    ]


def test_predicts_held_out_labels_without_leakage(spark, extract, tmp_path):
    labels = dict(read_table_rows(extract, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(extract / "documents.parquet")

    scores = collect_sorted(queries.toxicity_scores(spark, str(extract)))
    assert collect_sorted(queries.toxicity_scores(spark, str(tmp_path))) == scores
    assert {
        doc_id
        for doc_id, is_held_out, _, _ in scores
        if is_held_out and doc_id in labels
    } == held_out_ids
    flagged_ids = {
        doc_id for doc_id, _, _, predicted in scores if predicted
    } & held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    assert len(flagged_ids & toxic_ids) >= 0.8 * max(len(flagged_ids), len(toxic_ids))
