import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logsmelt.sources.scratch import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture
def with_benchmark(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, with_benchmark):
    long_text = prose("long", 60_000)
    clean = dict(enumerate([*map(prose, range(90)), long_text]))
    # Synthetic low-quality text in all caps.
    all_caps = ["!! ".join(split_words(prose(-seed))).upper() for seed in range(1, 9)]
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, *all_caps], start=100))
    duplicates = {200: clean[3], 201: clean[4].lower(), 202: f"{long_text} Also this."}
    contaminated = {300: f"{prose(300)} {BENCHMARK_ITEM}"}
    texts = [
        *(clean | low_quality | duplicates | contaminated).items(),
        (5, clean[5]),
        (None, prose("no id")),
    ]
    rows = [
        (
            doc_id,
            text,
            [None, "en", "de"][i % 3],
            [None, "web"][i % 5 > 0],
            len(text) if text and i % 7 else None,
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs = with_extra_columns(
        make_df(spark, SCHEMA, rows),
        "kept",
        "fingerprint",
        "topic",
        "document",
        "epoch",
        "shard",
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, with_benchmark))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]

    assert ids_by_stage["quality"] == [
        None,
        *sorted([*clean, 5, *duplicates, *contaminated]),
    ]
    assert ids_by_stage["near_duplicates"] == [None, *clean, *contaminated]
    assert ids_by_stage["decontamination"] == [None, *clean]
    assert set() < set(ids_by_stage["mixing"]) < {None, *clean}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs.columns == [*columns, "curve_index", "slot"]
    assert collect_sorted(docs.select("kept", "topic", "document").distinct()) == [
        ("mine",) * 3
    ]


def test_pipeline_handles_empty_input(spark, with_benchmark):
    make_df(spark, SCHEMA, []).write.parquet(f"{with_benchmark}/documents.parquet")
    assert corpus_pipeline.run(spark, with_benchmark).isEmpty()


def test_sample_yields_distinct_unmodified_documents_in_balanced_shards(spark, extract):
    result = corpus_pipeline.run(spark, str(extract)).collect()
    originals = set(
        read_table_rows(
            extract, "documents", "doc_id", "text", "lang", "source", "n_chars"
        )
    )
    benchmark_items = [
        text for (text,) in read_table_rows(extract, "benchmark", "text")
    ]
    assert {row[:5] for row in result} < originals and len(result) > 0.4 * len(
        originals
    )
    assert len({row.text for row in result}) == len(result)
    assert not any(
        len(split_words(row.text)) < 50
        or any(item in row.text for item in benchmark_items)
        for row in result
    )
    shard_sizes = [sum(row.shard == shard for row in result) for shard in range(24)]
    assert sum(shard_sizes) == len(result) and max(shard_sizes) - min(shard_sizes) <= 1
