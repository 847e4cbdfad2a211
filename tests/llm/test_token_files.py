import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from logsmelt.llm import queries, recipe, simple8b, token_files, tokenizing
from logsmelt.llm.batches import sizes_to_offsets
from logsmelt.llm.segments import Segment
from logsmelt.llm.token_files import read_token_files, tokenizer_path, write_token_files
from logsmelt.llm.tokenizing import TextEncoder
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

FRAGMENTS = [
    *"ab1 \n\t\r.'é中🙂  　\x85\x1c",
    "  ",
    "'s",
    "'ll",
    " é",
    "<|endoftext|>",
    "<|",
    "́",
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(tokenizer_file.read_text())


def encode(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 60), st.integers(1, 300)), max_size=4),
        max_size=4,
    )
)
def test_packing_round_trips_block_by_block(blocks):
    blocks = [
        np.array([2**bits - 1 for bits, count in runs for _ in range(count)], np.uint64)
        for runs in blocks
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *blocks])
    words, offsets = simple8b.pack(
        values, sizes_to_offsets(np.array(list(map(len, blocks)), int))
    )
    for block, start, end in zip(blocks, offsets, offsets[1:]):
        assert np.array_equal(simple8b.unpack(words[start:end], np.uint64), block)


def test_each_selector_fills_one_word():
    for selector, (count, width) in enumerate(zip(simple8b.COUNTS, simple8b.WIDTHS)):
        words, _ = simple8b.pack(
            np.full(count, 2**width - 1, np.uint64), np.array([0, count])
        )
        assert words.tolist() == [selector << 60 | 2 ** (count * width) - 1]
    with pytest.raises(ValueError, match="60 bits"):
        simple8b.pack(np.array([2**60], np.uint64), np.array([0, 1]))


@pytest.mark.parametrize("skew", [1.01, 1.3])
def test_segment_escapes_rare_ids_decodes_ranges_and_detects_corruption(skew):
    ids = (
        np.random.default_rng(0).zipf(skew, 100_000) % 200_003 * 7919 % 200_003
    ).astype(np.uint32)
    data = Segment.encode(ids, np.array([7]), np.array([len(ids)])).to_bytes()
    segment = Segment.from_bytes(data)
    assert len(segment.escape_words) and len(data) < ids.nbytes
    for start, stop in [
        (0, None),
        (0, 0),
        (1023, 1025),
        (2048, 3072),
        (99_999, 100_000),
    ]:
        assert np.array_equal(segment.decode(start, stop), ids[start:stop])
    for corrupted in (data[:-8], data[:500] + bytes([data[500] ^ 1]) + data[501:], b""):
        with pytest.raises(ValueError, match="damaged"):
            Segment.from_bytes(corrupted)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encode(encoder, texts) == reference_token_ids(library, texts)


def test_encoding_is_correct_with_small_piece_cache(
    tokenizer_file, library, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    small_cache_encoder = TextEncoder(tokenizer_file.read_text())
    for seed in (1, 2, 1, 3):
        assert encode(small_cache_encoder, [prose(seed, 400)]) == reference_token_ids(
            library, [prose(seed, 400)]
        )


def test_supports_other_tokenizers_and_special_tokens_as_text(tokenizer_file, encoder):
    other_file = tokenizer_path("word_bpe_49k.json")
    texts = ["It's  Two words.", ""]
    assert encode(TextEncoder(other_file.read_text()), texts) == reference_token_ids(
        Tokenizer.from_file(str(other_file)), texts
    )
    assert encode(encoder, ["<|endoftext|>"]) == [[50256]]
    assert (
        50256
        not in encode(
            TextEncoder(tokenizer_file.read_text(), specials_as_text=True),
            ["<|endoftext|>"],
        )[0]
    )


def test_sample_token_stream_matches_reference_tokenizer(spark, extract, library):
    doc_ids, texts = zip(
        *sorted(read_table_rows(extract, "documents", "doc_id", "text"))
    )
    ids = [
        np.array([*doc_tokens, 2], "<u4")
        for doc_tokens in reference_token_ids(library, texts)
    ]
    expected = zip(
        doc_ids,
        sizes_to_offsets(list(map(len, ids))).tolist(),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted(queries.token_stream(spark, str(extract))) == list(expected)


def test_edge_case_rows_round_trip_across_files_and_segments(
    spark, tmp_path, tokenizer_file, library, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose("long", 100_000)], start=-5
        )
    )
    rows = [*rows, rows[-2], (None, "no id")]
    docs = with_extra_columns(make_documents_df(spark, rows), "start", "ids", "task")
    output_dir = str(tmp_path / "ids [1]")
    manifest = write_token_files(
        docs, output_dir, tokenizer_file, 2, segment_text_bytes=3000
    ).collect()
    assert 1 < len({segment.file for segment in manifest}) < len(manifest)

    stored = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*sorted(rows, key=lambda row: (row[0] is None, row[0])))
    assert [row.doc_id for row in stored] == list(doc_ids)
    assert [row.ids for row in stored] == [
        [*ids, 2] for ids in reference_token_ids(library, texts)
    ]
    assert [row.start for row in stored] == sizes_to_offsets(
        [row.n_tokens for row in stored]
    )[:-1].tolist()
    assert (
        sorted(read_token_files(spark, output_dir, doc_ids=(3, 17)).collect())
        == stored[8:23]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file, 2)


def test_output_of_failed_task_attempt_is_never_read(
    spark, tmp_path, tokenizer_file, library, monkeypatch
):
    original_write_file = token_files._write_file

    def fail_on_first_attempt(*args) -> Iterator:
        for segment in original_write_file(*args):
            yield segment
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    monkeypatch.setattr(token_files, "_write_file", fail_on_first_attempt)
    texts = list(map(prose, range(20)))
    write_token_files(
        make_documents_df(spark, enumerate(texts)),
        str(tmp_path),
        tokenizer_file,
        2,
        segment_text_bytes=3000,
    )
    assert len(list(tmp_path.glob("*.s8b"))) == 2
    stored = collect_sorted(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert stored == list(
        enumerate([*ids, 2] for ids in reference_token_ids(library, texts))
    )


def test_empty_input_produces_empty_manifest(spark, tmp_path, tokenizer_file):
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file, 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
