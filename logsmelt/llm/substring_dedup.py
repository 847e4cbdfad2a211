"""Substring deduplication: remove long passages that also appear in an earlier document.

1. Recompress each text so that identical word windows get the same anchor symbol. Adjacent windows usually share an
   anchor and are merged into one *span* (also called a stretch), so a task emits only about one row per twenty words.
2. Discard symbols that occur in only one document. This filters out most of the corpus.
3. Flag a span as a duplicate if an earlier document has an identical span. This covers the interior of long duplicates.
4. Compare individual windows only where different spans share a symbol, such as at the boundaries of a duplicate.

Word sequences are considered equal if their anchors and an additional 64-bit hash match. Each step aggregates before
shuffling and splits hot keys in joins, so a passage can safely appear in any fraction of the documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from logsmelt.llm.batches import (
    Words,
    from_utf8_buffers,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from logsmelt.llm.recompression import compute_anchors
from logsmelt.llm.rows import keeping_columns, make_arrow_udf
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

WINDOW_WORDS = 50

# The text hash is only needed to distinguish rows that share an id.
_DOCUMENT_KEY = ["doc_id", "__text_hash"]
_SPAN_SCHEMA = "doc_id long, __text_hash int, symbol long, content long, first_window int, n_windows int"
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


@keeping_columns
def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    All windows are compared against the original input. Each removed word is dropped from `text` with its trailing
    whitespace; other whitespace is preserved. Adds `n_words` (the count before removal), `n_removed` and
    `removed_spans` (zero-based `first_word`, `n_words`).

    All rows are preserved. Null texts stay null and have zero words; texts shorter than the window are unchanged.
    Duplicates within a document, or across rows with the same id, are kept. Rows with a null id are neither modified
    nor matched against. Time and memory are linear in text length. `docs` is scanned three times.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}")
    keyed = docs.withColumn("__text_hash", F.hash("text"))
    texts = keyed.select(col("doc_id").cast("long"), "__text_hash", "text").filter(
        "doc_id IS NOT NULL"
    )
    joined = keyed.join(_find_duplicate_windows(texts, window), _DOCUMENT_KEY, "left")
    deduped = joined.withColumn(
        "__cut",
        make_arrow_udf(_DEDUPED_TEXT_SCHEMA, _remove_spans, window)(
            "text", "__stretches"
        ),
    )
    output_columns = {
        name: col("__cut")[name] for name in deduped.schema["__cut"].dataType.names
    }
    return deduped.withColumns(output_columns).drop(
        "__text_hash", "__stretches", "__cut"
    )


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    with ScratchSpace() as scratch:
        spans = scratch.store(
            texts.mapInArrow(partial(_find_spans, window), _SPAN_SCHEMA)
        )
        shared = scratch.store(
            join_lookup(spans, scratch.store(_find_shared_symbols(spans)), "symbol"),
            spans,
        )
        shared = scratch.store(_flag_duplicates(shared, scratch), replacing=shared)
        candidates = texts.join(
            _group_spans_by_document(shared.filter("has_variants AND NOT is_repeat")),
            _DOCUMENT_KEY,
        )
        windows = scratch.store(
            candidates.mapInArrow(partial(_split_spans, window), _SPAN_SCHEMA)
        )
        flagged = shared.drop("has_variants").unionByName(
            _flag_duplicates(windows, scratch)
        )
        return materialize(_group_spans_by_document(flagged.filter("is_repeat")))


def _find_shared_symbols(stretches: DataFrame) -> DataFrame:
    symbol_stats = stretches.groupBy("symbol").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.min("content") < F.max("content")).alias("has_variants"),
    )
    return symbol_stats.filter("is_shared").drop("is_shared")


def _flag_duplicates(stretches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add `is_repeat`, which is true if a document with a smaller id has an identical span in `stretches`."""
    join_keys = ["symbol", "content"]
    doc_id_ranges = stretches.groupBy(join_keys).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    duplicates = scratch.store(doc_id_ranges.filter("earliest < latest").drop("latest"))
    joined = join_lookup(stretches, duplicates, join_keys, "left")
    return joined.withColumn("is_repeat", expr("(earliest < doc_id) IS TRUE")).drop(
        "earliest"
    )


def _group_spans_by_document(stretches: DataFrame) -> DataFrame:
    span_set = collect_set(struct("symbol", "first_window", "n_windows"))
    return stretches.groupBy(_DOCUMENT_KEY).agg(span_set.alias("__stretches"))


def _find_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        word_hashes = words.hashes()
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        rows = offsets_to_group_ids(sizes_to_offsets(n_windows))
        symbols = compute_anchors(word_hashes, window)[starts]
        run_starts = find_run_starts(symbols, rows)
        starts = starts[run_starts]
        rows = rows[run_starts]
        sizes = np.diff(run_starts, append=len(symbols))
        content_hashes = _hash_spans(word_hashes, starts, starts + sizes + window - 1)
        yield _build_span_batch(
            batch,
            rows,
            symbols[run_starts],
            content_hashes,
            starts - words.offsets[rows],
            sizes,
        )


def _split_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode spans into one row per window. Consecutive identical windows, e.g. from a repeated word, share a row."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        rows, symbols, first_windows, sizes = _flatten_spans(batch)
        span_ids = offsets_to_group_ids(sizes_to_offsets(sizes))
        first_windows = concat_ranges(first_windows, sizes)
        starts = words.offsets[rows[span_ids]] + first_windows
        hashes = _hash_spans(words.hashes(), starts, starts + window)
        run_starts = find_run_starts(hashes, span_ids)
        span_ids = span_ids[run_starts]
        sizes = np.diff(run_starts, append=len(hashes))
        yield _build_span_batch(
            batch,
            rows[span_ids],
            symbols[span_ids],
            hashes[run_starts],
            first_windows[run_starts],
            sizes,
        )


def _hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = memoryview(word_hashes)
    hashes = (
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    symbols, content_hashes, first_windows, sizes = columns
    span_columns = [
        symbols,
        content_hashes,
        first_windows.astype(np.int32),
        sizes.astype(np.int32),
    ]
    names = [*_DOCUMENT_KEY, "symbol", "content", "first_window", "n_windows"]
    return pa.record_batch(
        [*batch.select(_DOCUMENT_KEY).take(rows).columns, *span_columns], names
    )


def _flatten_spans(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, symbol, first window and window count of each span from `_group_spans_by_document`."""
    span_lists = batch["__stretches"]
    rows = offsets_to_group_ids(
        sizes_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    )
    return [rows, *(field.to_numpy() for field in span_lists.flatten().flatten())]


def _remove_spans(window: int, texts: pa.Array, stretches: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": texts, "__stretches": stretches})
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(window, batch_slice)
            for batch_slice in slice_batches([batch])
        ]
    )


def _remove_spans_from_slice(window: int, batch: pa.RecordBatch) -> pa.StructArray:
    words = Words(batch["text"])
    rows, starts, ends = _merge_word_ranges(batch, words, window)
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.data_offsets[rows + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    deduped = from_utf8_buffers(
        words.data[keep_mask],
        words.data_offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - starts], ["first_word", "n_words"]
    )
    result = {
        "text": deduped.take(pa.array(np.arange(len(batch)), mask=is_null))
        .cast(pa.binary())
        .view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return pa.record_batch(result).to_struct_array()


def _merge_word_ranges(
    batch: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return the row index, start and end of each resulting word range."""
    rows, _, first_windows, sizes = _flatten_spans(batch)
    starts = words.offsets[rows] + first_windows
    order = np.argsort(starts)
    rows, starts, ends = (
        rows[order],
        starts[order],
        (starts + sizes + window - 1)[order],
    )
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
