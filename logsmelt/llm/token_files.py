"""Write a corpus as one stream of token ids in compact binary files, and read it back.

A folder holds one `.s8b` file per task, in the format of `logsmelt.llm.segments`, and a Parquet `manifest` with one row
per segment. The manifest is written last and lists only the output of successful tasks, so readers never see orphaned
files from failed attempts. A folder without a manifest is an incomplete write.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from logsmelt.llm.batches import from_utf8_buffers, sizes_to_offsets, slice_batches
from logsmelt.llm.rows import sanitize_utf8_text
from logsmelt.llm.segments import Segment
from logsmelt.llm.tokenizing import TextEncoder
from logsmelt.operators.ranking import with_running_totals
from logsmelt.session import get_shuffle_partitions
from logsmelt.sources.files import read_parquet, write_parquet
from logsmelt.sources.location import Location, resolve_arrow_path
from logsmelt.sources.scratch import staged

# Approximate input text size per segment. This bounds the memory usage of writers and readers.
SEGMENT_TEXT_BYTES = 4 << 20

_SEGMENTS_SCHEMA = "file string, offset long, length long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SEGMENTS_SCHEMA}, start long"


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: Path | str,
    end_id: int,
    *,
    specials_as_text: bool = False,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, write the ids in ascending `doc_id` order, and return the manifest.

    `path` must be new or empty, and on storage that the executors share and PyArrow can open. `tokenizer_file` is a
    `tokenizers` JSON file; only the submitting machine needs it.

    Every row is written, including duplicates. A null or empty text produces only `end_id`. Ties on `doc_id` are
    broken by a hash of the text, and null ids sort last. Other columns are ignored.
    """
    if end_id < 0:
        raise ValueError(
            f"Token ids are not negative, so {end_id} cannot end a document"
        )
    spark = docs.sparkSession
    folder = Location(spark, path)
    if folder.exists() and folder.children():
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast(
        {"arguments": (tokenizer_json, specials_as_text)}
    )

    sort_keys = [asc_nulls_last("doc_id"), F.hash("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_file, folder.path, tokenizer, end_id, segment_text_bytes
    )
    with staged(
        sorted_texts.mapInArrow(write_partition, f"task int, {_SEGMENTS_SCHEMA}")
    ) as segments:
        with_end_offsets = with_running_totals(
            segments, ["task", "offset"], {"end": col("n_tokens")}
        )
        manifest = with_end_offsets.withColumn("start", col("end") - col("n_tokens"))
        write_parquet(
            manifest.select(*StructType.fromDDL(_MANIFEST_SCHEMA).names),
            folder / "manifest",
        )
    tokenizer.destroy()
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per segment: its file location, document range, `n_tokens` and `start` (global token offset)."""
    return read_parquet(
        spark,
        [Location(spark, path) / "manifest"],
        StructType.fromDDL(_MANIFEST_SCHEMA),
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    *,
    doc_ids: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`, including the end id.

    `doc_ids` is an inclusive range; segments and blocks outside it are not decoded. With `as_bytes`, `ids` is a binary
    column of little-endian unsigned 32-bit integers instead of an array, suitable for `numpy.frombuffer`.
    """
    segments = read_manifest(spark, path)
    if doc_ids:
        segments = segments.filter(
            (col("last_doc_id") >= doc_ids[0]) & (col("first_doc_id") <= doc_ids[1])
        )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    read_partition = partial(
        _read_segments, Location(spark, path).path, doc_ids, as_bytes
    )
    # Each manifest row expands to megabytes of data, so the manifest's size must not determine parallelism.
    return segments.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = slice_batches(batches, text_bytes)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_worker_encoder(tokenizer)
    partition_id = TaskContext.get().partitionId()
    (file_system, folder), file_name = (
        resolve_arrow_path(folder),
        f"part-{partition_id:06}-{uuid.uuid4().hex}.s8b",
    )
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            segment = Segment.encode(
                np.insert(token_ids, offsets[1:], end_id), doc_ids, np.diff(offsets) + 1
            )
            first_id, last_id = doc_ids[[0, -1]] if len(doc_ids) else (None, None)
            metadata = {"offset": file.tell(), "length": file.write(segment.to_bytes())}
            metadata |= {"first_doc_id": first_id, "last_doc_id": last_id}
            metadata |= {"n_docs": len(batch), "n_tokens": len(token_ids) + len(batch)}
            columns = {
                column: pa.array([value], pa.int64())
                for column, value in metadata.items()
            }
            yield pa.record_batch(
                {
                    "task": pa.array([partition_id], pa.int32()),
                    "file": [file_name],
                    **columns,
                }
            )


def _get_worker_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return this Python worker's encoder, stored on the broadcast value so its cache is reused across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(*tokenizer.value["arguments"])
    return tokenizer.value["encoder"]


def _read_segments(
    folder: str,
    wanted: tuple[int, int] | None,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_path(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            segment = Segment.from_bytes(file.read_at(entry["length"], entry["offset"]))
        doc_ids = pa.concat_arrays(
            [pa.array(segment.doc_ids), pa.nulls(entry["n_docs"], pa.int64())]
        )
        start, stop = 0, entry["n_docs"]
        if wanted:
            start = segment.doc_ids.searchsorted(wanted[0])
            stop = segment.doc_ids.searchsorted(wanted[1], "right")
        if start >= stop:
            continue
        offsets = sizes_to_offsets(segment.doc_lengths)[start : stop + 1]
        token_ids = segment.decode(offsets[0], offsets[-1])
        relative_offsets = offsets - offsets[0]
        if as_bytes:
            ids_column = from_utf8_buffers(
                token_ids.view(np.uint8), relative_offsets * token_ids.itemsize
            ).cast(pa.binary())
        else:
            ids_column = pa.ListArray.from_arrays(
                relative_offsets, token_ids.view(np.int32)
            )
        spans = {"start": entry["start"] + offsets[:-1], "n_tokens": np.diff(offsets)}
        yield pa.record_batch(
            {"doc_id": doc_ids[start:stop], **spans, "ids": ids_column}
        )
