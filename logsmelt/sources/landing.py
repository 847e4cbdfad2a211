"""Read and write the landing folder, where producers deliver raw log text files."""

import codecs
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from logsmelt.functions.numbers import integer_divide
from logsmelt.sources.files import stream_options
from logsmelt.sources.location import Location, resolve_arrow_path, literal_pattern

LINES_PER_CHUNK = 250_000

# File names that Spark would treat as hidden, invalid or compressed. `write_files` stores these files as
# `escaped~<URL-encoded name>~`, and the readers report the original name.
_UNSAFE_NAME_PATTERN = r"\A\z|\A[._]|\Aescaped~|[/:\x00]|\.(gz|gzip|bz2|deflate|snappy|lz4|zst|zstd|_COPYING_)\z"


def read_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the folder recursively into one row per line: `raw_payload`, `source_file` and the file's `modified_at`.

    Filtering on `modified_at` prunes whole files.
    """
    return _with_lineage(spark.read.format("text"), folder, "value AS raw_payload")


def stream_lines(
    spark: SparkSession, folder: Location, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as `read_lines`, reading each file once in full. Files must be delivered atomically."""
    reader = spark.readStream.format("text").options(
        **stream_options(max_files_per_batch)
    )
    return _with_lineage(reader, folder, "value AS raw_payload")


def list_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Return `source_file` and `modified_at` for every non-empty file, without opening any files."""
    return _with_lineage(spark.read.format("binaryFile"), folder)


def _with_lineage(
    reader: DataFrameReader | DataStreamReader, folder: Location, *columns: str
) -> DataFrame:
    """Load `folder` with lineage columns. `source_file` is relative, so record keys stay stable if the folder moves."""
    # Without recursiveFileLookup, a stream rereads the whole batch for each file name with a bracket or an asterisk.
    files_df = reader.load(literal_pattern(folder), recursiveFileLookup=True)
    # Spark reports percent-encoded paths, in which '+' is a literal plus sign.
    encoded_path = f"substr(_metadata.file_path, {len(folder.uri.rstrip('/')) + 2})"
    decoded_path = f"IF(contains({encoded_path}, '%'), url_decode(replace({encoded_path}, '+', '%2B')), {encoded_path})"
    unescaped_path = (
        f"try_url_decode(regexp_extract({decoded_path}, '^escaped~(.*)~$'))"
    )
    return files_df.selectExpr(
        *columns,
        f"coalesce(IF({encoded_path} LIKE 'escaped~%~', {unescaped_path}, NULL), {decoded_path}) AS source_file",
        "_metadata.file_modification_time AS modified_at",
    )


def write_files(
    lines_df: DataFrame, folder: Location, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines (`source_file`, `line_no`, `line_text`) as text files in `folder`.

    Large files are sorted and written as chunks in parallel, then concatenated. Each file appears under its final
    name only once it is complete, and both steps are safe to retry. Existing files are not overwritten.
    """
    source_file = col("source_file")
    escaped_name = format_string("escaped~%s~", url_encode(source_file))
    chunks_df = (
        lines_df.withColumn(
            "piece_no", integer_divide(col("line_no"), lit(lines_per_piece))
        )
        .repartition("source_file", "piece_no")
        .sortWithinPartitions("source_file", "piece_no", "line_no")
        .select("source_file", "piece_no", "line_text")
    )
    with folder.temporary_folder("_pieces") as workspace:
        workspace.make_folder()
        (
            chunks_df.mapInArrow(
                partial(_write_chunks, workspace.path),
                "source_file string, piece_no long, path string",
            )
            .groupBy(
                when(source_file.rlike(f"(?i){_UNSAFE_NAME_PATTERN}"), escaped_name)
                .otherwise(source_file)
                .alias("name")
            )
            .agg(
                sort_array(collect_list(struct("piece_no", "path")))["path"].alias(
                    "paths"
                )
            )
            .mapInArrow(
                partial(_merge_chunks, workspace.path, folder.path), "name string"
            )
            .write.format("noop")
            .mode("append")
            .save()
        )


def _iter_chunk_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], str]]:
    """Split sorted batches at chunk boundaries, yielding ((source_file, piece_no), newline-terminated text)."""
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[key]).run_ends.to_pylist()
            for key in ("source_file", "piece_no")
        ]
        chunk_ends = sorted({*run_ends[0], *run_ends[1]})
        for start, end in zip([0, *chunk_ends], chunk_ends):
            chunk_key = (
                batch["source_file"][start].as_py(),
                batch["piece_no"][start].as_py(),
            )
            yield chunk_key, "\n".join(
                batch["line_text"][start:end].to_numpy(zero_copy_only=False)
            ) + "\n"


def _write_chunks(
    workspace: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, workspace = resolve_arrow_path(workspace)
    for (source_file, chunk_index), texts in groupby(
        _iter_chunk_texts(batches), key=itemgetter(0)
    ):
        path = f"{workspace}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(path) as chunk_file:
            for _, text in texts:
                chunk_file.write(text.encode())
        yield pa.RecordBatch.from_pylist(
            [{"source_file": source_file, "piece_no": chunk_index, "path": path}]
        )


def _merge_chunks(
    workspace: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (file_system, workspace), (_, folder) = resolve_arrow_path(
        workspace
    ), resolve_arrow_path(folder)
    for batch in batches:
        for file in batch.to_pylist():
            temp_path = f"{workspace}/{uuid.uuid4().hex}"
            target_path = f"{folder}/{file['name']}"
            if file_system.get_file_info(target_path).type == fs.FileType.NotFound:
                _concatenate_files(file_system, file["paths"], temp_path)
                file_system.move(temp_path, target_path)
        yield batch.select(["name"])


def _concatenate_files(
    file_system: fs.FileSystem, paths: list[str], target_path: str
) -> None:
    with file_system.open_output_stream(target_path) as output_file:
        for path in paths:
            with file_system.open_input_file(path) as chunk_file:
                # Readers strip one leading BOM, so write an extra one to preserve a BOM that is part of the first line.
                if (
                    output_file.tell() == 0
                    and chunk_file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
                ):
                    output_file.write(codecs.BOM_UTF8)
                chunk_file.seek(0)
                copyfileobj(chunk_file, output_file)
