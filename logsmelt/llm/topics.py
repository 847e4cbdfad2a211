"""Derive token counts and heuristic topics for data mixing when a corpus has neither."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logsmelt.llm.batches import Words, offsets_to_group_ids, slice_batches
from logsmelt.llm.rows import keeping_columns, make_arrow_udf

# Minimum keyword length. Shorter words are mostly stop words.
KEYWORD_BYTES = 7


@keeping_columns
def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add `n_tokens` (the word count) and `topic` (the hash bucket of the text's keyword).

    The keyword is the most frequent long word in the full text, with ties broken by the smallest hash. Topic ids start
    at 0. Texts without a keyword, including null and empty texts, get a null topic. This is a fallback: mix by real
    topic labels when the corpus has them.
    """
    profiled = docs.withColumn(
        "__profile",
        make_arrow_udf("n_tokens long, topic int", _profile_texts, n_topics)("text"),
    )
    return profiled.withColumns(
        {name: col("__profile")[name] for name in ("n_tokens", "topic")}
    ).drop("__profile")


def _profile_texts(n_topics: int, texts: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": texts})])
    return pa.concat_arrays(
        [_profile_slice(Words(batch["text"]), n_topics) for batch in batches]
    )


def _profile_slice(words: Words, n_topics: int) -> pa.StructArray:
    is_long = words.ends - words.starts >= KEYWORD_BYTES
    encoded = words.values.filter(is_long).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    pair_keys, counts = np.unique(
        offsets_to_group_ids(words.offsets)[is_long] << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    rows = pair_keys >> 32
    word_hashes = hashes[pair_keys & 0xFFFFFFFF]

    max_counts = np.zeros(len(words.counts), np.int64)
    min_hashes = np.full(len(words.counts), 2**64 - 1, np.uint64)
    np.maximum.at(max_counts, rows, counts)
    np.minimum.at(
        min_hashes,
        rows[counts == max_counts[rows]],
        word_hashes[counts == max_counts[rows]],
    )
    topics = pa.array((min_hashes % n_topics).astype(np.int32), mask=max_counts == 0)
    return pa.record_batch(
        {"n_tokens": words.counts, "topic": topics}
    ).to_struct_array()
