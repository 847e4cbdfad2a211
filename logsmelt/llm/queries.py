"""Queries that run each corpus operator on a full table of an extract, all with the signature `(spark, data_dir)`.

When an operator produces texts or files, the query returns their digests. Files are written to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from logsmelt.llm import (
    chat,
    decontamination,
    quality,
    recipe,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    urls,
)
from logsmelt.llm.rows import text_or_empty
from logsmelt.llm.toxicity import fit_toxicity, score_toxicity
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.extract import read
from logsmelt.sources.scratch import materialize, create_scratch_folder

# Each batch of examples is shuffled with a copy of the preceding text, so small batches would cost more than they save.
EXAMPLES_PER_TASK = 256


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count and spans of words duplicated from earlier documents, and a digest of the rest."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}+|[\x09-\x0D]", " "))
    return substring_dedup.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each one's start offset and token id checksum."""
    folder = create_scratch_folder(spark).path
    tokenizer = token_files.tokenizer_path(recipe.TOKENIZER_FILE)
    token_files.write_token_files(
        read(spark, data_dir, "documents"), folder, tokenizer, recipe.END_OF_DOCUMENT_ID
    )
    tokenized = token_files.read_token_files(spark, folder, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards clustered by language, source and length, then read back each one's location."""
    folder = create_scratch_folder(spark).path
    docs = read(spark, data_dir, "documents")
    sharding.write_shards(
        docs, folder, recipe.SHARD_DIMENSIONS, recipe.N_SHARDS, recipe.SHARD_BALANCE
    )
    return sharding.read_shards(spark, folder).select(
        "doc_id",
        sharding.row_size_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit(recipe.SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def chat_digests(
    conversations: DataFrame, examples_per_task: int = EXAMPLES_PER_TASK
) -> DataFrame:
    """Expand conversations into examples, then reconstruct and hash each conversation's turns and target text.

    Conversations with more than `examples_per_task` replies are split across multiple tasks. Shorter ones skip the
    two extra shuffles this requires.
    """
    reply_counts = (
        conversations.filter("conv_id IS NOT NULL AND role = 'assistant'")
        .groupBy("conv_id")
        .count()
    )
    long_ids = materialize(
        reply_counts.filter(col("count") > examples_per_task).select("conv_id")
    )
    if long_ids.isEmpty():
        return _compute_round_trip_digests(conversations)
    short_convs, long_convs = (
        join_lookup(conversations, long_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _compute_round_trip_digests(short_convs).union(
        _compute_round_trip_digests(long_convs, examples_per_task)
    )


def _compute_round_trip_digests(
    conversations: DataFrame, examples_per_task: int = 0
) -> DataFrame:
    examples = chat.expand_prefixes(
        conversations, examples_per_task=examples_per_task, mark_last=True
    )
    # The aggregation may sort and spill its input, so keep the full text only for the last example.
    examples = examples.withColumns(
        {
            "target": chat.extract_target_text(),
            "chars": length("text"),
            "whole": when(col("is_last"), col("text")),
        }
    )
    aggregated = examples.groupBy("conv_id").agg(
        chat.parse_turns(F.max("whole")).alias("turns"),
        array_join(
            sort_array(collect_list(struct("example_no", "target")))["target"], ""
        ).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count_if("has_target").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return aggregated.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the standard mixture, with their cell, token count and sampling rate."""
    sampled = recipe.sample_standard_mixture(read(spark, data_dir, "documents"))
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "sampling_rate"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality rule votes, and whether it is kept."""
    verdicts = quality.evaluate_quality(read(spark, data_dir, "documents")).verdicts
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items each document contains, either verbatim or lightly edited."""
    return decontamination.flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the standard rules, falling back to a tree model trained on rule-labeled URLs."""
    verdicts = urls.judge_urls(read(spark, data_dir, "pages"), recipe.URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter are held out, with their labels excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
