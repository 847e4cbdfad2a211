"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `benchmark`
tables and `docs` is the previous stage's output. All stages but the last preserve arbitrary input columns and return
an empty result for empty input. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from logsmelt.llm import decontamination, quality, recipe, sharding, simhash
from logsmelt.sources.extract import read
from logsmelt.sources.scratch import ScratchSpace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that the combined quality rules classify as low quality."""
    return quality.filter_quality_docs(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates or duplicate rows."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture of sources, languages and topics. A null source or language is a separate group."""
    packed_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    return recipe.sample_standard_mixture(packed_df).select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `curve_index`, `shard` and `slot` to every row and sort by them. No rows are dropped."""
    return sharding.assign_shards(
        docs, recipe.SHARD_DIMENSIONS, recipe.N_SHARDS, recipe.SHARD_BALANCE
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(last_stage(spark, docs, sf_dir))
