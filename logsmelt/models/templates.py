"""Extract message templates from quarantined non-JSON lines to identify other producers writing to the logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    from_json,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_parse_json,
    when,
)

from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.parse import with_column_once
from logsmelt.sources.scratch import materialize

WILDCARD = "<*>"
BLANK_TEMPLATE = "<blank>"
BROKEN_JSON_TEMPLATE = "<broken json>"

# An alphanumeric sequence containing a digit, such as a number, hash or host index. Anchored to the sequence start.
_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_WORD = r"\p{L}++"
# A wildcard, a word or any other single character, with an optional trailing space.
_TOKEN = rf"(?s)(?:\Q{WILDCARD}\E|{_WORD}|.) ?"
# Five or more items with the same delimiter: a token (as in a call chain), a comma or a semicolon.
_LIST_PATTERN = r"(?<!\S)\S++( \S++ )\S++(?:\1\S++){3,}+|(?<![^\s,;])[^\s,;]++([,;] ?+)[^\s,;]++(?:\2[^\s,;]++){3,}+"


def line_templates(quarantine: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per template with its row count, source file count, time range and an example line.

    Every non-JSON row maps to exactly one template. Words containing a digit are always masked, and matched lists
    collapse to two wildcards regardless of length. Other variable words, such as names, are detected by frequency
    (based on Nagappan and Vouk, MSR 2010): among lines with the same token count, a constant word occurs at its
    position as often as the surrounding tokens do, while a variable word is at least `min_variants` times less
    frequent than their median.
    """
    line = col("raw_payload")
    is_json_object = from_json(line, "map<string, string>").isNotNull()
    masked = regexp_replace(
        trim(regexp_replace(line, r"\s+", " ")), _WORD_WITH_DIGIT, WILDCARD
    )
    masked = regexp_replace(masked, _LIST_PATTERN, f"{WILDCARD}$1$2{WILDCARD}")
    shape = when(line.rlike(r"\A\s*\z"), BLANK_TEMPLATE).when(
        line.rlike(r"\A[\s\[]*\{"), BROKEN_JSON_TEMPLATE
    )
    shape_stats = materialize(
        quarantine.filter(~is_json_object & try_parse_json(line).isNull())
        .groupBy(shape.otherwise(masked).alias("shape"), "source_file")
        .agg(
            count("*").alias("row_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            F.min(line).alias("example_line"),
        )
        .withColumn("shape_id", sha2("shape", 256))
    )
    templates = materialize(
        _mask_rare_words(
            shape_stats.select("shape_id", "shape").distinct(), min_variants
        )
    )
    return (
        join_lookup(shape_stats, templates, "shape_id")
        .groupBy("template")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example_line").alias("example_line"),
        )
    )


def _mask_rare_words(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Derive each distinct shape's `template`. Support counts shapes, not rows, so duplicate lines cannot bias it."""

    def mask_if_rare(token: Column) -> Column:
        is_rare = token["support"] * min_variants <= col("typical")
        return when(is_rare, regexp_replace(token["text"], _WORD, WILDCARD)).otherwise(
            token["text"]
        )

    tokens = with_column_once(
        shapes, "tokens", regexp_extract_all("shape", lit(_TOKEN), 0)
    ).select("shape_id", size("tokens").alias("length"), "tokens")
    exploded = tokens.select(
        "shape_id", "length", posexplode("tokens").alias("position", "text")
    )
    token_key = ["length", "position", "text"]
    support = materialize(
        exploded.groupBy(*token_key)
        .agg(count("*").alias("support"))
        .filter("support > 1")
    )
    lines = (
        join_lookup(exploded, support, token_key, "left")
        .fillna(1, "support")
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("position", "text", "support"))).alias(
                "tokens"
            )
        )
    )
    with_median = with_column_once(
        lines, "typical", expr("sort_array(tokens.support)[size(tokens) div 2]")
    )
    return with_median.select(
        "shape_id", array_join(transform("tokens", mask_if_rare), "").alias("template")
    )
