"""Allow or block pages by URL, using only built-in Spark functions.

Matching rules take precedence. Gradient-boosted trees classify all other URLs from lexical features (lengths, depth,
digits, entropy, query parameters) and the block rates of their suffixes among labelled URLs. Classification needs no
shuffle, so it is unaffected by skew in the number of pages per host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from logsmelt.llm.rows import bounded_sample, keeping_columns, text_or_empty
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 200_000

# Minimum number of labelled URLs for a suffix to get statistics. With fewer, they would leak a URL's own label.
_MIN_SUFFIX_URLS = 20

# URL components used for target encoding: top-level domain, domain, file extension and first path segment.
_SUFFIXES = {
    "tld": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "IF(contains(substring_index(path, '/', -1), '.'), substring_index(path, '.', -1), '')",
    "section": "substring_index(path, '/', 2)",
}


class UrlRule(NamedTuple):
    """A rule matching URLs on the lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and the suffix statistics for their target-encoded features."""

    trees: BoostedTrees
    suffixes: DataFrame

    @keeping_columns
    def score(self, df: DataFrame) -> DataFrame:
        """Add `host`, `path` and `block_probability` to a DataFrame with a `url` column."""
        features_df, feature_cols = _with_features(df, self.suffixes)
        return features_df.withColumn(
            "block_probability", self.trees.probability()
        ).drop(*feature_cols)


@keeping_columns
def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify `pages` by their `url` column, adding `host`, `path`, `rule`, `block_probability` and `verdict`.

    The longest matching rule applies, with ties going to block rules. If none matches, `rule` is null and the URL is
    blocked when its probability exceeds `threshold`. By default, the model is trained on the URLs that match a rule.

    A null URL, or one without `://`, has an empty host and path. All rows are returned, including duplicates. If no
    URL is labelled, every probability is 0.5.
    """
    if model is None:
        labelled_df = with_host_and_path(pages.select("url")).withColumn(
            "blocked", _match_rule(rules)["verdict"] == BLOCK
        )
        model = fit_url_model(labelled_df)
    scored = model.score(pages).withColumn("__rule", _match_rule(rules))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    result_cols = {
        "rule": col("__rule.name"),
        "verdict": coalesce("__rule.verdict", model_verdict),
    }
    return scored.withColumns(result_cols).drop("__rule")


def fit_url_model(
    df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    config: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train on `url` and the boolean `blocked` label, using at most `max_urls` distinct labelled rows."""
    labelled_df = df.select(text_or_empty("url").alias("url"), "blocked").filter(
        "blocked IS NOT NULL"
    )
    with ScratchSpace() as scratch:
        sample = scratch.store(
            with_host_and_path(
                bounded_sample(labelled_df, labelled_df.count(), max_urls)
            )
        )
        by_suffix = sample.select(
            explode(array(*map(_suffix_key, _SUFFIXES))).alias("key"), "blocked"
        ).groupBy("key")
        suffix_counts = by_suffix.agg(
            count("*").alias("urls"), count_if("blocked").alias("blocked")
        )
        suffix_stats = materialize(
            suffix_counts.filter(col("urls") >= _MIN_SUFFIX_URLS)
        )
        features_df, feature_cols = _with_features(sample, suffix_stats)
        trees = fit_trees(
            scratch.store(features_df.select(*feature_cols, "blocked")),
            feature_cols,
            "blocked",
            config,
        )
    return UrlModel(trees, suffix_stats)


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Add `host` (from the first `://` to `/`, `?` or `#`, ASCII-lowercased) and `path` (from there to `?` or `#`)."""
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the highest-priority matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule says '{ALLOW}' or '{BLOCK}', not '{rule.verdict}'"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def _suffix_key(kind: str) -> Column:
    return xxhash64(lit(kind), expr(_SUFFIXES[kind]))


def _with_features(
    df: DataFrame, suffix_stats: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return `df` with host, path and feature columns, plus the feature names. Unknown suffixes get null statistics."""
    url = text_or_empty("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    lexical_features = {
        "__length": length(url),
        "__host_length": length(host),
        "__host_depth": _count_matches(host, r"[^.]++"),
        "__path_depth": _count_matches(path, "[^/]++"),
        "__digit_ratio": ratio_or_zero(_count_matches(url, "[0-9]"), length(url)),
        "__host_digit_ratio": ratio_or_zero(
            _count_matches(host, "[0-9]"), length(host)
        ),
        "__host_hyphens": _count_matches(host, "-"),
        "__entropy": _entropy(url),
        "__host_entropy": _entropy(host),
        "__n_parameters": _count_matches(query, "[^&;]++"),
    }
    df = with_host_and_path(df).withColumns(lexical_features)
    feature_cols = list(lexical_features)
    for kind in _SUFFIXES:
        stat_cols = [f"__{kind}_urls", f"__{kind}_block_rate"]
        lookup_df = suffix_stats.select(
            "key", "urls", col("blocked") / col("urls")
        ).toDF("__key", *stat_cols)
        df = join_lookup(
            df.withColumn("__key", _suffix_key(kind)), lookup_df, "__key", "left"
        ).drop("__key")
        feature_cols += stat_cols
    return df, feature_cols


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths of the sorted characters as counts."""

    def compute_entropy(sorted_chars: Column) -> Column:
        indices = sequence(lit(0), size(sorted_chars))
        run_boundaries = F.filter(
            indices,
            lambda i: ~get(sorted_chars, i).eqNullSafe(get(sorted_chars, i - 1)),
        )
        initial = struct(lit(0).alias("at"), lit(0.0).alias("bits"))

        def accumulate_run(acc: Column, boundary: Column) -> Column:
            prob = (boundary - acc["at"]) / size(sorted_chars)
            return struct(
                boundary.alias("at"),
                (acc["bits"] - zeroifnull(prob * log2(prob))).alias("bits"),
            )

        return aggregate(run_boundaries, initial, accumulate_run)["bits"]

    return transform(array(sort_array(split(text, ""))), compute_entropy)[0]
