import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from logsmelt.llm import queries, recipe, urls
from logsmelt.llm.boosting import BoostingConfig, fit_trees
from logsmelt.llm.urls import UrlRule, fit_url_model, judge_urls
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    assert_no_python_udfs,
    random_words,
    read_table_rows,
    with_extra_columns,
)

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/",
    "http://wwww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://user@a.net/es/?x=1#y",
    "http://É.NET?next=http://a.net/fr/",
    "go?to=http://a.net/fr/\nmore",
    "http://a.net#/es/",
    "http://a.net/fr/" + "long/" * 50_000,
]


def reference_rule_match(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in recipe.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def assert_follows_rules(verdicts_df, pages: list[tuple]) -> None:
    result = sorted(verdicts_df.collect(), key=lambda row: row.page_id)
    assert len(result) == len(pages)
    for row, (_, url) in zip(result, sorted(pages, key=lambda page: page[0])):
        *parts, verdict = reference_rule_match(url)
        assert [row.host, row.path, row.rule] == parts
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs have a random host, a cheap TLD, or a deep path with many parameters."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        name, *path_segments = random_words((seed, i), 7)
        kind = rng.randrange(7)
        tld = rng.choice(["com", "org", "net"])
        host = {0: f"{rng.getrandbits(60):x}.{tld}", 1: f"{name}.xyz"}.get(
            kind, f"{name}.{tld}"
        )
        depth, n_parameters = {2: (6, 4), 3: (6, 0), 4: (1, 4)}.get(
            kind, (rng.randint(1, 3), rng.randint(0, 1))
        )
        query = "&".join(f"{key}=on" for key in path_segments[:n_parameters])
        rows.append(
            (f"https://{host}/{'/'.join(path_segments[:depth])}?{query}", kind <= 2)
        )
    return rows


def test_sample_verdicts_follow_rules_without_python_udfs(spark, extract):
    verdicts_df = queries.url_verdicts(spark, str(extract))
    assert_follows_rules(
        verdicts_df, read_table_rows(extract, "pages", "page_id", "url")
    )
    assert_no_python_udfs(verdicts_df)
    matched_df = verdicts_df.filter("rule IS NOT NULL")
    assert (
        matched_df.filter("(block_probability > 0.5) = (verdict = 'block')").count()
        > 0.95 * matched_df.count()
    )


def test_model_classifies_held_out_urls_and_handles_edge_cases(spark):
    train_df = make_df(
        spark,
        "url string, blocked boolean",
        [*make_labelled_urls(1, 3000), (None, True), ("x", None)],
    )
    model = fit_url_model(train_df, max_urls=2000)
    scored_df = model.score(
        make_df(spark, "url string, blocked boolean", make_labelled_urls(2, 1000))
    )
    assert scored_df.filter("(block_probability > 0.5) = blocked").count() >= 980

    pages = [*enumerate(EDGE_CASE_URLS), (6, EDGE_CASE_URLS[6])]
    pages_df = with_extra_columns(
        make_df(spark, "page_id long, url string", pages),
        "host",
        "rule",
        "key",
        "blocked",
    )
    verdicts_df = judge_urls(pages_df, recipe.URL_RULES, model)
    assert_follows_rules(verdicts_df, pages)
    assert collect_sorted(verdicts_df.select("key", "blocked").distinct()) == [
        ("mine", "mine")
    ]


def test_decision_stump_leaf_values_match_newton_step(spark):
    train_df = make_df(
        spark,
        "x double, y boolean",
        [(1.0, False)] * 10 + [(3.0, True)] * 9 + [(None, True)],
    )
    model = fit_trees(
        train_df,
        ["x"],
        "y",
        BoostingConfig(n_trees=1, depth=1, learning_rate=1.0, n_bins=4),
    )
    assert model.bias == 0 and model.trees[0].splits == {1: ("x", 2.0)}
    assert model.trees[0].values == pytest.approx({2: -5 / 3.5, 3: 5 / 3.5})


def test_null_feature_unseen_in_training_follows_both_branches(spark):
    train_df = make_df(spark, "x double, y boolean", [(1.0, False), (3.0, True)] * 20)
    model = fit_trees(train_df, ["x"], "y", BoostingConfig(n_trees=2, depth=1))
    scored_df = make_df(spark, "x double", [(None,), (1.0,), (3.0,)]).select(
        "x", model.probability()
    )
    p_null, p_low, p_high = (
        probability for _, probability in collect_sorted(scored_df)
    )
    assert (
        p_null == pytest.approx(0.5)
        and p_low == pytest.approx(1 - p_high)
        and p_high > 0.75
    )


def test_entropy_is_in_bits_per_character(spark):
    texts = ["", "aaa", "ab", "abracadabra", "é🙂é"]
    entropy_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", urls._entropy(col("text"))
    )
    expected = {
        text: -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )
        for text in texts
    }
    assert dict(entropy_df.collect()) == pytest.approx(expected)


def test_handles_tied_rules_single_class_no_labels_and_empty_input(spark):
    pages_df = make_df(spark, "url string", [("http://a.org/bc",), ("http://b.net/",)])
    tied_rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/bc")]
    assert collect_sorted(judge_urls(pages_df, tied_rules), "rule", "verdict") == [
        (None, "block"),
        ("org/bc", "block"),
    ]
    assert (
        collect_sorted(judge_urls(pages_df, []), "rule", "verdict", "block_probability")
        == [(None, "allow", 0.5)] * 2
    )
    assert judge_urls(pages_df.limit(0), recipe.URL_RULES).isEmpty()
