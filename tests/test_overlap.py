"""Tests for grouping sets by Jaccard similarity against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest

from logsmelt.operators import overlap
from logsmelt.operators.components import connected_components
from logsmelt.operators.covering import covering_keys
from logsmelt.sources.scratch import ScratchSpace, materialize
from tests.builders import make_df, collect_sorted


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def collect_overlap_groups(
    spark, sets: dict[int, set], threshold: Fraction
) -> list[tuple]:
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    return collect_sorted(
        overlap.group_by_jaccard_similarity(
            make_df(spark, "set_id int, item int", members + members[:50]), threshold
        )
    )


@pytest.mark.parametrize(
    ("threshold", "crowded_pairs"),
    [
        (Fraction(3, 5), overlap.CROWDED_PAIRS),
        (Fraction(1, 4), overlap.CROWDED_PAIRS),
        (Fraction(1), overlap.CROWDED_PAIRS),
        (Fraction(3, 5), 0),
        (Fraction(1, 2), 2),
    ],
)
def test_jaccard_groups_match_brute_force(spark, monkeypatch, threshold, crowded_pairs):
    monkeypatch.setattr(overlap, "CROWDED_PAIRS", crowded_pairs)
    rng = random.Random(5)
    originals = [
        set(rng.sample(range(rng.choice([40, 400])), rng.randrange(1, 30)))
        for _ in range(60)
    ]
    variants = [
        {item for item in rng.choice(originals) if rng.random() < 0.8}
        | {rng.randrange(3)}
        for _ in range(200)
    ]
    sliding_windows = [set(range(start, start + 8)) for start in range(1000, 1040, 2)]
    sets = dict(
        enumerate(
            [
                *originals,
                *variants,
                *sliding_windows,
                *variants[:20],
                *sliding_windows[-2:] * 3,
            ]
        )
    )
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    groups = reference_components(sets, edges)
    assert collect_overlap_groups(spark, sets, threshold) == [
        (set_id, len(items), groups[set_id]) for set_id, items in sets.items()
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification round."""
    counts, original_verify = [], overlap._verify

    def spy_verify(candidates, *args):
        counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(overlap, "_verify", spy_verify)
    return counts


def test_near_duplicate_sets_avoid_all_pairs_comparison(spark, either_join, compared):
    sets = {set_id: {*range(9), 100 + set_id} for set_id in range(1000)}
    assert collect_overlap_groups(spark, sets, Fraction(3, 5)) == [
        (set_id, 10, 0) for set_id in sets
    ]
    assert sum(compared) < 30 * len(sets)


def test_sets_of_frequent_items_yield_few_candidates_and_keep_cross_tile_matches(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(overlap, "TILE_SETS", 40)
    rng = random.Random(7)
    sets = {set_id: set(rng.sample(range(100), 30)) for set_id in range(500)}
    for set_id in range(20):
        complement = sorted(set(range(100)) - sets[set_id])
        num_replaced = 7 + set_id % 2
        sets[500 + set_id] = {
            *rng.sample(sorted(sets[set_id]), 30 - num_replaced),
            *rng.sample(complement, num_replaced),
        }
    groups = reference_components(
        sets, [(set_id, 500 + set_id) for set_id in range(0, 20, 2)]
    )
    assert collect_overlap_groups(spark, sets, Fraction(3, 5)) == [
        (set_id, 30, groups[set_id]) for set_id in sets
    ]
    assert sum(compared) < len(sets) / 10


def test_candidate_join_prunes_most_pairs_of_dissimilar_sets(spark, monkeypatch):
    pair_counts, original_join = [], overlap._meetings

    def spy_candidate_join(sides, keys, threshold):
        pair_counts.append(keys.groupBy().sum("pairs").first()[0] or 0)
        return original_join(sides, keys, threshold)

    monkeypatch.setattr(overlap, "_meetings", spy_candidate_join)
    rng = random.Random(8)
    sets = {set_id: set(rng.sample(range(100), 30)) for set_id in range(2100)}
    assert collect_overlap_groups(spark, sets, Fraction(3, 5)) == [
        (set_id, 30, set_id) for set_id in sets
    ]
    assert sum(pair_counts) < len(sets) ** 2 / 10


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(9, 10), Fraction(1)]
)
def test_sets_exactly_at_threshold_share_a_covering_key(spark, threshold):
    rng, sets = random.Random(9), []
    for scale in [1, 2, 3, 5, 8, 13] * 6:
        items = rng.sample(range(300), threshold.denominator * scale)
        intersection_size = threshold.numerator * scale
        split_index = rng.randint(intersection_size, len(items))
        sets += [
            set(items[:split_index]),
            {*items[:intersection_size], *items[split_index:]},
        ]
    members_df = make_df(
        spark,
        "set_id int, item int",
        [(index, item) for index, items in enumerate(sets) for item in items],
    )
    sizes_df = materialize(
        make_df(spark, "set_id int, size long", list(enumerate(map(len, sets))))
    )
    keys = defaultdict(set)
    own_class_keys = defaultdict(set)
    with ScratchSpace() as scratch:
        for set_id, key, in_own_class in covering_keys(
            members_df, sizes_df, threshold, scratch
        ).collect():
            keys[set_id].add(key)
            own_class_keys[set_id].update([key] * in_own_class)
    for (a, smaller), (b, larger) in permutations(enumerate(sets), 2):
        if len(smaller) <= len(larger) and len(smaller & larger) >= threshold * len(
            smaller | larger
        ):
            assert keys[a] & own_class_keys[b]


def test_connected_components_on_long_chains_and_star_graph(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(6)
    nodes = rng.sample(range(600), 600)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(nodes[300:400]),
        *[(nodes[400], leaf) for leaf in nodes[401:]],
    ]
    rng.shuffle(edges)
    components_df = connected_components(make_df(spark, "left int, right int", edges))
    assert collect_sorted(components_df) == sorted(
        reference_components(nodes, edges).items()
    )
