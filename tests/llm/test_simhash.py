import random
import re

import numpy as np
import pytest
import xxhash

from logsmelt.llm import queries
from logsmelt.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from logsmelt.llm.vantage import LEAF_SIZE, route_to_leaves, build_forest
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_extra_columns,
    split_words,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    components = [{index} for index in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            for index in smaller:
                components[index] = larger
    return [min(component) for component in components]


def all_close_pairs(points: np.ndarray, max_distance: int) -> list:
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


def brute_force(rows: list[tuple]) -> list[tuple]:
    doc_ids, texts = zip(*sorted(rows, key=lambda row: row[0]))
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_components(
        len(rows), all_close_pairs(np.array(fingerprints, np.uint64), 3)
    )
    return [
        (doc_id, f"{fingerprint:016x}", doc_ids[group])
        for doc_id, fingerprint, group in zip(doc_ids, fingerprints, groups)
    ]


def make_edge_case_points() -> np.ndarray:
    """Build pairs at Hamming distances 1-6, a long chain, a dense cluster and a cluster varying only in even bits."""
    rng, points = random.Random(0), [0, 2**64 - 1]

    def flip_bits(point: int, count: int, positions: range = range(64)) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(positions, count))

    for i in range(900):
        points += [point := rng.getrandbits(64), flip_bits(point, i % 6 + 1)]
    for _ in range(300):
        points.append(flip_bits(points[-1], 3))
    for centre, positions in [(points[5], range(24)), (points[9], range(0, 64, 2))]:
        points += [flip_bits(centre, rng.randint(2, 7), positions) for _ in range(600)]
    return np.array(list(dict.fromkeys(points)), np.uint64)


@pytest.mark.parametrize(("distance", "n_trees"), [(3, 2), (3, 1), (5, 2), (0, 2)])
def test_sharded_linking_matches_all_pairs_components(spark, distance, n_trees):
    points = make_edge_case_points()
    index_of = {
        point: index for index, point in enumerate(points.view(np.int64).tolist())
    }
    fingerprints_df = make_df(
        spark, "fingerprint long", [(point,) for point in index_of]
    ).repartition(3)
    edges = [
        (index_of[a], index_of[b])
        for a, b in link_fingerprints(fingerprints_df, distance, n_trees, 150).collect()
    ]
    assert reference_components(len(points), edges) == reference_components(
        len(points), all_close_pairs(points, distance)
    )


def test_triangle_inequality_prunes_almost_all_pairs():
    points = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    tree = build_forest(3, 2)[0]
    leaves = route_to_leaves(
        points,
        len(points),
        lambda _, subset: (
            tree.choose_split(subset) if len(subset) > LEAF_SIZE else None
        ),
    )
    n_comparisons = sum(
        len(primaries) * (len(primaries) + len(replicas))
        for _, primaries, replicas in leaves
    )
    assert n_comparisons < 0.02 * len(points) ** 2 / 2


def test_sample_matches_brute_force(spark, extract):
    expected = brute_force(read_table_rows(extract, "documents", "doc_id", "text"))
    assert (
        collect_sorted(queries.near_duplicate_groups(spark, str(extract))) == expected
    )


def test_edge_case_texts_and_large_duplicate_groups_match_brute_force(
    spark, either_join
):
    base = prose("base", 900)
    variants = [base.replace(word, "changed", 1) for word in split_words(base)[::9]]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two Words",
        "É",
        "é",
        *variants,
        *[prose("copy")] * 80,
        prose("long", 150_000),
    ]
    rows = list(enumerate(texts, start=-2))
    docs = with_extra_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id", "keeper", "first"
    )
    expected = brute_force(rows)
    assert collect_sorted(near_duplicate_groups(docs)) == expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "keeper") == sorted(
        {(group, "mine") for _, _, group in expected}
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = map(prose, range(3))
    docs = make_documents_df(
        spark,
        [
            (None, text_a),
            (7, text_a),
            (7, text_a),
            (7, text_b),
            (None, text_c),
            (None, text_c),
        ],
    )
    groups = collect_sorted(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(None, None), (None, None), (None, 7), (7, 7), (7, 7), (7, 7)]
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (None, text_c),
        *sorted([(7, text_a), (7, text_b)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
