"""Vantage-point trees (Yianilos, SODA 1993) that find all near-duplicate pairs among distinct 64-bit fingerprints.

A node partitions its assigned points (*residents*) by Hamming distance from one of them, the vantage point. By the
triangle inequality, neighbours have similar distances to it, so only outer points just beyond the radius can have an
inner neighbour. These are replicated to the inner branch (as *visitors*), and all other branches are pruned. A visitor
is then routed to every branch that the same bound cannot prune. Each matching pair is compared in exactly one leaf.

A narrower overlap allows more pruning, which is why a forest is used: each tree measures distance on a disjoint subset
of the bits, so by the pigeonhole principle some tree sees at most `max_distance // n_trees` of a pair's differing bits.
For a distance of three and two trees, the overlap is a single bit.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from logsmelt.operators.components import merge_labels

LEAF_SIZE = 96

_ALL_BITS = 2**64 - 1
# Number of candidate vantage points per split, and number of residents sampled to evaluate them.
_CANDIDATES, _JUDGES = 6, 256
# Above this relative cost, try splitting on all bits. This handles fingerprints nearly identical under a tree's mask.
_POOR_SPLIT_THRESHOLD = 0.9
_QUERIES_AT_ONCE, _LINKS_AT_ONCE = 8192, 1 << 20


class Split(NamedTuple):
    """A split on the bits in `mask`. Points within `radius` of `vantage` are inner; neighbours are within `slack`."""

    vantage: int
    mask: int
    radius: int
    slack: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage) & self.mask).astype(np.int16)


class Tree(NamedTuple):
    """One tree of a forest. It finds the pairs within `max_distance` that differ in at most `slack` bits of `mask`."""

    mask: int
    slack: int
    max_distance: int

    def choose_split(self, points: np.ndarray) -> Split:
        """Choose a split that leaves few pairs to compare and neither side empty. Requires two distinct points."""
        sample = points[:: -(-len(points) // _JUDGES)]
        best = _find_best_split(sample, self.mask, self.slack)
        if best[0] > _POOR_SPLIT_THRESHOLD:
            best = min(best, _find_best_split(sample, _ALL_BITS, self.max_distance))
        return best[1]

    def fit_top(self, sample: np.ndarray, n_leaves: int) -> dict[int, Split | None]:
        """Fit the top levels, dividing `sample` into about `n_leaves` equal partitions. Return node -> split or None."""
        splits = {}

        def get_split(node: int, points: np.ndarray) -> Split | None:
            should_split = len(points) > max(1.5 * len(sample) / n_leaves, 1)
            return splits.setdefault(
                node, self.choose_split(points) if should_split else None
            )

        for _ in route_to_leaves(sample, len(sample), get_split, with_visitors=False):
            pass
        return splits

    def link(self, points: np.ndarray, n_residents: int) -> np.ndarray:
        """Label each point with the lowest index in its connected component, using only edges that include a resident.

        Residents must come first in `points`. Edges are merged incrementally to bound memory usage on dense clusters.
        """

        def get_split(_: int, residents: np.ndarray) -> Split | None:
            return self.choose_split(residents) if len(residents) > LEAF_SIZE else None

        labels = np.arange(len(points))
        edges = []
        n_edges = 0
        for _, residents, visitors in route_to_leaves(points, n_residents, get_split):
            leaf_members = np.concatenate([residents, visitors])
            for start in range(0, len(leaf_members), _QUERIES_AT_ONCE):
                queries = leaf_members[start : start + _QUERIES_AT_ONCE]
                is_match = (
                    np.bitwise_count(points[queries, None] ^ points[residents])
                    <= self.max_distance
                )
                rows, columns = np.divmod(np.flatnonzero(is_match), len(residents))
                pairs = np.stack([queries[rows], residents[columns]])
                edges.append(pairs[:, labels[pairs[0]] != labels[pairs[1]]])
                if (n_edges := n_edges + edges[-1].shape[1]) > _LINKS_AT_ONCE:
                    labels = merge_labels(labels, *np.hstack(edges))
                    edges = []
                    n_edges = 0
        return merge_labels(labels, *np.hstack(edges)) if edges else labels


def build_forest(max_distance: int, n_trees: int) -> list[Tree]:
    """Build trees that together find every pair within `max_distance`. A single-tree forest uses all bits."""
    masks = [
        sum(1 << bit for bit in range(tree_index, 64, n_trees))
        for tree_index in range(n_trees)
    ]
    return [Tree(mask, max_distance // n_trees, max_distance) for mask in masks]


def route_to_leaves(
    points: np.ndarray,
    n_residents: int,
    get_split: Callable[[int, np.ndarray], Split | None],
    with_visitors: bool = True,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-empty leaf's id with the indices of its assigned points (residents) and replicas (visitors).

    `get_split` takes a node's id and residents and returns its split, or None for a leaf. The children of node n are
    2n and 2n + 1.
    """
    stack = [(1, np.arange(n_residents), np.arange(n_residents, len(points)))]
    while stack:
        node, residents, visitors = stack.pop()
        if not len(residents) + len(visitors):
            continue
        if (split := get_split(node, points[residents])) is None:
            yield node, residents, visitors
            continue
        resident_margins, visitor_margins = (
            split.distances(points[indices]) - split.radius
            for indices in (residents, visitors)
        )
        overlap = residents[
            (resident_margins > 0) & (resident_margins <= split.slack) & with_visitors
        ]
        inner_visitors = np.append(visitors[visitor_margins <= split.slack], overlap)
        stack.append((2 * node, residents[resident_margins <= 0], inner_visitors))
        stack.append(
            (
                2 * node + 1,
                residents[resident_margins > 0],
                visitors[visitor_margins > -split.slack],
            )
        )


def _find_best_split(points: np.ndarray, mask: int, slack: int) -> tuple[float, Split]:
    """Return (cost, split) for the cheapest split, where cost estimates the fraction of pairs left to compare."""
    candidates = points[:: -(-len(points) // _CANDIDATES)]
    distances = np.bitwise_count((candidates[:, None] ^ points) & mask)
    bins = distances + 65 * np.arange(len(candidates))[:, None]
    inner_frac = np.bincount(bins.ravel(), minlength=65 * len(candidates)).reshape(
        -1, 65
    ).cumsum(axis=1) / len(points)
    overlap_frac = inner_frac[:, np.minimum(np.arange(65) + slack, 64)] - inner_frac
    # Replicated points are also pruned at deeper levels. Discounting them keeps splits of dense clusters balanced.
    costs = np.where(
        inner_frac < 1,
        inner_frac**2 + (1 - inner_frac) ** 2 + 1.8 * inner_frac * overlap_frac,
        np.inf,
    )
    best, radius = np.unravel_index(costs.argmin(), costs.shape)
    return float(costs[best, radius]), Split(
        int(candidates[best]), mask, int(radius), slack
    )
