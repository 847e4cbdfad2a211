"""Gradient-boosted trees for binary classification, trained with Spark aggregations and scored as a SQL expression.

Features are binned by quantile. One aggregation per tree level sums the gradient and Hessian of the log loss for each
node, feature and bin, and the level's splits are chosen from that small histogram (Chen and Guestrin, KDD 2016).
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    percentile,
    posexplode,
)

from logsmelt.sources.scratch import staged

# Target rows per task in each training pass. Below this, the overhead of an extra task outweighs the gain.
_ROWS_PER_TASK = 100_000
# Sums use fixed-point arithmetic at this scale, so that the model does not depend on row order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `l2` regularises leaf values, and `min_gain` is the loss reduction needed to split."""

    n_trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    n_bins: int = 32
    l2: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """A decision tree in which node n has left child 2n (value <= threshold) and right child 2n + 1.

    A node without a split is a leaf. Nulls go right. If a node saw no nulls in training, that direction would be
    arbitrary, so nulls follow both branches, weighted by the fraction of training rows that went left (`low_shares`).
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    low_shares: dict[int, float] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(
        self, leaf_values: Mapping[int, float], *, blend: bool = False, node: int = 1
    ) -> str:
        """Build SQL that maps a row to its entry in `leaf_values`. Nulls follow both branches only with `blend`."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        is_left = f"`{feature}` <= {threshold!r}D"
        left_sql, right_sql = (
            self.sql(leaf_values, blend=blend, node=child)
            for child in (2 * node, 2 * node + 1)
        )
        if not blend or node not in self.low_shares:
            return f"IF({is_left}, {left_sql}, {right_sql})"
        left_fraction = f"nvl(double({is_left}), {self.low_shares[node]!r}D)"
        return f"({left_fraction} * {left_sql} + (1 - {left_fraction}) * {right_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble whose base score, `bias`, is the log odds of the training labels."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self, *, blend: bool = True) -> Column:
        """Predict the positive-class probability from the feature columns. `blend` is not needed for training rows."""
        log_odds = " + ".join(
            [
                f"{self.bias!r}D",
                *(tree.sql(tree.values, blend=blend) for tree in self.trees),
            ]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model on a materialized sample with finite features and a boolean label.

    Training stops early when no split exceeds `min_gain`. Empty input gives a probability of 0.5. Single-class input
    gives the class prior with add-one smoothing.
    """
    quantile_levels = [i / config.n_bins for i in range(config.n_bins + 1)]
    quantiles = [
        array_distinct(percentile(col(name).cast("double"), quantile_levels))
        for name in feature_cols
    ]
    n_rows, n_positive, *quantiles = df.agg(
        count("*"), count_if(label_col), *quantiles
    ).first()
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    if n_positive in (0, n_rows):
        return model

    # Replace each value with its bin's upper edge. Splits are unaffected, and identical rows collapse into one weighted row.
    binned_cols = [
        _bucketize_feature(name, feature_quantiles or []).alias(name)
        for name, feature_quantiles in zip(feature_cols, quantiles)
    ]
    weighted_df = df.groupBy(
        *binned_cols, col(label_col).cast("int").alias("__label")
    ).agg(count("*").alias("__n"))
    with staged(weighted_df) as train_df:
        train_df = train_df.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))
        for _ in range(config.n_trees):
            if not (tree := _grow_tree(train_df, feature_cols, model, config)).splits:
                break
            model = BoostedTrees(model.bias, (*model.trees, tree))
    return model


def _bucketize_feature(name: str, quantiles: list[float]) -> Column:
    """Bin a feature at the midpoints between quantiles, so that unseen values fall in the nearest quantile's bin."""
    bin_edges = [(low + high) / 2 for low, high in pairwise(quantiles)]
    cases = "".join(f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D " for edge in bin_edges)
    return expr(
        f"CASE {cases}WHEN `{name}` IS NULL THEN double('inf') ELSE {sys.float_info.max!r}D END"
    )


def _grow_tree(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    prediction = col("__guess")
    scale = col("__n") * _FIXED_POINT_SCALE
    scored_df = train_df.withColumn("__guess", model.probability(blend=False)).select(
        *feature_cols,
        ((col("__label") - prediction) * scale).cast("long").alias("__gradient"),
        (prediction * (1 - prediction) * scale).cast("long").alias("__curvature"),
    )
    tree, frontier = Tree(), [1]
    for _ in range(config.depth):
        leaf_id = (
            expr(tree.sql({node: node for node in (1, *tree.values)}))
            .cast("int")
            .alias("__node")
        )
        exploded_df = scored_df.select(
            leaf_id, posexplode(array(*feature_cols)), "__gradient", "__curvature"
        )
        histograms = defaultdict(list)
        histogram_df = exploded_df.groupBy("__node", "pos", "col").sum(
            "__gradient", "__curvature"
        )
        for node, feature_index, threshold, gradient, hessian in sorted(
            histogram_df.collect()
        ):
            histograms[node, feature_cols[feature_index]].append(
                (threshold, gradient / _FIXED_POINT_SCALE, hessian / _FIXED_POINT_SCALE)
            )
        for node in frontier:
            best_split = max(
                _find_best_split(name, histograms[node, name], config.l2)
                for name in feature_cols
            )
            if best_split[0] > config.min_gain:
                _, name, threshold, left_fraction, *leaf_values = best_split
                tree.splits[node] = name, threshold
                if histograms[node, name][-1][0] < math.inf:
                    tree.low_shares[node] = left_fraction
                tree.values |= {
                    2 * node + side: config.learning_rate * value
                    for side, value in enumerate(leaf_values)
                }
        if not (
            frontier := [
                2 * node + side
                for node in frontier
                if node in tree.splits
                for side in (0, 1)
            ]
        ):
            break
    return tree


def _find_best_split(
    feature: str, histogram: list[tuple[float, float, float]], l2: float
) -> tuple:
    """Return a histogram's best split as (gain, feature, threshold, left fraction, left value, right value)."""
    thresholds, gradients, hessians = zip(*histogram)
    total_gradient = sum(gradients)
    total_hessian = sum(hessians)
    best_split = (0.0,)
    for threshold, left_gradient, left_hessian in zip(
        thresholds[:-1], accumulate(gradients), accumulate(hessians)
    ):
        left_value = left_gradient / (left_hessian + l2)
        right_value = (total_gradient - left_gradient) / (
            total_hessian - left_hessian + l2
        )
        gain = (
            left_value * left_gradient
            + right_value * (total_gradient - left_gradient)
            - total_gradient**2 / (total_hessian + l2)
        ) / 2
        best_split = max(
            best_split,
            (
                gain,
                feature,
                threshold,
                left_hessian / (total_hessian or 1),
                left_value,
                right_value,
            ),
        )
    return best_split
