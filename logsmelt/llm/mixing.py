"""Sample a corpus so that its tokens meet targets for several columns at once, such as source, language and topic.

Targets are set per column, but the columns are correlated: raising a language also raises the sources that write in
it. Iterative proportional fitting (Deming and Stephan, 1940) resolves that. It rescales the sampling rates of the
*cells*, the combinations of values, to meet one column's targets after the other, until all hold together. Of all
mixtures that meet the targets, this finds the one closest to the corpus. Documents are then drawn at their cell's rate.

The texts are never shuffled for counting; only sums per cell are. A hot source is just a few large cells.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from logsmelt.llm.rows import keeping_columns, row_key
from logsmelt.operators.lookup import fits_broadcast, join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

logger = logging.getLogger(__name__)

# Fitting ends when no column has more than this share of the budget in the wrong values.
TOLERANCE = 1e-4
MAX_ITERATIONS = 100

# Targets that contradict each other would drive some factors beyond any number.
_MAX_FACTOR = 1e9


@dataclass(frozen=True)
class Marginal:
    """The shares of the tokens that the values of a column should have. Null is a value like any other.

    With `weights`, shares are in their proportion, and values without a weight are left out. Otherwise a value's share
    follows its tokens to the power `exponent`: 1 keeps the shares as they are, and 0 makes them equal.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError(f"The weights of {self.column} must not be negative")
        entries = [
            part
            for key, weight in self.weights.items()
            for part in (_encode_category(lit(key)), lit(float(weight)))
        ]
        return zeroifnull(
            try_element_at(create_map(*entries).cast("map<string, double>"), value)
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. `gap` is the largest share of the budget by which a column misses its targets."""

    _marginals: Sequence[Marginal]
    _rates: DataFrame
    budget: float
    gap: float

    @keeping_columns
    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """The drawn rows with `sampling_rate`, and `epoch` from 0. A rate of 2.3 gives two copies, perhaps three.

        The draw depends only on the seed, id and text. So it survives retries, and repeated rows share their fate.
        """
        rated = join_lookup(
            docs.withColumn("__cell", _cell_key(self._marginals)),
            self._rates,
            "__cell",
            "left",
        )
        chance = shiftrightunsigned(xxhash64(lit(seed), row_key()), 11) / float(2**53)
        copies = floor(zeroifnull("__rate") + chance).cast("int")
        drawn = rated.select(
            "*", posexplode(array_repeat(lit(0), copies)).alias("__epoch", "__copy")
        )
        results = {"sampling_rate": col("__rate"), "epoch": col("__epoch")}
        return drawn.withColumns(results).drop("__cell", "__rate", "__epoch", "__copy")


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: str,
    token_share: float,
    max_epochs: float = 1.0,
) -> Mixture:
    """Rates that draw `token_share` of all `tokens` in the wanted proportions, none above `max_epochs`.

    A value that has too few tokens for its target gives all it has, and the other values make up for it. The budget
    shrinks if the values with a weight cannot fill it. Targets that still cannot hold together are logged, and show in
    `gap`. Null and negative token counts are 0; a cell without tokens is not drawn from. An empty corpus gives no
    rates.
    """
    if not marginals or token_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "A mixture needs a marginal, and a token share and a number of epochs above 0"
        )
    counted = F.sum(greatest(col(tokens), lit(0))).cast("double").alias("tokens")
    with ScratchSpace() as scratch:
        cells = scratch.store(
            docs.groupBy(_cell_key(marginals).alias("cell"))
            .agg(counted)
            .filter("tokens > 0")
        )
        budget, targets = _compute_targets(
            cells, marginals, token_share, max_epochs, scratch
        )
        rake = _rake_in_memory if fits_broadcast(cells) else _rake_distributed
        factors, missed = rake(
            cells, targets, len(marginals), max_epochs, TOLERANCE * budget, scratch
        )
        rates = factors.select(
            col("cell").alias("__cell"),
            least("factor", lit(max_epochs)).alias("__rate"),
        )
        mixture = Mixture(
            marginals, materialize(rates), budget, missed / budget if budget else 0.0
        )
    if mixture.gap > TOLERANCE:
        logger.warning(
            "The targets cannot all be met: one column is off by %.2f%% of the tokens",
            100 * mixture.gap,
        )
    return mixture


def _encode_category(value: Column) -> Column:
    return coalesce(concat(lit("="), value.cast("string")), lit("null"))


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return array(*[_encode_category(col(marginal.column)) for marginal in marginals])


def _sum_marginals(cells: DataFrame, **amounts: Column) -> DataFrame:
    """`axis`, `value` and the sum of each amount over the cells with that value."""
    spread = cells.select(posexplode("cell").alias("axis", "value"), "*")
    return spread.groupBy("axis", "value").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )


def _compute_targets(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    max_epochs: float,
    scratch: ScratchSpace,
) -> tuple[float, DataFrame]:
    """The budget, and the `target` of each `axis` and `value`: its weight times the axis's level, or all it has."""
    weights = array(
        *[marginal.weight(col("value"), col("tokens")) for marginal in marginals]
    )
    values = scratch.store(
        _sum_marginals(cells, tokens=col("tokens")).withColumn(
            "weight", weights[col("axis")]
        )
    )
    supply = when(col("weight") > 0, col("tokens") * max_epochs).otherwise(0.0)
    levels, n_exhausted = [0.0] * len(marginals), -1
    # Each raise of the levels may exhaust more values, whose shortfall calls for another.
    while True:
        wanted = col("weight") * lit(levels)[col("axis")]
        is_exhausted = wanted >= supply
        axes = (
            values.groupBy("axis")
            .agg(
                least(F.sum("tokens") * token_share, F.sum(supply)).alias("budget"),
                count_if(is_exhausted).alias("n_exhausted"),
                F.sum(when(is_exhausted, supply).otherwise(0.0)).alias("given"),
                F.sum(when(~is_exhausted, col("weight"))).alias("open_weight"),
            )
            .collect()
        )
        budget = min((axis.budget for axis in axes), default=0.0)
        n_before = n_exhausted
        n_exhausted = sum(axis.n_exhausted for axis in axes)
        if n_exhausted == n_before:
            return budget, values.select(
                "axis", "value", least(wanted, supply).alias("target")
            )
        for axis in axes:
            if axis.open_weight:
                levels[axis.axis] = max(
                    (budget - axis.given) / axis.open_weight, levels[axis.axis]
                )


def _rake_distributed(
    cells: DataFrame,
    targets: DataFrame,
    n_axes: int,
    max_epochs: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, float]:
    """Each cell's `factor`, which is its rate before the cap, and the tokens by which the worst axis is off.

    Only the cells below the cap can make up a shortfall, so a raise is measured against their tokens alone.
    """
    drawn = col("tokens") * least("factor", lit(max_epochs))
    amounts = {"tokens": drawn, "uncapped": when(col("factor") < max_epochs, drawn)}
    step = expr(
        "1 + zeroifnull(try_divide(target - tokens, IF(target > tokens, uncapped, tokens))) AS step"
    )
    cells = cells.withColumn("factor", lit(max_epochs / 2))
    for _ in range(MAX_ITERATIONS):
        for axis in range(n_axes):
            reached = (
                _sum_marginals(cells, **amounts)
                .filter(col("axis") == axis)
                .join(targets, ["axis", "value"])
            )
            steps = scratch.store(reached.select("value", step))
            stepped = join_lookup(
                cells.withColumn("value", col("cell")[axis]), steps, "value"
            )
            factor = least(col("factor") * col("step"), lit(_MAX_FACTOR))
            cells = scratch.store(
                stepped.select("cell", "tokens", factor.alias("factor")),
                replacing=cells,
            )
            scratch.free(steps)
        reached = _sum_marginals(cells, tokens=drawn).join(targets, ["axis", "value"])
        off = (
            reached.groupBy("axis")
            .agg(F.sum(F.abs(col("tokens") - col("target"))))
            .collect()
        )
        if (missed := max((tokens for _, tokens in off), default=0.0)) <= tolerance:
            break
    return cells, missed


def _rake_in_memory(
    cells: DataFrame,
    targets: DataFrame,
    n_axes: int,
    max_epochs: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, float]:
    """The same steps as `_rake_on_cluster` without a job for each, for cells that are known to be few."""
    numbered = cells
    for axis in range(n_axes):
        own = targets.filter(col("axis") == axis).select(
            "value", col("target").alias(f"target_{axis}")
        )
        numbered = join_lookup(
            numbered.withColumn("value", col("cell")[axis]), own, "value"
        )
        numbered = numbered.withColumnRenamed("value", f"value_{axis}")
    table = numbered.toArrow().sort_by(
        [(f"value_{axis}", "ascending") for axis in range(n_axes)]
    )
    tokens, factors = table["tokens"].to_numpy(), np.full(len(table), max_epochs / 2)
    values = [
        table[f"value_{axis}"].combine_chunks().dictionary_encode().indices.to_numpy()
        for axis in range(n_axes)
    ]
    wanted = [table[f"target_{axis}"].to_numpy() for axis in range(n_axes)]

    def reached(axis: int, among: np.ndarray | bool = True) -> np.ndarray:
        return np.bincount(
            values[axis], tokens * np.minimum(factors, max_epochs) * among
        )[values[axis]]

    def off(axis: int) -> float:
        return float(
            (
                abs(reached(axis) - wanted[axis])
                / np.bincount(values[axis])[values[axis]]
            ).sum()
        )

    for _ in range(MAX_ITERATIONS):
        for axis in range(n_axes):
            lacking = wanted[axis] - reached(axis)
            movable = np.where(
                lacking > 0, reached(axis, factors < max_epochs), reached(axis)
            )
            steps = 1 + np.divide(
                lacking, movable, out=np.zeros(len(table)), where=movable > 0
            )
            factors = np.minimum(factors * steps, _MAX_FACTOR)
        if (missed := max(map(off, range(n_axes)))) <= tolerance:
            break
    return (
        cells.sparkSession.createDataFrame(
            table.select(["cell"]).append_column("factor", [factors])
        ),
        missed,
    )
