"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

# Number of Arrow batches of edges that a task buffers and contracts together.
_BUFFER_BATCHES = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` (`left`, `right`) with its `component`, the smallest node it is connected to.

    Each iteration relabels every node with the lowest-hashed node in its neighbourhood and drops self-loops. This
    removes a constant fraction of nodes on average, so even a long chain converges in O(log n) iterations, each on a
    smaller graph. `edges` is read more than once and should be cheap to read.
    """
    with ScratchSpace() as scratch:
        mappings = []
        for seed in count():
            mappings.append(
                representatives := scratch.store(_find_representatives(edges, seed))
            )
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "left", representatives), "right", representatives
            )
            edges = scratch.store(
                relabelled.filter(col("left") != col("right")).distinct(),
                replacing=edges,
            )
            if edges.isEmpty():
                break
        labels = mappings.pop()
        while mappings:
            labels = scratch.store(
                _relabel_nodes(mappings.pop(), "leader", labels), replacing=labels
            )
        component_ids = scratch.store(
            labels.groupBy("leader").agg(F.min("node").alias("component"))
        )
        return materialize(
            join_lookup(labels, component_ids, "leader").select("node", "component")
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within a task. Both `labels` and the result map each index to the smallest index in its set."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["left"].dataType.simpleString()
    hashed = edges.select(
        "left",
        "right",
        *[xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")],
    )
    return (
        hashed.mapInArrow(
            _find_local_representatives,
            f"node {node_type}, priority long, leader {node_type}",
        )
        .groupBy("node")
        .agg(F.min(struct("priority", "leader"))["leader"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("new_name")
    )
    joined = join_lookup(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hashed node reachable through the buffered edges, as a map-side optimisation."""
    while buffer := list(islice(batches, _BUFFER_BATCHES)):
        columns = pa.concat_batches(buffer).columns
        endpoints = pa.concat_arrays(columns[:2]).dictionary_encode()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[endpoints.indices.to_numpy()] = pa.concat_arrays(
            columns[2:]
        ).to_numpy()
        priority_order = np.argsort(priorities)
        left, right = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(
            2, -1
        )
        roots = priority_order[merge_labels(np.arange(len(priorities)), left, right)]
        nodes = endpoints.dictionary
        yield pa.record_batch(
            {
                "node": nodes.take(priority_order),
                "priority": priorities[roots],
                "leader": nodes.take(roots),
            }
        )
