"""Group near-duplicate documents with an exact search over their SimHash fingerprints (Charikar, STOC 2002).

Identical fingerprints are aggregated, so any number of duplicates becomes a single point. The top levels of each
vantage-point tree form a routing tree that partitions the points into shards. Each point is a *member* of one shard,
and points near a boundary are replicated to the adjacent shard as *probes* (the `residents` and `visitors` columns).
A task builds the rest of the tree for one shard and emits at most one edge per point rather than all pairs.

The routing tree is fitted on a bounded sample, which affects only shard balance. A dense cluster of near-duplicates is
spread over as many shards as it needs, and a shard with too many probes is salted across several tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lower,
    lpad,
    pmod,
    size,
    xxhash64,
)

from logsmelt.llm.batches import (
    Words,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    slice_batches,
)
from logsmelt.llm.rows import (
    ROW_KEY,
    bounded_sample,
    keeping_columns,
    make_arrow_udf,
    row_key,
    with_row_key,
)
from logsmelt.llm.vantage import Split, route_to_leaves, build_forest
from logsmelt.operators.components import connected_components
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHINGLE_SEED = 42
POINTS_PER_SHARD = 250_000

_SAMPLE_PER_SHARD, _MAX_SAMPLE = 64, 4_000_000
# Approximate number of probes a task handles per member of a full shard.
_PROBES_PER_MEMBER = 2
_ROUTING_BUFFER_BATCHES = 200
_ROUTED_SCHEMA = "tree int, shard int, residents array<long>, visitors array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the minimum id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance `max_distance`. A fingerprint bit is set
    if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased word shingles. A text shorter than
    a shingle is treated as one shingle. Null and blank texts have fingerprint zero and are linked like any other.

    Duplicate rows are preserved. Rows with a null id are also linked, but never supply the `component_id`, which is
    null if all ids in the component are null. Other columns are ignored.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        col(ROW_KEY)["doc_id"].alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


@keeping_columns
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `near_duplicate_groups` group, preserving all columns."""
    canonical_keys = _with_canonical_keys(docs, shingle_words, max_distance).filter(
        col(ROW_KEY) == col("keeper")
    )
    deduplicated = with_row_key(docs).dropDuplicates([ROW_KEY])
    return deduplicated.join(
        canonical_keys.select(ROW_KEY).distinct(), ROW_KEY, "left_semi"
    ).drop(ROW_KEY)


def link_fingerprints(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_trees: int = 2,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Return edges (`left`, `right`) that yield the same connected components as all pairs within `max_distance`.

    `points` must be materialized and contain distinct `fingerprint` values.
    """
    if max_distance < 0 or not 1 <= n_trees <= 64:
        raise ValueError(
            f"Cannot search within {max_distance} bits with {n_trees} trees"
        )
    sc = points.sparkSession.sparkContext
    trees = build_forest(max_distance, n_trees)
    points, n_points = points.select("fingerprint"), points.count()
    n_shards = max(math.ceil(n_points / points_per_shard), sc.defaultParallelism)
    sample = (
        bounded_sample(points, n_points, min(n_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE))
        .toArrow()[0]
        .to_numpy()
    )
    routing_trees = sc.broadcast(
        [
            _serialize_routing_tree(tree.fit_top(sample.view(np.uint64), n_shards))
            for tree in trees
        ]
    )

    def find_edges(group: pa.Table) -> pa.Table:
        members, probes = (
            pc.list_flatten(group[name]).to_numpy()
            for name in ("residents", "visitors")
        )
        fingerprints = np.concatenate([members, probes])
        roots = fingerprints[
            trees[group["tree"][0].as_py()].link(
                fingerprints.view(np.uint64), len(members)
            )
        ]
        return pa.table({"left": roots, "right": fingerprints}).filter(
            roots != fingerprints
        )

    with ScratchSpace() as scratch:
        routed = scratch.store(
            points.mapInArrow(partial(_route_to_shards, routing_trees), _ROUTED_SCHEMA)
        )
        n_salts = (
            floor(F.sum(size("visitors")) / (_PROBES_PER_MEMBER * points_per_shard)) + 1
        )
        salted = _salt_skewed_shards(
            routed,
            scratch.store(routed.groupBy("tree", "shard").agg(n_salts.alias("n_lots"))),
        )
        # Shards are small in bytes but compute-heavy, so derive the partition count from the number of shards.
        salted = salted.repartition(n_trees * n_shards, "tree", "shard", "lot").groupBy(
            "tree", "shard", "lot"
        )
        return materialize(salted.applyInArrow(find_edges, "left long, right long"))


def _salt_skewed_shards(routed: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Distribute a skewed shard's probes across `n_lots` salt buckets, replicating its members to every bucket."""
    salt = explode(expr("sequence(0, n_lots - 1)"))
    probe_salt = pmod(xxhash64("visitors"), "n_lots")
    salted = (
        join_lookup(routed, salt_counts, ["tree", "shard"])
        .withColumn("own_lot", probe_salt)
        .withColumn("lot", salt)
    )
    return salted.selectExpr(
        "tree",
        "shard",
        "lot",
        "residents",
        "IF(lot = own_lot, visitors, array()) AS visitors",
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and canonical key (`keeper`), the minimum key in its group."""
    if shingle_words < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle_words}")
    fingerprints = materialize(
        docs.select(
            row_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    with ScratchSpace() as scratch:
        points = fingerprints.groupBy("fingerprint").agg(
            F.min(ROW_KEY).alias("first"), count("*").alias("n")
        )
        points = scratch.store(points)
        components = connected_components(link_fingerprints(points, max_distance))
        duplicates = points.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        duplicates = duplicates.filter("n > 1 OR component IS NOT NULL")
        duplicates = scratch.store(
            duplicates.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_keys = scratch.store(
            duplicates.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        canonical_keys = materialize(
            join_lookup(duplicates, canonical_keys, "component").select(
                "fingerprint", "keeper"
            )
        )
    return join_lookup(fingerprints, canonical_keys, "fingerprint", "left").withColumn(
        "keeper", coalesce("keeper", ROW_KEY)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer."""
    return make_arrow_udf("long", _compute_fingerprints, shingle_words)(text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": texts})])
    return pa.array(
        np.concatenate(
            [_compute_simhash(batch["text"], shingle_words) for batch in batches]
        )
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    rows = offsets_to_group_ids(sizes_to_offsets(n_shingles))
    sizes = np.minimum(words.counts, shingle_words)[rows]
    tokens = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], n_shingles), sizes)
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), tokens),
        pa.scalar(b" ", tokens.type),
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(SHINGLE_SEED),
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)

    # Building per-text byte histograms takes an eighth of the work of counting individual bits.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    histograms = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hash_bytes.T
    ]
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _serialize_routing_tree(top: dict) -> dict[int, tuple | int]:
    """Convert a routing tree to built-in types, mapping internal nodes to split tuples and leaves to shard ids."""
    return {
        node: shard_id if split is None else tuple(split)
        for shard_id, (node, split) in enumerate(top.items())
    }


def _route_to_shards(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _ROUTING_BUFFER_BATCHES)):
        points = pa.concat_batches(buffered)["fingerprint"].to_numpy()
        for tree_id, tree in enumerate(tops.value):
            for node, *index_arrays in route_to_leaves(
                points.view(np.uint64), len(points), partial(_get_fitted_split, tree)
            ):
                key_columns = [
                    pa.array([value], pa.int32()) for value in (tree_id, tree[node])
                ]
                point_lists = [
                    pa.ListArray.from_arrays([0, len(indices)], points[indices])
                    for indices in index_arrays
                ]
                yield pa.record_batch(
                    [*key_columns, *point_lists],
                    ["tree", "shard", "residents", "visitors"],
                )


def _get_fitted_split(
    top: dict[int, tuple | int], node: int, _: np.ndarray
) -> Split | None:
    return Split(*top[node]) if isinstance(top[node], tuple) else None
