"""Group sets by exact Jaccard similarity.

Exact duplicates are removed first. The following optimizations reduce the cost of comparing the remaining sets.

* Prefix filtering (Xiao et al., WWW 2008): two similar sets must share one of their rarest items, so only those items,
  the *probe* prefix, are joined. An item that occurs in nearly every set rarely appears in a probe.
* Probes are slightly longer than prefix filtering requires. Sets that share a rare item by chance then have too few
  matches to be similar, and are pruned before their full contents are compared.
* Only connected components are needed, not every edge. Sets are processed in rounds of increasing size, and sets that
  are already connected are never paired. A cluster of near-duplicates is connected by its first few members and needs
  no further comparisons.
* A set with frequent items also has a bitmap *signature*: items are hashed into buckets, and each bucket contributes
  one bit, the parity of its item count. By the pigeonhole principle, the Hamming distance between two signatures is a
  lower bound on the size of the sets' symmetric difference (Sandes et al., 2020). The join uses this bound to filter
  out dissimilar pairs.
* An item is a *hot key* if joining on it would still produce too many cross-group pairs. The sets that contain it are
  joined on the keys from `logsmelt.operators.covering` instead, each of which represents many items.
* Keys that remain skewed are salted: their sets are split into tiles, and each pair of tiles is a separate join key.

No exact method is linear for many dissimilar sets that consist only of frequent items. Here the number of keys per set
grows with the number of such sets, and a small fraction of pairs still collides by chance; that fraction increases
with set size.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from logsmelt.operators.components import connected_components
from logsmelt.operators.covering import covering_keys
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace, materialize

# Items of similar frequency are spread over this many rarity classes.
_N_SLICES = 16
# A probe is extended by this fraction of its set, but only with items that occur in at most this many sets.
_SPARE_SHARE = Fraction(1, 10)
_SPARE_MAX_HOLDERS = 16
# The number of sets processed grows by this factor each round.
_ROUND_GROWTH_FACTOR = 16
# Number of 64-bit words per signature. A signature distinguishes sets with up to about as many items as it has bits.
_SIGNATURE_WORDS = 16

# Approximate number of sets per tile of a join key.
TILE_SETS = 256
# An item is a hot key if joining on it would compare more than this many pairs per set that contains it.
CROWDED_PAIRS = 24

# Join on the item and on whether the larger set is due this round, so pairs deferred to later rounds are not scanned.
_JOIN_KEY = ["item", "is_due"]
# The two join inputs, keyed by the set's role in a pair: `smaller` or `larger`.
_JoinSides = dict[str, DataFrame]


def group_by_jaccard_similarity(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `set_id`, `size` and `group_id` for each set in `members` (`set_id`, `item`; duplicates allowed).

    Two sets are linked if intersection / union is at least `threshold`. Each group is a connected component,
    identified by its smallest `set_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    with ScratchSpace() as scratch:
        members = scratch.store(members.distinct())
        duplicates = scratch.store(_find_exact_duplicates(members, scratch))
        ranked = _with_rarity(
            join_lookup(members, duplicates, "set_id", "left_anti"), scratch
        )
        groups = _link_sets(ranked, threshold, scratch)
        duplicate_groups = join_lookup(
            duplicates, groups.withColumnRenamed("set_id", "original"), "original"
        )
        return materialize(groups.unionByName(duplicate_groups.drop("original")))


def _find_exact_duplicates(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `set_id` and `original` for each set whose size and 128-bit checksum match a set with a smaller id."""
    checksums = [bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)]
    fingerprints = members.groupBy("set_id").agg(
        array(F.count("*"), *checksums).alias("content")
    )
    originals = fingerprints.groupBy("content").agg(
        F.min("set_id").alias("original"), F.count("*").alias("sets")
    )
    duplicated = scratch.store(originals.filter("sets > 1").drop("sets"))
    return (
        join_lookup(fingerprints, duplicated, "content")
        .filter("set_id != original")
        .drop("content")
    )


def _link_sets(
    members: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Merge similar sets, starting from singleton groups. Each round compares its due sets with all pending sets."""
    shared = scratch.store(members.filter("holders > 1").drop("holders"))
    sets = scratch.store(
        _plan_probes(members, threshold).withColumn("group_id", col("set_id"))
    )

    num_rounds = math.ceil(
        math.log(sets.agg(F.max("crowd")).first()[0] or 1, _ROUND_GROWTH_FACTOR)
    )
    for round_index in range(num_rounds):
        with ScratchSpace() as round_scratch:
            pending = sets.filter(_assign_round(num_rounds) >= round_index).withColumn(
                "is_due", _assign_round(num_rounds) == round_index
            )
            candidates = round_scratch.store(
                _select_candidate_pairs(
                    _find_all_key_matches(shared, pending, threshold, round_scratch),
                    threshold,
                )
            )
            if not candidates.isEmpty():
                edges = round_scratch.store(_verify(candidates, shared, threshold))
                sets = scratch.store(_merge_groups(sets, edges), replacing=sets)
    return sets.select("set_id", "size", "group_id")


def _merge_groups(sets: DataFrame, edges: DataFrame) -> DataFrame:
    merged = join_lookup(
        sets,
        connected_components(edges).withColumnRenamed("node", "group_id"),
        "group_id",
        "left",
    )
    return merged.withColumn("group_id", coalesce("component", "group_id")).drop(
        "component"
    )


def _with_rarity(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add `holders`, the number of sets containing the item, and `rarity`, a class that orders items rarest first.

    There are at most a few thousand classes, so a probe can be chosen from class counts without sorting its set.
    """
    frequencies = scratch.store(
        members.groupBy("item").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    rarity = floor(log2("holders") * 4) * _N_SLICES + pmod(
        F.hash("item"), lit(_N_SLICES)
    )
    return (
        join_lookup(members, frequencies, "item", "left")
        .fillna(1, "holders")
        .withColumn("rarity", rarity)
    )


def _meets_ratio(count: Column, min_ratio: Fraction, whole: Column) -> Column:
    return count * min_ratio.denominator >= whole * min_ratio.numerator


def _plan_probes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's `size` and its probes for both roles in a pair, `as_smaller` and `as_larger`. A probe records
    its last rarity class and the number of items it excludes. `crowd` is the highest item frequency in the
    `as_smaller` probe. Only sets with a frequent item get a `signature`."""
    words = [f"word_{i}" for i in range(_SIGNATURE_WORDS)]
    parities = [
        f"bit_xor(IF(part div 64 = {i}, shiftleft(1L, part), 0L)) AS {word}"
        for i, word in enumerate(words)
    ]
    class_stats = (
        members.withColumn(
            "part", pmod(xxhash64("item"), lit(64 * _SIGNATURE_WORDS)).cast("int")
        )
        .groupBy("set_id", "rarity")
        .agg(
            F.count("*").alias("items"),
            F.max("holders").alias("holders"),
            *map(expr, parities),
        )
    )
    rarity_window = Window.partitionBy("set_id").orderBy(desc("rarity"))
    set_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = class_stats.withColumns(
        {
            "remaining": F.sum("items").over(rarity_window),
            "size": F.sum("items").over(set_window),
            "shared": F.sum(when(col("holders") > 1, col("items"))).over(set_window),
        }
    )
    remaining = col("remaining")
    size = col("size")

    def is_in_probe(min_overlap: Fraction) -> Column:
        in_extension = _meets_ratio(remaining, min_overlap - _SPARE_SHARE, size) & (
            col("holders") <= _SPARE_MAX_HOLDERS
        )
        return _meets_ratio(col("shared"), min_overlap, size) & (
            _meets_ratio(remaining, min_overlap, size) | in_extension
        )

    def build_probe(min_overlap: Fraction) -> Column:
        last_class = struct(
            col("rarity").alias("last_rarity"),
            (remaining - col("items")).alias("left_out"),
        )
        return F.max(when(is_in_probe(min_overlap), last_class))

    # Minimum fraction of its items that a set must share with a set of equal or greater size.
    smaller_min_overlap = 2 * threshold / (1 + threshold)
    return cumulative_counts.groupBy("set_id", "size").agg(
        build_probe(smaller_min_overlap).alias("as_smaller"),
        build_probe(threshold).alias("as_larger"),
        F.max(when(is_in_probe(smaller_min_overlap), col("holders"))).alias("crowd"),
        when(F.max("holders") > _SPARE_MAX_HOLDERS, array(*map(bit_xor, words))).alias(
            "signature"
        ),
    )


def _assign_round(num_rounds: int) -> Column:
    """Hash each set to a round: most to the last, about one in `_ROUND_GROWTH_FACTOR` to the previous, and so on."""
    uniform = (F.hash("set_id").cast("long") + 2**31 + 1) / 2**32
    return greatest(
        num_rounds - 1 + ceil(log(float(_ROUND_GROWTH_FACTOR), uniform)), lit(0)
    )


def _is_similar(intersection_size: Column, threshold: Fraction) -> Column:
    return _meets_ratio(
        intersection_size, threshold, col("both_sizes") - intersection_size
    )


def _find_all_key_matches(
    shared: DataFrame, pending: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Match sets on shared probe items. Sets with hot keys are matched on covering keys and flagged `in_crowd`."""
    pending_items = join_lookup(shared, pending, "set_id")
    probes = _build_join_sides(
        *[
            pending_items.filter(f"rarity <= as_{role}.last_rarity")
            for role in ("smaller", "larger")
        ]
    )
    item_keys = scratch.store(_find_cross_group_keys(probes))
    if (hot_keys := item_keys.filter("is_crowded")).isEmpty():
        return _meetings(probes, item_keys, threshold).withColumn(
            "in_crowd", lit(False)
        )

    smaller, larger = (
        side.select(*_JOIN_KEY, f"{role}.set_id") for role, side in probes.items()
    )
    set_keys = smaller.union(larger)
    hot_set_ids = (
        join_lookup(set_keys, hot_keys, _JOIN_KEY, "left_semi")
        .select("set_id")
        .distinct()
    )
    hot_sets = scratch.store(pending.join(hot_set_ids, "set_id", "left_semi"))
    # Covering keys find every edge among `hot_sets`, so an item is only needed if some other set contains it.
    other_set_keys = (
        join_lookup(set_keys, hot_sets, "set_id", "left_anti")
        .select(_JOIN_KEY)
        .distinct()
    )
    item_matches = _meetings(
        probes,
        scratch.store(item_keys.join(other_set_keys, _JOIN_KEY, "left_semi")),
        threshold,
    )
    keys = covering_keys(shared, hot_sets, threshold, scratch).withColumnRenamed(
        "key", "item"
    )
    keyed_sets = join_lookup(keys, hot_sets, "set_id")
    covering_sides = _build_join_sides(keyed_sets, keyed_sets.filter("in_own_class"))
    covering_matches = _meetings(
        covering_sides, scratch.store(_find_cross_group_keys(covering_sides)), threshold
    )
    return item_matches.withColumn("in_crowd", lit(False)).union(
        covering_matches.withColumn("in_crowd", lit(True))
    )


def _build_join_sides(smaller: DataFrame, larger: DataFrame) -> _JoinSides:
    """Build join inputs from (set, item) rows. Due smaller sets match all larger sets; others match only due ones."""

    def build_side(df: DataFrame, role: str) -> DataFrame:
        set_struct = struct(
            "size", "set_id", "group_id", "signature", f"as_{role}.*"
        ).alias(role)
        return df.select(*_JOIN_KEY, "group_id", set_struct)

    due_flags = explode(expr("IF(is_due, array(true, false), array(true))"))
    return {
        "smaller": build_side(smaller, "smaller").withColumn("is_due", due_flags),
        "larger": build_side(larger, "larger"),
    }


def _find_cross_group_keys(sides: _JoinSides) -> DataFrame:
    """Return the join keys that span groups, with their `pairs` count, tile counts and hot-key flag `is_crowded`."""
    combined = sides["smaller"].unionByName(sides["larger"], allowMissingColumns=True)
    group_counts = combined.groupBy(*_JOIN_KEY, "group_id").agg(
        *[F.count(role).alias(role) for role in sides]
    )
    pair_count = expr("sum(smaller) * sum(larger) - sum(smaller * larger)")
    keys = group_counts.groupBy(_JOIN_KEY).agg(
        pair_count.alias("pairs"),
        *[ceil(F.sum(role) / TILE_SETS).alias(f"{role}_tiles") for role in sides],
        (pair_count > expr("sum(smaller + larger)") * CROWDED_PAIRS).alias(
            "is_crowded"
        ),
    )
    return keys.filter("pairs > 0")


def _meetings(sides: _JoinSides, keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Return potentially similar (`smaller`, `larger`) pairs, once for each of the materialized `keys` they share.

    The two sets belong to different groups, and at least one is due. Each set is joined to the groups that have its
    key before their members are exploded, so the join never enumerates pairs within a group.
    """

    def assign_tiles(role: str, other_role: str) -> DataFrame:
        return join_lookup(sides[role], keys, _JOIN_KEY).selectExpr(
            *_JOIN_KEY,
            role,
            f"pmod(xxhash64({role}.set_id), {role}_tiles) AS {role}_tile",
            f"explode(sequence(0L, {other_role}_tiles - 1)) AS {other_role}_tile",
        )

    salted_key = [*_JOIN_KEY, "smaller_tile", "larger_tile"]
    groups = assign_tiles("larger", "smaller").groupBy(*salted_key, "larger.group_id")
    groups = groups.agg(collect_list("larger").alias("members"))
    candidates = F.filter(
        "members", lambda larger: _may_be_similar(col("smaller"), larger, threshold)
    )
    joined = (
        assign_tiles("smaller", "larger")
        .join(groups, salted_key)
        .filter("smaller.group_id != group_id")
    )
    return joined.filter(F.size(candidates) > 0).select(
        "smaller", explode(candidates).alias("larger")
    )


def _may_be_similar(smaller: Column, larger: Column, threshold: Fraction) -> Column:
    xor_words = [
        smaller["signature"][i].bitwiseXOR(larger["signature"][i])
        for i in range(_SIGNATURE_WORDS)
    ]
    min_distance = greatest(
        sum(map(bit_count, xor_words)), larger["size"] - smaller["size"]
    )
    total_size = smaller["size"] + larger["size"]
    smaller_key, larger_key = (
        struct(side["size"].alias("size"), side["set_id"].alias("id"))
        for side in (smaller, larger)
    )
    return (smaller_key < larger_key) & _meets_ratio(
        total_size - min_distance, threshold, total_size + min_distance
    )


def _select_candidate_pairs(matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Select pairs with enough probe overlap, plus covering-key matches, whose `seen` count is incomplete."""
    # Any other shared item must come after the probe that ends first.
    max_unseen = expr(
        "IF(smaller.last_rarity <= larger.last_rarity, smaller.left_out, larger.left_out)"
    )
    return (
        matches.groupBy(
            col("smaller.set_id").alias("left"),
            col("larger.set_id").alias("right"),
            col("smaller.group_id").alias("left_group"),
            col("larger.group_id").alias("right_group"),
            (col("smaller.size") + col("larger.size")).alias("both_sizes"),
            max_unseen.alias("unseen"),
        )
        .agg(
            count_if(~col("in_crowd")).alias("seen"),
            bool_or("in_crowd").alias("in_crowd"),
        )
        .filter(col("in_crowd") | _is_similar(col("seen") + col("unseen"), threshold))
    )


def _verify(candidates: DataFrame, shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs linked by a similar candidate. Count the full intersection if the probes are inconclusive."""
    is_confirmed = _is_similar(col("seen"), threshold)
    group_cols = ["left_group", "right_group"]
    verified = (
        join_lookup(
            shared.select(col("set_id").alias("left"), "item"),
            candidates.filter(~is_confirmed),
            "left",
        )
        .join(shared.select(col("set_id").alias("right"), "item"), ["right", "item"])
        .groupBy("left", "right", "both_sizes", *group_cols)
        .agg(F.count("*").alias("common"))
        .filter(_is_similar(col("common"), threshold))
    )
    return (
        candidates.filter(is_confirmed)
        .select(*group_cols)
        .union(verified.select(*group_cols))
        .distinct()
        .toDF("left", "right")
    )
