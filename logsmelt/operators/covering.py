"""Similarity join keys for sets with only frequent items. Similar sets always share a key; other sets rarely do.

Each key hashes a set's items within one sample of all items. The samples form a covering family (Pagh, SODA 2016):

* Items are hashed into enough parts that, by the pigeonhole principle, two similar sets differ by fewer than `depth`
  items in at least one part.
* Each item is also hashed to a `depth`-bit vector. Each non-zero `depth`-bit mask samples the items in a part whose
  vectors share an odd number of set bits with it.
* Fewer than `depth` vectors cannot span the space, so at least one mask excludes all differing items.

A greater depth produces more keys but larger samples, which reduces false positives.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    sequence,
    struct,
)

from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import ScratchSpace

_SIZE_CLASSES_PER_DOUBLING = 3
_MIN_DEPTH, _MAX_DEPTH = 6, 12


def covering_keys(
    members: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return `set_id`, `key` and `in_own_class` for `sets` (`set_id`, `size`), which must be stored and non-empty.

    `members` (`set_id`, `item`) holds each set's distinct items. If two sets have a Jaccard similarity of at least
    `threshold`, they share a key that is flagged `in_own_class` for the larger set. For equal sizes, this holds in both
    directions. Most keys occur only once and are dropped. The result is stored in `scratch`.
    """
    parts = scratch.store(
        _compute_part_checksums(members, sets, _build_size_classes(sets, threshold))
    )
    # A sample's checksum is linear in its mask, so it is the XOR of the single-bit mask checksums.
    checksum_sql = " ^ ".join(
        f"IF(getbit(mask, {bit}) = 1, checksum_{bit}, 0L)" for bit in range(_MAX_DEPTH)
    )
    keys = parts.withColumn("mask", explode(sequence(lit(1), "masks"))).selectExpr(
        "set_id",
        f"xxhash64(largest, part, mask, {checksum_sql}) AS key",
        "in_own_class",
    )
    shared_keys = scratch.store(
        keys.groupBy("key").count().filter("count > 1").drop("count")
    )
    return scratch.store(
        join_lookup(keys, shared_keys, "key", "left_semi").select(*keys.columns)
    )


def _compute_part_checksums(
    members: DataFrame, sets: DataFrame, size_classes: Column
) -> DataFrame:
    """Compute one checksum per bit, over the items with that bit set, for each set, candidate size class and part."""

    def assign_size_classes(df: DataFrame) -> DataFrame:
        candidates = df.select("*", inline(size_classes)).filter(
            "size BETWEEN least_partner AND largest"
        )
        return candidates.withColumn("in_own_class", col("size") >= col("smallest"))

    sizes = sets.select("set_id", "size")
    hashed = assign_size_classes(
        join_lookup(members.select("set_id", "item"), sizes, "set_id")
    ).selectExpr(
        "*",
        "pmod(xxhash64('part', item), parts) AS part",
        "pmod(xxhash64('vector', item), masks) + 1 AS vector",
    )
    # Add a placeholder for every part, since two sets also match on a part that is empty in both.
    placeholders = assign_size_classes(sizes).selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part", "0L AS vector"
    )
    checksums = [
        expr(
            f"bit_xor(IF(getbit(vector, {bit}) = 1, xxhash64(item), 0L)) AS checksum_{bit}"
        )
        for bit in range(_MAX_DEPTH)
    ]
    combined = hashed.unionByName(placeholders, allowMissingColumns=True)
    return combined.groupBy("set_id", "in_own_class", "largest", "masks", "part").agg(
        *checksums
    )


def _build_size_classes(sets: DataFrame, threshold: Fraction) -> Column:
    """Build an array of the observed size ranges with their part and mask counts.

    Ranges grow geometrically, so there are fewer than 200. The mask count scales with the square root of the number of
    sets, which balances the number of keys against false positives.
    """
    by_size = sets.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
    ranges = by_size.agg(
        F.min("size"), F.max("size"), count("*").alias("sets")
    ).collect()
    depth = min(
        max(math.ceil(math.log2(sum(row.sets for row in ranges)) / 2) + 2, _MIN_DEPTH),
        _MAX_DEPTH,
    )
    size_classes = []
    for _, min_size, max_size, _ in ranges:
        max_distance = math.floor(2 * max_size * (1 - threshold) / (1 + threshold))
        num_parts = max_distance // depth + 1
        fields = {
            "smallest": min_size,
            "largest": max_size,
            "least_partner": math.ceil(min_size * threshold),
            "parts": num_parts,
            "masks": 2 ** (max_distance // num_parts + 1) - 1,
        }
        size_classes.append(
            struct(
                *[lit(value).cast("long").alias(name) for name, value in fields.items()]
            )
        )
    return array(*size_classes)
