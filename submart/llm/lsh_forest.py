"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005), using sorting instead of tries.

Each tree rotates the signatures by a different offset and sorts them, so entries with a common prefix are adjacent.
A bucket's prefix starts at the root depth and grows one label at a time until the bucket fits in a leaf. The candidate
pairs are:

- all pairs within a leaf;
- each entry and its successor in sort order, which shares the longest prefix with it;
- each member of an oversized bucket and the bucket's hub, the member with the greatest total depth in oversized
  buckets across all trees. Among many near-duplicates of a text, the hub is the closest to the original, and therefore
  the most likely match for an outlier.

Each entry therefore generates a bounded number of candidates, and oversized buckets are range-partitioned like any
other rows. Pairs in an oversized bucket that these candidates leave unresolved are resolved exactly by `crowds`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    xxhash64,
)

from submart.llm.arrays import run_lengths
from submart.llm.frames import lookup_join, map_partitions, record_batch, stored
from submart.llm.minhash import NUM_HASHES, LABEL_DTYPE, label_matrix

LEAF_SIZE = 16
MAX_EXTRA_LEVELS = 12
# Maximum probability that a pair exactly at the similarity threshold shares no root in any tree (a false negative).
MISS_PROBABILITY = 1e-5


def root_depth(threshold: float) -> int:
    """Return the longest root prefix length within `MISS_PROBABILITY`, e.g. 4 labels (32 trees) at similarity 0.75."""
    depths = [
        depth
        for depth in range(2, 17)
        if (1 - threshold**depth) ** (NUM_HASHES // depth) <= MISS_PROBABILITY
    ]
    return max(depths, default=1)


class LshForest(NamedTuple):
    """Candidate pairs and oversized buckets of an LSH forest.

    `candidates` holds the distinct (low, high) pairs, with `hub` set if one node is the other's hub. `crowds` maps each
    `node` to the `root` of every oversized bucket it belongs to.
    """

    candidates: DataFrame
    crowds: DataFrame


def build_forest(
    nodes: DataFrame, threshold: float, leaf_size: int = LEAF_SIZE
) -> LshForest:
    """Build an LSH forest from a DataFrame with `node` and `signature` columns."""
    depth, tree = root_depth(threshold), col("tree")
    ring = concat("signature", "signature")
    root_bytes = depth * LABEL_DTYPE.itemsize
    entries = nodes.select(
        "node",
        ring.alias("ring"),
        explode(lit(list(range(NUM_HASHES // depth)))).alias("tree"),
    )
    trees = entries.select(
        xxhash64(tree, substring("ring", tree * root_bytes + 1, root_bytes)).alias(
            "root"
        ),
        substring(
            "ring", (tree + 1) * root_bytes + 1, MAX_EXTRA_LEVELS * LABEL_DTYPE.itemsize
        ).alias("path"),
        F.hash(tree, "ring").alias("tie"),
        "node",
    )
    sorted_trees = (
        trees.repartitionByRange(*trees.columns)
        .sortWithinPartitions(*trees.columns)
        .drop("tie")
    )
    schema = "node long, partner long, root long, depth long"
    traversal = stored(
        map_partitions(
            sorted_trees, lambda batches: _traverse_trees(batches, leaf_size), schema
        )
    )

    oversized_buckets = traversal.filter(col("partner").isNull()).drop("partner")
    pairs = traversal.filter(col("partner").isNotNull()).select(
        "node", "partner", lit(False).alias("hub")
    )
    candidates = (
        pairs.unionByName(
            _pair_with_hubs(oversized_buckets).withColumn("hub", lit(True))
        )
        .filter(col("node") != col("partner"))
        .groupBy(
            least("node", "partner").alias("low"),
            greatest("node", "partner").alias("high"),
        )
        .agg(F.max("hub").alias("hub"))
    )
    return LshForest(stored(candidates), oversized_buckets.select("node", "root"))


def _pair_with_hubs(oversized_buckets: DataFrame) -> DataFrame:
    centrality = oversized_buckets.groupBy("node").agg(
        F.sum("depth").alias("centrality")
    )
    hub = F.max(struct("centrality", "node"))["node"].alias("partner")
    hubs = stored(oversized_buckets.join(centrality, "node").groupBy("root").agg(hub))
    return lookup_join(oversized_buckets, hubs, "root", ["node"], "inner").select(
        "node", "partner"
    )


def _traverse_trees(
    batches: Iterator[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each `node` with either a candidate `partner`, or its oversized bucket's `root` and its leaf `depth`."""
    overlap = []
    for new_batch in batches:
        batch = pa.concat_batches([*overlap, new_batch])
        overlap = [batch[-leaf_size:]]
        new_start = len(batch) - len(new_batch)
        nodes = batch["node"].to_numpy()
        roots = batch["root"].to_numpy()
        paths = label_matrix(batch["path"])
        # Longest common prefix (LCP) of adjacent entries, counting the root as one level.
        lcp = (roots[1:] == roots[:-1]) * (
            1 + np.logical_and.accumulate(paths[1:] == paths[:-1], 1).sum(1)
        )

        depths = np.ones(len(batch), np.int64)
        for level in range(1, MAX_EXTRA_LEVELS + 2):
            sizes = run_lengths(np.append(True, lcp < level))
            if sizes.max() <= leaf_size:
                break
            depths += np.repeat(sizes > leaf_size, sizes)
        oversized = new_start + np.flatnonzero(depths[new_start:] > 1)
        null_partners = pa.nulls(len(oversized), pa.int64())
        yield record_batch(
            node=nodes[oversized],
            partner=null_partners,
            root=roots[oversized],
            depth=depths[oversized],
        )

        pair_lcp = lcp
        for gap in range(1, min(leaf_size, len(batch))):
            indices = np.flatnonzero(pair_lcp >= (depths[:-gap] if gap > 1 else 1))
            indices = indices[indices + gap >= new_start]
            if not len(indices):
                break
            nulls = pa.nulls(len(indices), pa.int64())
            yield record_batch(
                node=nodes[indices],
                partner=nodes[indices + gap],
                root=nulls,
                depth=nulls,
            )
            pair_lcp = np.minimum(pair_lcp[:-1], lcp[gap:])
