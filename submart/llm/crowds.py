"""Exact similarity search for the edges that an LSH forest may have missed in its oversized buckets ("crowds").

A crowd that is already one connected component is skipped. In the others, a document can only gain an edge through
shingles shared with another component, and nearly all have too few of those: one common passage is not enough. The
remaining candidates outside a crowd's largest component become queries and are compared with that crowd block by block.
A pair is emitted only if it connects two components. Runtime grows with queries times crowd size; task memory does not.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    struct,
)

from submart.llm.frames import (
    explode_blocks,
    lookup_join,
    assign_block,
    stored,
    with_arrow_column,
)
from submart.llm.link_graph import find_components
from submart.llm.minhash import shingle_sets

# Target number of shingles per block. Each document counts as at least MIN_SHINGLES when sizing blocks.
BLOCK_SHINGLES = 500_000
MIN_SHINGLES = 250


def find_unresolved_members(crowds: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` in a multi-component crowd, with its `component` and the `roots` of those crowds."""
    members = crowds.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = lookup_join(
        members,
        _find_multi_component_keys(members, "root"),
        "root",
        ["node"],
        "left_semi",
    )
    return stored(
        unresolved.groupBy("node", "component").agg(collect_set("root").alias("roots"))
    )


def find_component_edges(
    members: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Return enough edges to connect all components that contain similar documents.

    `members` is the output of `find_unresolved_members` with a `text` column added.
    """
    size, max_overlap = col("size"), col("reach")
    shingled = with_arrow_column(
        members, "shingles", "array<long>", partial(shingle_sets, shingle_size), "text"
    )
    doc_shingles = stored(
        shingled.drop("text").withColumn("size", F.size("shingles").cast("long"))
    )

    # `reach` is an upper bound on a document's overlap with any document in another component.
    occurrences = doc_shingles.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shared_shingles = _find_multi_component_keys(occurrences, "shingle")
    shared_occurrences = lookup_join(
        occurrences, shared_shingles, "shingle", ["node"], "left_semi"
    )
    overlap_bounds = shared_occurrences.groupBy("node").agg(count("*").alias("reach"))
    candidates = stored(
        doc_shingles.drop("shingles")
        .join(overlap_bounds, "node")
        .filter(max_overlap + 1 > float(threshold) * size)
    )

    # Merge crowds that share a member to avoid comparing the same pair in multiple LSH trees.
    node_to_crowd = find_components(candidates.select("node", explode("roots"))).toDF(
        "node", "crowd"
    )
    crowd_candidates = stored(candidates.drop("roots").join(node_to_crowd, "node"))
    min_sizes = stored(
        crowd_candidates.groupBy("crowd").agg(F.min(size).alias("smallest"))
    )
    min_overlap = float(threshold / (1 + threshold)) * (size + col("smallest"))
    filtered_candidates = lookup_join(
        crowd_candidates, min_sizes, "crowd", ["node"]
    ).filter(max_overlap + 1 > min_overlap)
    return _compare_in_blocks(
        filtered_candidates, doc_shingles.select("node", "shingles"), threshold
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    flagged_keys = df.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    return stored(flagged_keys.filter("several").select(key))


def _compare_in_blocks(
    members: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    weight = F.sum(greatest("size", lit(MIN_SHINGLES))).alias("weight")
    weights = members.groupBy("crowd", "component").agg(weight)
    block_counts = weights.groupBy("crowd").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "query_blocks"
        ),
    )
    docs = lookup_join(
        members,
        stored(block_counts.filter("query_blocks > 0")),
        "crowd",
        ["node"],
        "inner",
    ).join(doc_shingles, "node")

    def group_by_block_pair(
        df: DataFrame, block: Column, query_block: Column
    ) -> GroupedData:
        with_blocks = df.withColumn("block", block).withColumn(
            "query_block", query_block
        )
        keys = ("crowd", "block", "query_block")
        return with_blocks.select(
            *(col(name).alias(name) for name in (*keys, "component", "shingles"))
        ).groupBy(*keys)

    queries = group_by_block_pair(
        docs.filter("component != largest"),
        explode_blocks("blocks"),
        assign_block("query_blocks", "node"),
    )
    candidates = group_by_block_pair(
        docs, assign_block("blocks", "node"), explode_blocks("query_blocks")
    )
    return queries.cogroup(candidates).applyInArrow(
        lambda left, right: _similarity_join(threshold, left, right), "a long, b long"
    )


def _similarity_join(
    threshold: Fraction, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Return edges that connect components whose documents have a Jaccard similarity of at least `threshold`.

    Overlaps are counted with bitsets over the shingles present on both sides, with the most frequent packed together.
    """
    query_sets, block_sets = (
        table["shingles"].combine_chunks() for table in (queries, block)
    )
    block_shingles = block_sets.flatten().to_numpy()
    set_sizes = pc.list_value_length(block_sets).to_numpy()
    is_shared = np.isin(block_shingles, query_sets.flatten().to_numpy())
    shared_shingles, inverse, counts = np.unique(
        block_shingles[is_shared], return_inverse=True, return_counts=True
    )
    word_index, bit_index = np.divmod(np.argsort(np.argsort(-counts)), 64)
    masks = np.uint64(1) << bit_index.astype(np.uint64)
    block_bits = np.zeros((len(shared_shingles) // 64 + 1, len(block_sets)), np.uint64)
    np.bitwise_or.at(
        block_bits,
        (word_index[inverse], pc.list_parent_indices(block_sets).to_numpy()[is_shared]),
        masks[inverse],
    )

    labels = np.concatenate(
        [block["component"].to_numpy(), queries["component"].to_numpy()]
    )
    edges = []
    indices = (
        pc.index_in(query_sets.values, pa.array(shared_shingles))
        .fill_null(-1)
        .to_numpy()
    )
    for query, (start, end) in enumerate(
        pairwise(query_sets.offsets.to_pylist()), len(block_sets)
    ):
        shared_indices = indices[start:end][indices[start:end] >= 0]
        query_bits = np.zeros(len(block_bits), np.uint64)
        np.bitwise_or.at(query_bits, word_index[shared_indices], masks[shared_indices])
        nonzero_words = np.flatnonzero(query_bits)
        overlaps = np.bitwise_count(
            block_bits[nonzero_words] & query_bits[nonzero_words, None]
        ).sum(axis=0, dtype=np.int64)
        is_similar = overlaps * threshold.denominator >= threshold.numerator * (
            end - start + set_sizes - overlaps
        )
        matched_labels = np.setdiff1d(
            labels[: len(block_sets)][is_similar], labels[query]
        )
        edges += [(labels[query], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[query]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
