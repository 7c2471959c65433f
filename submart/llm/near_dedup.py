"""Near-duplicate detection using LSH forest candidates, exact Jaccard verification and connected components.

Documents with the same shingle set collapse into one node, so duplicates are never expanded into pairs. Pairs are
verified in two passes. The first checks a few per node, which already connects most clusters. The second checks every
remaining candidate that would still merge two components, and searches dense regions (crowds) for edges that
candidate generation missed.
"""

from fractions import Fraction
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from submart.llm.crowds import find_component_edges, find_unresolved_members
from submart.llm.frames import (
    filter_kept_documents,
    lookup_join,
    row_key,
    stored,
    text_or_empty,
    with_arrow_column,
)
from submart.llm.link_graph import EDGE_COLUMNS, find_components
from submart.llm.lsh_forest import LshForest, build_forest
from submart.llm.minhash import (
    NUM_HASHES,
    SKETCH_TYPE,
    agreements,
    are_similar,
    sketches,
)
from submart.operators.joins import find_hot_keys, salted_join

# Prune a pair without reading its texts if its signature agreement is more than this many standard deviations below
# the agreement expected at the threshold.
MAX_STD_DEVIATIONS = 5


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5, search_crowds: bool = True
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in the connected component), kept
    (true for that representative document) and row_key. Every edge is verified on full shingle sets. The false
    negative rate is about 1e-5 at the threshold and far lower above it. With `search_crowds` disabled, runtime is
    linear however large a dense cluster of variants is, but a few of its borderline members may stay unmatched.

    A null text, or one without words, matches nothing. Rows that share an id are compared by their own texts, and
    rows with the same id and text get the same result. A null id represents a component only if the component has no
    non-null id. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word."
        )
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    sketched = with_arrow_column(
        texts, "sketch", SKETCH_TYPE, partial(sketches, words), "text"
    )
    doc_sketches = stored(sketched.select("row_key", "sketch.*"))
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    nodes = stored(
        doc_sketches.filter(col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min(sort_key).alias("first"), count("*").alias("members"))
        .withColumn("node", monotonically_increasing_id())
    )
    forest = build_forest(nodes, threshold)
    if not search_crowds:
        forest = LshForest(forest.candidates, forest.crowds.limit(0))
    components = _cluster_verified_pairs(
        texts, nodes, forest, Fraction(threshold).limit_denominator(), words
    )

    node_components = nodes.drop("signature").join(components, "node", "left")
    duplicates = stored(
        node_components.filter(
            col("component").isNotNull() | (col("members") > 1)
        ).select(
            "set_digest", "first", coalesce("component", "node").alias("component")
        )
    )
    leaders = stored(
        duplicates.groupBy("component").agg(F.min("first")["row_key"].alias("leader"))
    )
    leader_lookup = stored(
        lookup_join(duplicates, leaders, "component", ["set_digest"]).select(
            "set_digest", "leader"
        )
    )
    leader = coalesce("leader", "row_key")
    return lookup_join(doc_sketches, leader_lookup, "set_digest", ["row_key"]).select(
        "row_key.doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        (leader == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Keep one row per component from `find_near_duplicates`, with all its columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicates(docs, threshold, words))


def _cluster_verified_pairs(
    texts: DataFrame,
    nodes: DataFrame,
    forest: LshForest,
    threshold: Fraction,
    words: int,
) -> DataFrame:
    """Return the connected `component` of each `node` that has a verified edge."""
    hot_keys = stored(
        find_hot_keys(_get_pair_nodes(forest.candidates.filter("hub")), ["node"])
    )
    signature_pairs = _join_endpoints(
        forest.candidates, nodes.select("node", "n_shingles", "signature"), hot_keys
    )
    pairs = stored(_prune_candidate_pairs(signature_pairs, float(threshold)))
    candidate_nodes = (
        _get_pair_nodes(pairs).union(forest.crowds.select("node")).distinct()
    )
    node_keys = stored(
        nodes.join(candidate_nodes, "node").select("node", "first.row_key")
    )
    node_texts = stored(
        lookup_join(texts, node_keys, "row_key", ["row_key"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        text_pairs = _join_endpoints(candidates, node_texts, hot_keys)
        check = partial(are_similar, words, threshold)
        return with_arrow_column(
            text_pairs, "similar", "boolean", check, "low_text", "high_text"
        ).filter("similar")

    min_neighbour_pairs = (
        pairs.filter(~col("hub")).groupBy("high").agg(F.min("low").alias("low"))
    )
    seed_pairs = (
        pairs.filter("hub").select(*EDGE_COLUMNS).unionByName(min_neighbour_pairs)
    )
    first_pass = find_components(verify_pairs(seed_pairs).select(*EDGE_COLUMNS))

    component_cols = {
        f"{side}_component": coalesce(f"{side}_component", side)
        for side in EDGE_COLUMNS
    }
    labelled = _join_endpoints(
        pairs.filter(~col("hub")), first_pass, hot_keys, "left"
    ).withColumns(component_cols)
    cross_edges = verify_pairs(
        labelled.filter("low_component != high_component")
    ).select(*component_cols)
    if not (unresolved := find_unresolved_members(forest.crowds, first_pass)).isEmpty():
        cross_edges = cross_edges.union(
            find_component_edges(unresolved.join(node_texts, "node"), threshold, words)
        )
    second_pass = find_components(cross_edges)

    id_map = second_pass.select(
        col("node").alias("component"), col("component").alias("joined")
    )
    remapped = lookup_join(first_pass, id_map, "component", ["node"]).select(
        "node", coalesce("joined", "component")
    )
    return second_pass.union(remapped).distinct()


def _get_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select("low").union(pairs.select("high")).toDF("node")


def _join_endpoints(
    pairs: DataFrame, node_attrs: DataFrame, busy: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each endpoint's attributes as low_<name> and high_<name>, salting the hot keys in `busy` to reduce skew."""
    for side, other_side in (EDGE_COLUMNS, EDGE_COLUMNS[::-1]):
        prefixed = node_attrs.toDF(
            *(
                side if name == "node" else f"{side}_{name}"
                for name in node_attrs.columns
            )
        )
        pairs = salted_join(
            pairs,
            prefixed,
            [side],
            [other_side],
            how,
            busy.withColumnRenamed("node", side),
        )
    return pairs


def _prune_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs whose shingle count ratio or signature agreement is too low for the threshold."""
    size_cols = [f"{side}_n_shingles" for side in EDGE_COLUMNS]
    size_filtered = pairs.filter(
        least(*size_cols) + 1 > threshold * greatest(*size_cols)
    )
    min_agreement = NUM_HASHES * threshold - MAX_STD_DEVIATIONS * sqrt(
        NUM_HASHES * threshold * (1 - threshold)
    )
    scored = with_arrow_column(
        size_filtered,
        "agreement",
        "long",
        agreements,
        "low_signature",
        "high_signature",
    )
    return scored.filter(col("agreement") >= min_agreement).select(*EDGE_COLUMNS, "hub")
