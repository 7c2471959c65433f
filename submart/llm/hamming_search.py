"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each code is split into m 16-bit segments, each with its own hash table. Two codes with a Hamming distance below
m * (r + 1) differ by at most r bits in some segment. Pass r probes the buckets exactly r bits from each query segment
and verifies the candidates in them. A query is complete once its k-th distance is below that bound, because no unseen
row can be as close.

Rows are indexed in blocks, and each block is probed by every block of pending queries. The top-k hits are merged
across all blocks after each pass, so the search radius only grows as far as the full table requires.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from submart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    index_in_run,
    expand_spans,
)
from submart.llm.frames import explode_blocks, assign_block, stored, with_arrow_column
from submart.operators.joins import union_by_name

SEGMENT_BITS = 16
SEGMENT_BYTES = SEGMENT_BITS // 8
BUCKETS = 2**SEGMENT_BITS
QUERY_COLUMNS = ("id", "code")

_HITS_TYPE = "array<struct<distance:int,neighbour_id:long>>"


def with_sign_codes(df: DataFrame, vector_col: str) -> DataFrame:
    """Add or replace `code`, with one bit per component, set if positive. Null or empty vectors get an empty code."""

    def encode_signs(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(-(-lengths // 8))
        bits = np.zeros(offsets[-1] * 8, bool)
        bits[expand_spans(offsets[:-1] * 8, lengths)] = pc.greater(
            vectors.flatten(), 0
        ).fill_null(False)
        return to_binary_array(np.packbits(bits), offsets)

    return with_arrow_column(df, "code", "binary", encode_signs, vector_col)


def find_nearest_codes(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    block_rows: int = 2**19,
) -> DataFrame:
    """Find each query's `k` nearest rows by Hamming distance on `code`, or all rows if there are fewer than `k`.

    Returns query_id, rank (1-based), neighbour_id and distance. Ties are broken by the smaller id, and a query that is
    also in `df` matches itself. Rows and queries with a null `id_col` or a null or empty code are dropped. Both inputs
    are deduplicated by (id, code), so different codes with the same id count separately. Shorter codes are zero-padded
    and other columns are ignored. Each task holds about `block_rows` rows and as many hits; this setting does not
    affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    indexed = stored(_select_valid_codes(df, id_col))
    pending = stored(
        _select_valid_codes(queries, id_col).withColumn(
            "best", array().cast(_HITS_TYPE)
        )
    )
    num_rows, max_code_bytes = indexed.agg(count("*"), F.max(length("code"))).first()
    num_pending, max_query_bytes = pending.agg(
        count("*"), F.max(length("code"))
    ).first()
    segments = ceil(max(max_code_bytes or 0, max_query_bytes or 0) / SEGMENT_BYTES)
    blocks = lit(
        max(
            ceil(num_rows / block_rows), df.sparkSession.sparkContext.defaultParallelism
        )
    )
    kth_distance = get("best", min(k, num_rows) - 1)["distance"]

    completed, radius = [pending.limit(0)], 0
    while num_rows and num_pending:
        query_blocks = lit(ceil(num_pending * min(k, num_rows) / block_rows))
        index_groups = _group_by_block_pair(
            indexed, assign_block(blocks, *QUERY_COLUMNS), explode_blocks(query_blocks)
        )
        probes = pending.select(
            *QUERY_COLUMNS,
            coalesce(kth_distance, lit(segments * SEGMENT_BITS)).alias("bound"),
        )
        cogrouped = index_groups.cogroup(
            _group_by_block_pair(
                probes,
                explode_blocks(blocks),
                assign_block(query_blocks, *QUERY_COLUMNS),
            )
        )
        probe_fn = partial(_probe, segments, radius, k)
        new_hits = cogrouped.applyInArrow(
            lambda block, query_block: probe_fn(block, query_block),
            f"id long, code binary, best {_HITS_TYPE}",
        )
        pending = stored(_merge_top_k(pending.unionByName(new_hits), k))
        is_complete = coalesce(kth_distance < segments * (radius + 1), lit(False))
        completed.append(pending.filter(is_complete))
        pending = pending.filter(~is_complete)
        radius = radius + 1
        num_pending = pending.count()
    hits = union_by_name(completed).select(
        "id", posexplode("best").alias("place", "hit")
    )
    return hits.select(
        col("id").alias("query_id"),
        (col("place") + 1).alias("rank"),
        "hit.neighbour_id",
        "hit.distance",
    )


def _select_valid_codes(df: DataFrame, id_col: str) -> DataFrame:
    codes = df.select(col(id_col).cast("long").alias("id"), "code")
    return codes.filter(col("id").isNotNull() & (length("code") > 0)).distinct()


def _group_by_block_pair(
    df: DataFrame, block: Column, query_block: Column
) -> GroupedData:
    return (
        df.withColumn("block", block)
        .withColumn("query_block", query_block)
        .groupBy("block", "query_block")
    )


def _merge_top_k(query_hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(*QUERY_COLUMNS).orderBy(asc_nulls_last("hit"))
    return (
        query_hits.select(*QUERY_COLUMNS, explode_outer("best").alias("hit"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .groupBy(*QUERY_COLUMNS)
        .agg(sort_array(collect_list("hit")).alias("best"))
    )


def _segment_matrix(codes: pa.ChunkedArray, segments: int) -> np.ndarray:
    data, offsets = flatten_bytes(codes.combine_chunks())
    width = segments * SEGMENT_BYTES
    padded = np.zeros(len(codes) * width, np.uint8)
    padded[expand_spans(np.arange(len(codes)) * width, np.diff(offsets))] = data
    return padded.view(np.uint16).reshape(-1, segments)


def _probe(
    segments: int, radius: int, k: int, block: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top-k hits within its `bound`, among rows whose minimum segment distance equals `radius`."""
    ids = block["id"].to_numpy()
    codes = _segment_matrix(block["code"], segments)
    # Among rows with the same code, only the k smallest ids can appear in any query's top k.
    order = np.lexsort((ids, *codes.T))
    order = order[index_in_run(is_run_start(*codes[order].T)) < k]
    ids, codes = ids[order], codes[order]

    table_offsets = np.arange(segments) * BUCKETS
    bucket_ids = (codes + table_offsets).ravel()
    postings = np.argsort(bucket_ids) // segments
    sizes = np.bincount(bucket_ids, minlength=segments * BUCKETS)
    starts = lengths_to_offsets(sizes)
    flip_masks = np.flatnonzero(np.bitwise_count(np.arange(BUCKETS)) == radius)

    top_hits = []
    for code, bound in zip(
        _segment_matrix(queries["code"], segments), queries["bound"].to_numpy()
    ):
        probed = ((code + table_offsets)[:, None] ^ flip_masks).ravel()
        probed = probed[sizes[probed] > 0]
        candidates = postings[expand_spans(starts[probed], sizes[probed])]
        segment_dists = np.bitwise_count(codes[candidates] ^ code)
        distances = segment_dists.sum(axis=1)
        # Deduplicate candidates by counting each row only in the first of its closest segments.
        is_new = (distances <= bound) & (
            segment_dists.argmin(axis=1) == np.repeat(probed // BUCKETS, sizes[probed])
        )
        distances = distances[is_new]
        neighbours = ids[candidates[is_new]]
        nearest = np.lexsort((neighbours, distances))[:k]
        top_hits.append(
            list(zip(distances[nearest].tolist(), neighbours[nearest].tolist()))
        )
    hits = pa.array(
        top_hits,
        pa.list_(pa.struct({"distance": pa.int32(), "neighbour_id": pa.int64()})),
    )
    return (
        queries.select(QUERY_COLUMNS)
        .append_column("best", hits)
        .filter(pc.greater(pc.list_value_length(hits), 0))
    )
