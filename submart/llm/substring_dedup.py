"""Substring deduplication: remove every byte covered by a window that also occurs earlier in the corpus.

Corpus suffixes are sorted by bucket-pointer refinement, only to the depth needed to distinguish windows. The initial
q-gram buckets are distributed across the cluster (see `stretches`) and at first hold only summaries:

1. Buckets with one stretch, which cover most text, need no further work. Nor do later duplicates of a whole stretch.
2. Bytes are fetched only for buckets with several distinct stretches. An oversized bucket, such as that of a common
   line, is split by the q-grams at further offsets until each part fits in a task.
3. Tasks sort the suffixes of whole buckets. Among windows with the same bucket pointer, only the earliest is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lag,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    xxhash64,
)

from submart.llm.arrays import (
    to_binary_array,
    eight_grams,
    flatten_bytes,
    merge_spans,
    expand_spans,
    rebatch_by_key,
)
from submart.llm.frames import (
    lookup_join,
    map_partitions,
    record_batch,
    stored,
    text_or_empty,
)
from submart.llm.stretches import (
    MIN_GRAM_LENGTH,
    STRETCH_SCHEMA,
    SUMMARY_SCHEMA,
    PositionIndex,
    fetch,
    summarize,
)
from submart.llm.suffixes import sort_suffixes
from submart.operators.joins import union_by_name

DOCUMENT_KEY = ["doc", "tie"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]
MAX_DOC_ID = 2**63 - 1

_SPAN_SCHEMA = "doc long, tie long, start int, length int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, bucket_rows: int = 8192
) -> DataFrame:
    """Remove from `text` every `window`-byte substring that occurs earlier in the same text or in a smaller `doc_id`.

    Returns one row per input row: doc_id, n_bytes, removed (maximal byte spans, end-exclusive), kept (the remaining
    bytes) and text (those bytes decoded, with split characters replaced by U+FFFD). Substrings never cross documents
    and are matched against the original input. Null text is treated as empty. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns are ignored. `bucket_rows` limits the stretches per bucket that a task sorts and does not affect the
    result.
    """
    if window < MIN_GRAM_LENGTH:
        raise ValueError(f"A repeat must be at least {MIN_GRAM_LENGTH} bytes long.")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(text_or_empty()).alias("tie"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    # Summaries depend on which texts share a block, so sort to keep the output deterministic across task retries.
    summaries = map_partitions(
        texts.sortWithinPartitions(*DOCUMENT_KEY),
        partial(summarize, window),
        SUMMARY_SCHEMA,
    )
    candidates = stored(_shared_stretches(summaries))
    requested_spans = collect_set(struct("start", "length", "lead")).alias("wanted")
    requests = texts.join(
        candidates.filter(~col("copy")).groupBy(*DOCUMENT_KEY).agg(requested_spans),
        DOCUMENT_KEY,
    )
    stretches = stored(map_partitions(requests, partial(fetch, window), STRETCH_SCHEMA))
    repeated_spans = stored(_find_repeated_windows(stretches, window, bucket_rows))

    spans = (
        candidates.filter("copy")
        .select(*POSITION_KEY, "length")
        .unionByName(repeated_spans)
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    result = map_partitions(
        texts.join(spans_by_doc, DOCUMENT_KEY, "left"), _remove_spans, _RESULT_SCHEMA
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _shared_stretches(summaries: DataFrame) -> DataFrame:
    """Return stretches that duplicate an earlier one (`copy`) or share a bucket with a different stretch."""
    bucket_window = Window.partitionBy("route").orderBy("print", *POSITION_KEY)
    bucket_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_prev = {
        name: lag(name).over(bucket_window).eqNullSafe(col(name))
        for name in ("print", *POSITION_KEY)
    }
    is_duplicate = col("copy") | (
        matches_prev["print"]
        & ~(matches_prev["doc"] & matches_prev["tie"] & matches_prev["start"])
    )
    is_mixed = F.max("mixed").over(bucket_frame) | (
        F.min("print").over(bucket_frame) != F.max("print").over(bucket_frame)
    )
    flagged = summaries.withColumns({"copy": is_duplicate, "mixed": is_mixed})
    return flagged.filter(col("copy") | col("mixed")).select(
        *POSITION_KEY, "length", "lead", "copy"
    )


def _find_repeated_windows(
    stretches: DataFrame, window: int, bucket_rows: int
) -> DataFrame:
    """Return the spans covered by repeated windows in the stretches."""
    sortable, spans = [], []
    for band_width in (8, 1):
        oversized = stored(
            stretches.groupBy("bucket").count().filter(col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            sortable.append(stretches)
            break
        sortable.append(
            lookup_join(stretches, oversized, "bucket", POSITION_KEY, "left_anti")
        )
        stretches = stored(
            _split_into_bands(
                lookup_join(stretches, oversized, "bucket", POSITION_KEY, "left_semi"),
                band_width,
                window,
            )
        )
    else:
        spans.append(_find_repeated_single_windows(stretches))
    buckets = (
        union_by_name(sortable)
        .drop("lead")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return union_by_name(
        [
            map_partitions(buckets, partial(_refine_buckets, window), _SPAN_SCHEMA),
            *spans,
        ]
    )


def _split_into_bands(stretches: DataFrame, width: int, window: int) -> DataFrame:
    """Split stretches into bands by the anchor's offset within each window, with `width` offsets per band.

    The windows of a band share all but `width - 1` of their bytes. That longer q-gram becomes their new bucket key.
    """
    anchor_offset = col("lead")
    band = col("band")
    last_window = length("bytes") - window
    bands = sequence(
        ((anchor_offset - last_window) / width).cast("int"),
        (anchor_offset / width).cast("int"),
    )
    gram_start = anchor_offset - band * width
    first = greatest(gram_start - width + 1, lit(0))
    last = least(gram_start, last_window)
    return stretches.withColumn("band", explode(bands)).select(
        xxhash64(band, substring("bytes", gram_start + 1, window - width + 1)).alias(
            "bucket"
        ),
        *DOCUMENT_KEY,
        (col("start") + first).alias("start"),
        (anchor_offset - first).alias("lead"),
        substring("bytes", first + 1, last - first + window).alias("bytes"),
    )


def _find_repeated_single_windows(windows: DataFrame) -> DataFrame:
    """Return all but the earliest occurrence of each window. Buckets split into single windows need no suffix sort."""
    position = struct(*POSITION_KEY)
    earliest = windows.groupBy("bytes").agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    repeated = lookup_join(
        windows,
        stored(earliest.filter(col("count") > 1)),
        "bytes",
        POSITION_KEY,
        "inner",
    )
    return repeated.filter(position > col("earliest")).select(
        *POSITION_KEY, length("bytes").alias("length")
    )


def _refine_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        (data, offsets), position_index = flatten_bytes(batch["bytes"]), PositionIndex(
            batch
        )
        _, pointers = sort_suffixes(
            eight_grams(data).byteswap(), MIN_GRAM_LENGTH, window
        )
        window_counts = np.diff(offsets) - window + 1
        pointers = pointers[expand_spans(offsets[:-1], window_counts)]
        positions = expand_spans(
            position_index.of(np.arange(len(batch)), batch["start"].to_numpy()),
            window_counts,
        )
        earliest = np.full(len(data), MAX_DOC_ID)
        np.minimum.at(earliest, pointers, positions)
        duplicate_positions = positions[positions > earliest[pointers]]
        span_starts, span_ends = merge_spans(
            duplicate_positions, duplicate_positions + window
        )
        yield record_batch(
            **position_index.columns(span_starts),
            length=(span_ends - span_starts).astype(np.int32),
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (data, offsets), spans = flatten_bytes(batch["bytes"]), batch["spans"].flatten()
        positions = (
            pc.list_parent_indices(batch["spans"]).to_numpy() << 32
            | spans.field("start").to_numpy()
        )
        span_starts, span_ends = merge_spans(
            positions, positions + spans.field("length").to_numpy()
        )
        rows = span_starts >> 32
        starts = span_starts & 0xFFFFFFFF
        lengths = span_ends - span_starts
        boundaries = np.column_stack(
            [offsets[rows] + starts, offsets[rows] + starts + lengths]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        removed = pa.StructArray.from_arrays(
            [starts, starts + lengths], ["start", "end"]
        )
        yield record_batch(
            doc_id=batch["doc_id"],
            n_bytes=np.diff(offsets),
            removed=pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
            kept=to_binary_array(
                data[keep_mask],
                offsets - np.append(0, np.cumsum(lengths))[span_offsets],
            ),
        )
