"""Split texts into stretches so that identical windows always hash to the same bucket.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is its q-gram with the lowest hash, and
so depends only on the window's bytes. Consecutive windows usually share an anchor. Such a run, about thirty windows
long, forms one stretch and is bucketed by that q-gram. `lead` is the anchor's offset within the stretch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from submart.llm.arrays import (
    to_binary_array,
    eight_grams,
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    expand_spans,
    run_lengths,
    mix64,
    sliding_extreme,
    span_hashes,
)
from submart.llm.frames import record_batch

MIN_GRAM_LENGTH = 8
ANCHOR_POSITIONS = 64
BLOCK_BYTES = 2**19
STRETCHES_PER_BATCH = 8192

SUMMARY_SCHEMA = "route long, print long, doc long, tie long, start int, length int, lead byte, mixed boolean, copy boolean"
STRETCH_SCHEMA = "bucket long, doc long, tie long, start int, lead int, bytes binary"

_LOW_32_MASK = np.uint64(2**32 - 1)


class PositionIndex:
    """Encodes byte positions in a batch as integers that sort in corpus order: by `doc`, `tie`, then byte offset."""

    def __init__(self, batch: pa.RecordBatch):
        docs = batch["doc"].to_numpy()
        tiebreakers = batch["tie"].to_numpy()
        order = np.lexsort((tiebreakers, docs))
        is_new_doc = is_run_start(docs[order], tiebreakers[order])
        self._docs = docs[order[is_new_doc]]
        self._ties = tiebreakers[order[is_new_doc]]
        self._ranks = np.empty(len(order), np.int64)
        self._ranks[order] = np.cumsum(is_new_doc) - 1

    def of(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._ranks[rows] << 32 | starts

    def columns(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "doc": self._docs[positions >> 32],
            "tie": self._ties[positions >> 32],
            "start": positions.astype(np.int32),
        }


def summarize(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split `bytes` into stretches and yield `SUMMARY_SCHEMA` rows, with a fingerprint (`print`) instead of the bytes.

    Each block is deduplicated locally first. A stretch seen earlier in the block is flagged `copy`, and adjacent
    copies are merged. A bucket with several distinct stretches is flagged `mixed`. Only one of them uses the bucket as
    its shuffle key (`route`) to propagate the flag; the others are keyed by bucket and fingerprint together. A block
    therefore sends at most one row to any bucket, however hot, and two stretches match only if both hashes agree.
    """
    for batch in batches:
        (data, offsets), position_index = flatten_bytes(batch["bytes"]), PositionIndex(
            batch
        )
        for block_start in range(0, len(data) - window + 1, BLOCK_BYTES):
            block = data[block_start : block_start + BLOCK_BYTES + window - 1]
            doc_offsets = offsets - block_start
            rows, starts, lengths, anchor_offsets = _split_block(
                block, doc_offsets, window
            )
            buckets = _hash_anchors(block, starts + anchor_offsets, window)
            fingerprints = span_hashes(block, starts, lengths)
            positions = position_index.of(rows, starts - doc_offsets[rows])

            order = np.lexsort((positions, fingerprints, buckets))
            is_first = is_run_start(buckets[order], fingerprints[order])
            first_idx = order[is_first]
            is_bucket_start = is_run_start(buckets[first_idx])
            yield record_batch(
                route=np.where(
                    is_bucket_start,
                    buckets[first_idx],
                    buckets[first_idx] ^ fingerprints[first_idx],
                ).view(np.int64),
                print=fingerprints[first_idx].view(np.int64),
                **position_index.columns(positions[first_idx]),
                length=lengths[first_idx].astype(np.int32),
                lead=anchor_offsets[first_idx].astype(np.int8),
                mixed=~(is_bucket_start & np.roll(is_bucket_start, -1)),
                copy=np.zeros(len(first_idx), bool),
            )

            duplicate_idx = order[
                positions[order]
                > np.repeat(positions[first_idx], run_lengths(is_first))
            ]
            span_starts, span_ends = merge_spans(
                positions[duplicate_idx],
                positions[duplicate_idx] + lengths[duplicate_idx],
            )
            duplicates = position_index.columns(span_starts)
            position_hashes = mix64(
                (duplicates["tie"] ^ duplicates["doc"] << 20 ^ span_starts).view(
                    np.uint64
                )
            ).view(np.int64)
            yield record_batch(
                route=position_hashes,
                print=position_hashes,
                **duplicates,
                length=(span_ends - span_starts).astype(np.int32),
                lead=np.zeros(len(span_starts), np.int8),
                mixed=np.zeros(len(span_starts), bool),
                copy=np.ones(len(span_starts), bool),
            )


def fetch(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the stretches listed in `wanted` from each document's `bytes` as `STRETCH_SCHEMA` rows."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        requests, parent_rows = (
            batch["wanted"].flatten(),
            pc.list_parent_indices(batch["wanted"]).to_numpy(),
        )
        for chunk_start in range(0, len(requests), STRETCHES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + STRETCHES_PER_BATCH)
            starts, lengths, anchor_offsets = (
                requests[chunk].field(name).to_numpy()
                for name in ("start", "length", "lead")
            )
            buffer_starts = offsets[parent_rows[chunk]] + starts
            stretch_data = data[expand_spans(buffer_starts, lengths)]
            stretch_offsets = lengths_to_offsets(lengths)
            yield record_batch(
                bucket=_hash_anchors(
                    stretch_data, stretch_offsets[:-1] + anchor_offsets, window
                ).view(np.int64),
                doc=batch["doc"].take(parent_rows[chunk]),
                tie=batch["tie"].take(parent_rows[chunk]),
                start=starts,
                lead=anchor_offsets.astype(np.int32),
                bytes=to_binary_array(stretch_data, stretch_offsets),
            )


def _gram_length(window: int) -> int:
    return max(MIN_GRAM_LENGTH, window - ANCHOR_POSITIONS + 1)


def _hash_anchors(data: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    return span_hashes(data, anchors, np.full(len(anchors), _gram_length(window)))


def _split_block(
    block: np.ndarray, doc_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and anchor offset of each stretch in a block with documents at `doc_offsets`."""
    num_windows = len(block) - window + 1
    # Rank q-grams by a hash of their first eight bytes. The low 32 bits hold the position, so ties go to the leftmost.
    ranks = eight_grams(block) * np.uint64(
        0x9E3779B97F4A7C15
    ) & ~_LOW_32_MASK | np.arange(len(block), dtype=np.uint64)
    minimizers = sliding_extreme(np.minimum, ranks, window - _gram_length(window) + 1)[
        :num_windows
    ]
    is_stretch_start = is_run_start(minimizers)
    boundaries = np.concatenate([doc_offsets, doc_offsets - window + 1])
    is_stretch_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    starts = np.flatnonzero(is_stretch_start)
    lengths = run_lengths(is_stretch_start) + window - 1
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    within_doc = starts + window <= doc_offsets[rows + 1]
    anchor_offsets = (minimizers[starts] & _LOW_32_MASK).astype(np.int64) - starts
    return (
        rows[within_doc],
        starts[within_doc],
        lengths[within_doc],
        anchor_offsets[within_doc],
    )
