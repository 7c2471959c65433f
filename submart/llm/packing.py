"""Bin packing of documents into training sequences: pair up large pieces, then place small ones by best fit.

A sequence holds at most two pieces longer than a third of its capacity. In descending length order, each of these is
paired with the longest large piece that fits. The remaining pieces are placed using best-fit decreasing.

Pieces of equal length are interchangeable, so a single plan for the whole corpus is built from the length histogram,
handling runs of identically packed sequences together. The plan's size depends on the capacity, not the corpus size.
Pieces are then assigned row numbers within each length, in parallel, and joined to the plan to get their positions.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from submart.llm.arrays import to_binary_array, lengths_to_offsets, expand_spans
from submart.llm.frames import (
    map_partitions,
    record_batch,
    row_hash,
    stored,
    text_or_empty,
    unpack_row,
    with_group_row_number,
)
from submart.llm.tokenization import ID_TYPE
from submart.llm.vocabulary import Vocabulary


class Placement(NamedTuple):
    """An assignment of equal-length pieces, numbered from `first_piece`, to consecutive sequences.

    `pieces` is the total count, and each sequence receives `per_sequence` of them.
    """

    length: int
    first_piece: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and ids. A null or empty text
    yields only `end_id`. Every row is chunked independently, even with a null or duplicate id. Other columns are
    ignored.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = vocabulary.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = expand_spans(np.zeros_like(counts), counts)
            ends = doc_lengths[row_idx] - capacity * (counts[row_idx] - 1 - piece_idx)
            lengths = np.minimum(ends, capacity)
            yield record_batch(
                doc_id=batch["doc_id"].take(row_idx),
                piece=piece_idx.astype(np.int32),
                start=ends - lengths,
                length=lengths,
                ids=to_binary_array(ids, lengths_to_offsets(lengths)),
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return map_partitions(
        texts,
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace `sequence_id` and the piece's `offset` in that sequence; both start at 0 and leave no gaps.

    Each `length` must be between 1 and `capacity`. Every row is placed, including duplicates, and keeps its other
    columns. Pieces of equal length are ordered by row hash, so the result does not depend on partitioning.
    """
    rows = stored(
        pieces.select(
            struct("*").alias("row"), "length", row_hash(pieces).alias("row_hash")
        )
    )
    counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    columns = (
        np.array(plan_placements(counts, capacity), np.int64)
        .reshape(-1, len(Placement._fields))
        .T
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )

    piece_idx = col("number") - col("first_piece")
    sequence_id = col("first_sequence") + call_function(
        "div", piece_idx, col("per_sequence")
    )
    offset = col("first_offset") + piece_idx % col("per_sequence") * col("length")
    packed = (
        with_group_row_number(rows, "length", col("row_hash"))
        .join(broadcast(plan), "length")
        .filter((piece_idx >= 0) & (piece_idx < col("pieces")))
        .withColumns({"sequence_id": sequence_id, "offset": offset})
    )
    return unpack_row(packed, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_placements(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build the packing plan from the number of pieces of each length."""
    plan = _PackingPlan(counts, capacity)
    min_large_length = capacity // 3 + 1
    for length in range(capacity, min_large_length - 1, -1):
        plan.match(length, min_large_length)
    for length in range(min_large_length - 1, 0, -1):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Packing state: the placements so far, and runs of consecutive sequences keyed by remaining capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._runs: defaultdict[int, list[range]] = defaultdict(list)
        self._opened = 0

    def match(self, length: int, min_other_len: int) -> None:
        free_space = self._capacity - length
        for other_len in range(min(length, free_space), min_other_len - 1, -1):
            if not self._left[length]:
                return
            pairs = (
                self._left[length] // 2
                if other_len == length
                else min(self._left[length], self._left[other_len])
            )
            if pairs:
                self._fill(self._open(pairs), self._capacity, length, 1)
                self._fill(self._runs[free_space].pop(), free_space, other_len, 1)
        if self._left[length]:
            self._fill(self._open(self._left[length]), self._capacity, length, 1)

    def best_fit(self, length: int) -> None:
        """Place all remaining pieces of this length by best fit.

        Adding a piece makes a sequence an even tighter fit, so each sequence receives as many as it can hold at once.
        """
        free_space = length
        while remaining := self._left[length]:
            while free_space < self._capacity and not self._runs[free_space]:
                free_space += 1
            per_seq = min(free_space // length, remaining)
            run = (
                self._runs[free_space].pop()
                if free_space < self._capacity
                else self._open(remaining // per_seq)
            )
            if unused_run := run[remaining // per_seq :]:
                self._runs[free_space].append(unused_run)
            self._fill(run[: remaining // per_seq], free_space, length, per_seq)

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _fill(self, run: range, free_space: int, length: int, per_seq: int) -> None:
        placed = self._counts[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                placed,
                len(run) * per_seq,
                per_seq,
                run.start,
                self._capacity - free_space,
            )
        )
        self._left[length] -= len(run) * per_seq
        self._runs[free_space - length * per_seq].append(run)
