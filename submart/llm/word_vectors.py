"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

A word's hash defines a sparse index vector with one +1 and one -1 entry, whose positions depend on whether the word is
a left or right neighbour. A word's vector is the sum of its neighbours' index vectors over the whole corpus. Each word
has its own slot, keyed by its 64-bit hash, so the model grows with the vocabulary at 40 bytes per word.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from submart.llm.arrays import (
    ASCII_SPACE,
    to_binary_array,
    build_byte_mask,
    lengths_to_offsets,
    is_run_start,
    run_lengths,
    hash_words,
)
from submart.llm.frames import map_partitions, record_batch, stored, text_or_empty

DIMENSIONS = 32
NUM_FEATURES = 2 * DIMENSIONS + 4
# Give each pooled vector the weight of one count feature, so that its many dimensions do not dominate the counts.
FEATURE_SCALES = np.repeat([DIMENSIONS**-0.5, 1], [2 * DIMENSIONS, 4])

# Preserve case and treat a run of punctuation as its own word, since both are strong quality signals.
_BYTE_KINDS = np.select(
    [build_byte_mask(ASCII_SPACE), build_byte_mask(string.punctuation.encode())],
    [0, 2],
    1,
).astype(np.uint8)
# A task flushes its partial sums at this many buffered slots, or after this many words to avoid int32 overflow.
_HELD_SLOTS, _HELD_WORDS = 2**18, 2**28
# Sums are aggregated in parallel by key range. This many leading bits of a slot key identify its range.
_RANGE_BITS = 8

KeyedSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordVectors:
    """The sorted `keys` of the occupied slots and their `sums`, scaled down where needed to fit in int8."""

    keys: np.ndarray
    sums: np.ndarray
    slots: int | None

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up unit vectors by word hash. A word never seen with a neighbour gets the zero vector."""
        if not len(self.keys):
            return np.zeros((len(hashes), DIMENSIONS))
        keys = _to_slot_keys(hashes, self.slots)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        sums = self.sums[rows].astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        return sums * ((self.keys[rows] == keys) / np.maximum(norms, 1))[:, None]


def learn_word_vectors(docs: DataFrame, slots: int | None = None) -> WordVectors:
    """Learn word vectors from the full `text` of every row. Set `slots` to cap the model size by sharing hash slots."""
    if slots is not None and slots < 1:
        raise ValueError(f"slots must be at least 1, not {slots}")
    schema = "range long, size long, keys binary, sums binary"
    texts = docs.select(text_or_empty().alias("text"))
    partial_sums = map_partitions(texts, partial(_sum_contexts, slots), schema)
    ranges = stored(partial_sums.groupBy("range").applyInArrow(_sum_range, schema))
    sizes = dict(sorted(ranges.select("range", "size").collect()))
    starts = dict(zip(sizes, lengths_to_offsets(list(sizes.values()))))
    count = sum(sizes.values())
    keys = np.empty(count, np.uint64)
    sums = np.empty((count, DIMENSIONS), np.int8)
    for row in ranges.toLocalIterator():
        range_slice = slice(starts[row.range], starts[row.range] + row.size)
        keys[range_slice], sums[range_slice] = _unpack_sums(row.keys, row.sums, np.int8)
    return WordVectors(keys, sums, slots)


def pool_word_vectors(vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` features per text, all zero for a text with no words.

    The features are the mean and standard deviation of the word vectors, plus statistics that pooling loses: word
    count, lexical diversity, frequency of the most common word and rate of consecutive repeats.
    """
    hashes, offsets = hash_words(texts, _BYTE_KINDS)
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for row in np.flatnonzero(np.diff(offsets)):
        words = hashes[offsets[row] : offsets[row + 1]]
        sorted_words = np.sort(words)
        is_first = is_run_start(sorted_words)
        embeddings = vectors.of(sorted_words[is_first])
        frequencies = run_lengths(is_first) / len(words)
        mean = frequencies @ embeddings
        std = np.sqrt(frequencies @ (embeddings - mean) ** 2)
        repeat_rate = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        count_features = (
            np.log1p(len(words)),
            np.log1p(len(embeddings)) / np.log1p(len(words)),
            frequencies.max(),
            repeat_rate,
        )
        features[row] = np.concatenate([mean, std, count_features])
    return features


def _extract_bits(hashes: np.ndarray, shift: int, num_values: int) -> np.ndarray:
    return hashes.view(np.int64) >> shift & num_values - 1


def _to_slot_keys(hashes: np.ndarray, slots: int | None) -> np.ndarray:
    """Map word hashes to slot keys spread over the full 64-bit range."""
    return (
        hashes
        if slots is None
        else hashes % np.uint64(slots) * np.uint64((2**64 - 1) // slots)
    )


def _sum_contexts(
    slots: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, words_read = [], 0
    for batch in batches:
        hashes, offsets = hash_words(batch["text"], _BYTE_KINDS)
        buffer = [
            _merge_sums([*buffer, _compute_batch_context_sums(hashes, offsets, slots)])
        ]
        words_read = words_read + len(hashes)
        if len(buffer[0][0]) >= _HELD_SLOTS or words_read >= _HELD_WORDS:
            yield from _batch_by_key_range(*buffer.pop())
            words_read = 0
    if buffer:
        yield from _batch_by_key_range(*buffer.pop())


def _compute_batch_context_sums(
    hashes: np.ndarray, offsets: np.ndarray, slots: int | None
) -> KeyedSums:
    keys, rows = np.unique(_to_slot_keys(hashes, slots), return_inverse=True)
    sums = np.zeros(len(keys) * DIMENSIONS, np.int32)
    has_left = np.ones(len(hashes) + 1, bool)
    has_left[offsets] = False
    right_idx = np.flatnonzero(has_left)
    for word_idx, neighbour_idx, shift in (
        (right_idx - 1, right_idx, 16),
        (right_idx, right_idx - 1, 32),
    ):
        row_offsets = rows[word_idx] * DIMENSIONS
        neighbours = hashes[neighbour_idx]
        np.add.at(
            sums,
            row_offsets + _extract_bits(neighbours, shift, DIMENSIONS),
            np.int32(1),
        )
        np.subtract.at(
            sums,
            row_offsets + _extract_bits(neighbours, shift + 8, DIMENSIONS),
            np.int32(1),
        )
    return keys, sums.reshape(-1, DIMENSIONS)


def _merge_sums(parts: Sequence[KeyedSums], dtype: type = np.int32) -> KeyedSums:
    keys = np.sort(np.concatenate([part_keys for part_keys, _ in parts]))
    keys = keys[is_run_start(keys)]
    total = np.zeros((len(keys), DIMENSIONS), dtype)
    for part_keys, sums in parts:
        total[np.searchsorted(keys, part_keys)] += sums
    return keys, total


def _batch_by_key_range(keys: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    ranges = (keys >> np.uint64(64 - _RANGE_BITS)).view(np.int64)
    for start, end in pairwise(lengths_to_offsets(run_lengths(is_run_start(ranges)))):
        offsets = np.array([0, end - start])
        yield record_batch(
            range=ranges[start : start + 1],
            size=offsets[1:],
            keys=to_binary_array(keys[start:end], offsets),
            sums=to_binary_array(sums[start:end].ravel(), offsets * DIMENSIONS),
        )


def _unpack_sums(keys: bytes, sums: bytes, dtype: type) -> KeyedSums:
    return np.frombuffer(keys, np.uint64), np.frombuffer(sums, dtype).reshape(
        -1, DIMENSIONS
    )


def _sum_range(parts: pa.Table) -> pa.Table:
    keys, sums = _merge_sums(
        [
            _unpack_sums(part["keys"], part["sums"], np.int32)
            for part in parts.to_pylist()
        ],
        np.int64,
    )
    scale = 127 / np.maximum(np.abs(sums).max(axis=1, keepdims=True), 127)
    return pa.Table.from_batches(
        list(_batch_by_key_range(keys, np.rint(sums * scale).astype(np.int8)))
    )
