"""NumPy views of Arrow strings, for vectorized processing of a batch of texts.

A batch is represented as `data`, its concatenated values, and `offsets`, each value's start plus the end of the last.
"""

from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

ASCII_SPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_LENGTH = 192


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of `flatten_bytes`. Offsets count elements of `data`, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def index_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run."""
    return np.arange(len(is_start)) - np.repeat(
        np.flatnonzero(is_start), run_lengths(is_start)
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes."""
    grams = eight_grams(data)
    hashes = mix64(lengths.astype(np.uint64))
    pending = np.flatnonzero(lengths <= _MAX_VECTORIZED_HASH_LENGTH)
    for offset in range(0, _MAX_VECTORIZED_HASH_LENGTH, 8):
        pending = pending[lengths[pending] > offset]
        gram = (
            grams[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ gram)
    for span in np.flatnonzero(lengths > _MAX_VECTORIZED_HASH_LENGTH):
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_words(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and each text's offsets into them.

    A word is a maximal run of bytes with the same class in the `byte_classes` lookup table. Class 0 marks delimiters.
    """
    data, offsets = flatten_bytes(texts)
    classes = byte_classes[data]
    is_start = is_run_start(classes)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_word = classes[starts] != 0
    lengths = np.diff(starts, append=len(data))[is_word]
    starts = starts[is_word]
    return span_hashes(data, starts, lengths), np.searchsorted(starts, offsets)


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum over `window_size` consecutive values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, max_run_length: float = inf
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that equal keys share a batch. Runs over `max_run_length` may be split."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_run_start = np.flatnonzero(is_run_start(batch[key].to_numpy()))[-1]
        split_index = (
            len(batch)
            if len(batch) - last_run_start > max_run_length
            else last_run_start
        )
        buffered = [batch[split_index:]] if split_index < len(batch) else []
        if split_index:
            yield batch[:split_index]
    yield from buffered
