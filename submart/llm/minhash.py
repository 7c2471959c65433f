"""Word shingling, MinHash signatures and exact Jaccard similarity.

Texts are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds its distinct n-grams of `words`
words; a shorter text yields one shingle, and a text without words yields none.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from submart.llm.arrays import (
    ASCII_SPACE,
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    is_run_start,
    mix64,
    hash_words,
)

NUM_HASHES = 128
# A signature keeps the low 16 bits of each minimum hash, which is enough to compare them for equality.
LABEL_DTYPE = np.dtype("<u2")
SKETCH_TYPE = "struct<n_shingles:long,set_digest:binary,signature:binary>"

_WORD_BYTES = ~build_byte_mask(ASCII_SPACE)
_MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_SHINGLE_BATCH_SIZE = 1024


def _hash_shingle_sets(words: int, texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, offsets = hash_words(pc.ascii_lower(texts), _WORD_BYTES)
    # Zero-pad each text so that a short one still yields one complete shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], words - 1), 0)
    shingles = np.zeros(len(padded) - words + 1, np.uint64)
    for shift in range(words):
        shingles = mix64(shingles ^ padded[shift : shift + len(shingles)])
    starts = offsets[:-1] + np.arange(len(texts)) * (words - 1)
    word_counts = np.diff(offsets)
    for start, count in zip(
        starts, np.maximum(word_counts - words + 1, word_counts > 0)
    ):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield sorted_shingles[is_run_start(sorted_shingles)]


def shingle_sets(words: int, texts: pa.Array) -> pa.Array:
    """Return each text's full shingle set as 64-bit hashes."""
    return pa.array(
        [shingles.view(np.int64) for shingles in _hash_shingle_sets(words, texts)],
        pa.list_(pa.int64()),
    )


def sketches(words: int, texts: pa.Array) -> pa.Array:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and its MinHash signature."""
    sizes = []
    digests = []
    min_hashes = np.full((len(texts), NUM_HASHES), 2**32 - 1, np.uint32)
    for row_min_hashes, shingles in zip(min_hashes, _hash_shingle_sets(words, texts)):
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                row_min_hashes,
                (_MULTIPLIERS[:, None] * batch).min(axis=1),
                out=row_min_hashes,
            )
    signatures = to_binary_array(
        min_hashes.astype(LABEL_DTYPE).ravel(), np.arange(len(texts) + 1) * NUM_HASHES
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, signatures], ["n_shingles", "set_digest", "signature"]
    )


def label_matrix(signatures: pa.Array) -> np.ndarray:
    """Unpack signatures, or equal-length slices of them, into a matrix with one row of 16-bit hash values each."""
    return flatten_bytes(signatures)[0].view(LABEL_DTYPE).reshape(len(signatures), -1)


def agreements(one: pa.Array, other: pa.Array) -> pa.Array:
    """Count the matching positions in each pair of signatures."""
    return pa.array((label_matrix(one) == label_matrix(other)).sum(axis=1))


def are_similar(
    words: int, threshold: Fraction, one: pa.Array, other: pa.Array
) -> pa.Array:
    """Check whether each pair of texts meets the Jaccard similarity threshold, using full, unhashed shingle sets."""

    def build_shingle_set(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        tokens = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(tokens[shift:] for shift in range(min(words, len(tokens))))))

    is_similar = []
    for left, right in zip(map(build_shingle_set, one), map(build_shingle_set, other)):
        overlap = len(left & right)
        is_similar.append(
            overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)
        )
    return pa.array(is_similar, pa.bool_())
