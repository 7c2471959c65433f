"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from submart.llm.arrays import is_run_start


def sort_suffixes(
    grams: np.ndarray, gram_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted to `depth` symbols, and each suffix's bucket pointer (its bucket's start index).

    `grams` packs the first `gram_length` symbols of each suffix into an integer, which defines the initial buckets. A
    bucket is refined by sorting its suffixes on the pointers of the suffixes that follow the sorted prefix. Each pass
    reuses the pointers from the previous pass, doubling the sorted depth. Singleton buckets need no refinement.
    """
    count, sorted_depth = len(grams), gram_length
    suffixes = np.argsort(grams)
    unresolved = np.arange(count)
    pointers = np.full(count + depth, -1)
    is_bucket_start = is_run_start(grams[suffixes])
    while True:
        pointers[suffixes[unresolved]] = np.maximum.accumulate(
            unresolved * is_bucket_start
        )
        unresolved = unresolved[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        if sorted_depth == depth or not len(unresolved):
            return suffixes, pointers[:count]
        offset = min(sorted_depth, depth - sorted_depth)
        members = suffixes[unresolved]
        keys = pointers[members] * (count + 1) + pointers[members + offset]
        order = np.argsort(keys)
        suffixes[unresolved], is_bucket_start, sorted_depth = (
            members[order],
            is_run_start(keys[order]),
            sorted_depth + offset,
        )
