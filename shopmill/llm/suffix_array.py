"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), within one task."""

import numpy as np

from shopmill.llm.common.arrays import NGRAM_BYTES, ngram_offsets, byte_ngrams

SUFFIXES_PER_STEP = 1 << 15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all suffixes of `data`, sorted by at least their first `depth` bytes.

    Suffixes are first bucketed by their leading n-gram, and each gets a pointer to its bucket.
    Buckets are then split repeatedly by sorting on the pointers at the next n-gram offset.
    Pointers are updated in place, so later buckets sort on finer keys and are often fully
    resolved in one step.
    """
    prefixes = byte_ngrams(np.pad(data, (0, NGRAM_BYTES - 1)), ">").astype(np.uint64)
    suffix_array = np.argsort(prefixes)
    # A pointer is its bucket's start index plus one; 0 marks positions past the end of the data.
    pointers = np.zeros(len(data) + depth, np.int32)

    def split_buckets(
        indices: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Split where the sorted `keys` change and return the indices in non-singleton buckets."""
        is_first = np.ones(len(indices) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_first[1:-1])
        pointers[suffixes] = np.maximum.accumulate((indices + 1) * is_first[:-1])
        return indices.compress(~(is_first[:-1] & is_first[1:]))

    def refine_buckets(indices: np.ndarray) -> None:
        for offset in range(NGRAM_BYTES, depth, NGRAM_BYTES):
            if not len(indices):
                return
            suffixes = suffix_array.take(indices)
            keys = pointers.take(suffixes).astype(np.int64) << 32 | pointers.take(
                suffixes + offset
            )
            sort_order = np.argsort(keys)
            suffix_array[indices] = suffixes = suffixes.take(sort_order)
            indices = split_buckets(indices, suffixes, keys.take(sort_order))

    unresolved = split_buckets(
        np.arange(len(data)), suffix_array, prefixes.take(suffix_array)
    )
    bucket_starts = pointers[suffix_array[unresolved[::SUFFIXES_PER_STEP]]] - 1
    for bucket_batch in np.split(
        unresolved, np.searchsorted(unresolved, bucket_starts)
    ):
        refine_buckets(bucket_batch)
    return suffix_array


def find_min_owners(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each `length`-byte substring at `starts`, return the minimum doc id among its matches."""
    index_by_offset = np.full(len(data), -1, np.int32)
    index_by_offset[starts] = np.arange(len(starts))
    indices = index_by_offset.take(sort_suffixes(data, length))
    indices = indices.compress(indices >= 0)

    # Identical substrings are adjacent in the suffix array.
    sorted_starts = starts.take(indices)
    ngrams = byte_ngrams(data).copy()
    is_first = np.zeros(len(starts), bool)
    is_first[0] = True
    for offset in ngram_offsets(length):
        keys = ngrams[offset:].take(sorted_starts)
        is_first[1:] |= keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[indices] = np.repeat(
        np.minimum.reduceat(doc_ids.take(indices), group_starts),
        np.diff(group_starts, append=len(starts)),
    )
    return min_doc_ids
