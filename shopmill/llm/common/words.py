"""Word-level text encoding with a cache to avoid recomputing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shopmill.llm.common.arrays import (
    to_binary_array,
    flatten_to_bytes,
    byte_ngrams,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# A cache key consists of the word's bytes and length, which must fit in two 64-bit integers.
MAX_KEY_BYTES = 15
KEY_MASKS = (
    np.tril(np.full((MAX_KEY_BYTES + 2, 16), 0xFF, np.uint8), -1).view("<u8").T.copy()
)


def _keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into a key of two uint64 values. Keys of oversized words are never cached."""
    ngrams = byte_ngrams(np.pad(data, (0, 16)))
    sizes = np.minimum(sizes, MAX_KEY_BYTES + 1)
    low = ngrams[starts] & KEY_MASKS[0][sizes]
    high = ngrams[starts + 8] & KEY_MASKS[1][sizes]
    return low, high | sizes.astype(np.uint64) << np.uint64(56)


class WordMapper:
    """Encodes texts as numeric values, converting each word independently of its context.

    `find_starts` marks the first byte of each word; every byte belongs to a word.
    `convert` returns a list of values per word. Lists of up to `width` values are cached in a
    fixed-size hash table with `slots` entries. The cache affects performance but never the result.
    """

    def __init__(
        self,
        find_starts: Callable[[np.ndarray], np.ndarray],
        convert: Callable[[list[str]], pa.LargeListArray],
        width: int,
        slots: int = 1 << 20,
    ):
        self._find_starts = find_starts
        self._convert = convert
        self._width = width
        self._low, self._high = np.zeros((2, slots), np.uint64)
        self._counts = np.zeros(slots, np.uint8)
        self._values = np.zeros(slots * width, convert([]).values.to_numpy().dtype)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` and return the flattened values and per-text offsets."""
        data, text_offsets = flatten_to_bytes(texts)
        is_start = np.append(self._find_starts(data), True)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        values, offsets = self._look_up(data, word_offsets)
        return values, offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(word_offsets)
        low, high = _keys(data, word_offsets[:-1], sizes)
        slots = (mix64(mix64(low) + high) % np.uint64(len(self._counts))).view(np.int64)
        misses = np.flatnonzero(
            (self._low.take(slots) != low) | (self._high.take(slots) != high)
        )

        dict_array = (
            to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        )
        unique_words = dict_array.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = self._convert(unique_words.tolist())
        dict_indices = dict_array.indices.to_numpy()
        miss_values = encoded.values.to_numpy()
        miss_offsets = encoded.offsets.to_numpy()

        counts = self._counts.take(slots).astype(np.int64)
        counts[misses] = miss_counts = np.diff(miss_offsets)[dict_indices]
        offsets = lengths_to_offsets(counts)
        values = self._values.take(
            concat_ranges(slots * self._width, counts), mode="clip"
        )
        source_indices = concat_ranges(miss_offsets[dict_indices], miss_counts)
        values[concat_ranges(offsets[misses], miss_counts)] = miss_values[
            source_indices
        ]

        cacheable = misses[
            (sizes[misses] <= MAX_KEY_BYTES) & (miss_counts <= self._width)
        ]
        dest, first_indices = np.unique(slots[cacheable], return_index=True)
        new = cacheable[first_indices]
        self._low[dest], self._high[dest], self._counts[dest] = (
            low[new],
            high[new],
            counts[new],
        )
        values_to_cache = values[concat_ranges(offsets[new], counts[new])]
        self._values[concat_ranges(dest * self._width, counts[new])] = values_to_cache
        return values, offsets
