"""SimHash fingerprints for word windows and an index for Hamming radius search."""

from functools import cache

import numpy as np

from shopmill.llm.common.arrays import lengths_to_offsets, concat_ranges

NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16

# The count for each bit position must fit in one byte.
MAX_WINDOW_WORDS = 255


class WindowBitCounts:
    """Prefix sums of word hash bits, used to compute any window's SimHash with one subtraction."""

    def __init__(self, words: np.ndarray):
        # Pack eight counters into each uint64. Carries cancel out when prefix sums are subtracted.
        bits = np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._running = np.zeros((len(words) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._running[1:])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the SimHash (strict bitwise majority) of the `size` words at each start."""
        bit_counts = self._running.take(starts + size, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return np.packbits(bit_counts.view(np.uint8) > size // 2).view(np.uint64)


@cache
def _bit_flip_masks(max_bits: int) -> np.ndarray:
    """Return all 16-bit masks with at most `max_bits` bits set."""
    values = np.arange(BLOCK_VALUES).astype(np.uint16)
    return values[np.bitwise_count(values) <= max_bits]


def _get_block(fingerprints: np.ndarray, block_idx: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block_idx::NUM_BLOCKS]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    The radius is split across blocks so that a fingerprint outside every per-block radius is also
    outside the overall radius. Each block indexes an entry under all values within its radius, so
    a search has no false negatives and needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block_idx in range(min(NUM_BLOCKS, radius + 1)):
            masks = _bit_flip_masks((radius - block_idx) // NUM_BLOCKS)
            keys = (_get_block(fingerprints, block_idx)[:, None] ^ masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(masks)).astype(np.int32)
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and entry indices of all pairs within the Hamming radius."""
        matches = []
        for block_idx, (occupied, offsets, entries) in enumerate(self._tables):
            keys = _get_block(probes, block_idx).astype(np.intp)
            probe_idx = np.flatnonzero(occupied.take(keys))
            keys = keys.take(probe_idx)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            probe_idx = np.repeat(probe_idx, counts)
            entry_idx = entries.take(concat_ranges(starts, counts))
            distances = np.bitwise_count(
                probes.take(probe_idx) ^ self._fingerprints.take(entry_idx)
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            matches.append(
                probe_idx[in_radius] * len(self._fingerprints) + entry_idx[in_radius]
            )
        return np.divmod(np.unique(np.concatenate(matches)), len(self._fingerprints))
