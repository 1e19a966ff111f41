"""Wavelet matrix (Claude and Navarro, 2012) for storing the token ids of one shard."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WORDS_PER_BLOCK = 4
BLOCK_BITS = 64 * WORDS_PER_BLOCK


class BitPlane:
    """A bit vector supporting rank and select. The rank directory adds 12.5% space overhead."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self._length = packed, length

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded_size = (self._length // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return np.frombuffer(self.packed.ljust(padded_size, b"\0"), "<u8").reshape(
            -1, WORDS_PER_BLOCK
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.uint32)
        return np.cumsum(popcounts, dtype=np.uint32) - popcounts

    @cached_property
    def zeros(self) -> int:
        return self._length - int(np.bitwise_count(self._blocks).sum())

    def get(self, places: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.packed, np.uint8)[places >> 3] >> (places & 7) & 1

    def rank(self, bit: int | np.ndarray, places: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position in `places`."""
        block_indices, bit_offsets = np.divmod(places, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        )
        masks = (np.uint64(1) << mask_widths.astype(np.uint64)) - np.uint64(1)
        ones_in_block = np.bitwise_count(self._blocks[block_indices] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block_indices] + ones_in_block
        return np.where(bit, ones, places - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, side="right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of ids stored as one plane per bit, most significant bit first.

    After each plane, the ids are stably sorted by that bit, so equal ids end up contiguous. Rank
    maps an element's position to the next plane, and select maps it to the previous one.
    """

    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            is_set = ids & (1 << shift) != 0
            planes.append(np.packbits(is_set, bitorder="little").tobytes())
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the sorts from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            is_set = plane.bits()
            unsorted = np.empty_like(ids)
            unsorted[np.flatnonzero(~is_set)] = ids[: plane.zeros]
            unsorted[np.flatnonzero(is_set)] = ids[plane.zeros :] | (1 << shift)
            ids = unsorted
        return ids

    def access(self, places: np.ndarray) -> np.ndarray:
        """Return the id at each position in `places`."""
        ids = np.zeros(len(places), np.int64)
        for plane in self.planes:
            bits = plane.get(places)
            ids = 2 * ids + bits
            places = plane.rank(bits, places) + bits * plane.zeros
        return ids

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        shifts = reversed(range(len(self.planes)))
        return [
            (plane, token_id >> shift & 1) for plane, shift in zip(self.planes, shifts)
        ]

    def _final_places(self, token_id: int) -> range:
        """Return the range of positions that `token_id` occupies after the final sort."""
        if not 0 <= token_id < 1 << len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for plane, bit in self._path(token_id):
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return range(*bounds)

    def count(self, token_id: int) -> int:
        """Count the occurrences of `token_id`."""
        return len(self._final_places(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        final_range = self._final_places(token_id)
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
