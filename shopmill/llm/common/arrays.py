"""Executor-side conversions between Arrow variable-length columns and flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
NGRAM_BYTES = 8


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `BATCH_BYTES` of `text`, plus one document."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // BATCH_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that begin at `starts[i]` and increase by `step`."""
    offsets = lengths_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_ngrams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-copy uint64 view of every full 8-byte sliding window in `data`."""
    return np.ndarray(
        len(data) - NGRAM_BYTES + 1, f"{byte_order}u8", data, strides=(1,)
    )


def ngram_offsets(length: int) -> tuple[int, ...]:
    """Return the offsets of the n-grams that together cover exactly `length` bytes."""
    return *range(0, length - NGRAM_BYTES, NGRAM_BYTES), length - NGRAM_BYTES


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to unsigned 64-bit `values`."""
    hashes = values * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes
