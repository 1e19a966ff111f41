"""Text segmentation that gives identical fixed-length substrings the same routing key.

A substring's anchor is its minimizer: the half-length n-gram with the smallest hash. Identical
substrings therefore have identical anchors. Adjacent substrings usually share an anchor and are
grouped into a segment, a short span of text that covers about a dozen substrings.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopmill.llm.common.arrays import ngram_offsets, byte_ngrams, concat_ranges, mix64

STRINGS_PER_STEP = 1 << 15
POSITION_MASK = np.uint64(0xFFFFFF)


class Segments(NamedTuple):
    """Parallel arrays of each segment's start offset, substring count and routing key."""

    starts: np.ndarray
    counts: np.ndarray
    routes: np.ndarray

    @classmethod
    def join(cls, parts: list["Segments"]) -> "Segments":
        return cls(*map(np.concatenate, zip(*parts)))

    def where(self, indexer: np.ndarray) -> "Segments":
        return Segments(*(column[indexer] for column in self))


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each `length`-byte substring's anchor hash, with the anchor offset in the low bits."""
    anchor_bytes = length // 2
    ngrams = byte_ngrams(data).copy()
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in ngram_offsets(anchor_bytes):
        hashes += ngrams[offset : offset + len(hashes)]
        hashes = mix64(hashes)
    hashes &= ~POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    width, window_size = 1, length - anchor_bytes + 1
    while step := min(width, window_size - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def split_segments(
    data: np.ndarray, bounds: np.ndarray, places: range, length: int
) -> Segments:
    """Segment the substrings starting at `places`, excluding any that cross document `bounds`."""
    parts = []
    for batch_start in places[::STRINGS_PER_STEP]:
        batch_end = min(batch_start + STRINGS_PER_STEP, places.stop)
        anchors = _compute_anchors(data[batch_start : batch_end + length - 1], length)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            bounds[slice(*np.searchsorted(bounds, [batch_start, batch_end]))]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        routing_keys = mix64(mix64(anchors[starts] | POSITION_MASK))
        parts.append(
            Segments(
                starts + batch_start,
                np.diff(starts, append=batch_end - batch_start),
                routing_keys,
            )
        )
    starts, counts, routing_keys = Segments.join(parts)
    text_ends = bounds[np.searchsorted(bounds, starts, side="right")]
    counts = np.minimum(counts, text_ends - starts - length + 1)
    return Segments(starts, counts, routing_keys).where(counts > 0)


def explode_segments(data: np.ndarray, segments: Segments, length: int) -> Segments:
    """Explode `segments` into one segment per substring, keyed by a hash of the full substring."""
    starts = concat_ranges(segments.starts, segments.counts)
    ngrams = byte_ngrams(data)
    routing_keys = np.zeros(len(starts), np.uint64)
    for offset in ngram_offsets(length):
        routing_keys = mix64(routing_keys + ngrams[starts + offset])
    return Segments(starts, np.ones_like(starts), mix64(routing_keys))


def segment_texts(data: np.ndarray, segments: Segments, length: int) -> pa.Array:
    """Return segments as Arrow binary views (length, prefix, buffer index, offset) into `data`."""
    views = np.zeros((len(segments.starts), 4), "<u4")
    views[:, 0] = segments.counts + length - 1
    views[:, 1] = byte_ngrams(data)[segments.starts]
    views[:, 3] = segments.starts
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(views), buffers)
