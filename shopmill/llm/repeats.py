"""Exact substring deduplication across documents, using one set of suffix arrays per bucket.

A corpus-wide suffix array would not fit on one machine, and a row per byte would shuffle many
times the corpus size. Instead, documents are hash-partitioned into blocks once, and anchors (see
`segments`) are hash-partitioned into buckets. Blocks send buckets two rounds of requests:

1. Count each anchor's occurrences. A substring with a unique anchor cannot be a duplicate.
2. Check whether each substring of the remaining segments occurs in a document with a smaller id.
   A bucket resolves this by sorting its segments' suffixes with bucket-pointer refinement.

A block sends each distinct anchor or segment once, in compressed payloads, and responses preserve
request order. To avoid skew, substrings with a very frequent anchor are routed individually across
all buckets. Hashes are used only for routing; equality is determined by comparing bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.common.arrays import (
    NGRAM_BYTES,
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from shopmill.llm.common.corpus import select_texts
from shopmill.llm.common.shipping import ship_package
from shopmill.llm.segments import (
    Segments,
    split_segments,
    segment_texts,
    explode_segments,
)
from shopmill.llm.suffix_array import find_min_owners

UNIQUE, SHARED, FREQUENT = range(3)
MAX_DOC_ID = np.iinfo(np.int64).max
BLOCKS_PER_BUCKET = 2

# Each bucket sorts its segments in this many independent batches to keep the arrays small.
LOTS = 16

PAYLOAD_COLUMNS = "block bigint, stretch bigint, bucket bigint, parcel binary"
PAYLOAD_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "stretch": pa.int64(),
        "bucket": pa.int64(),
        "parcel": pa.binary(),
    }
)
RESULT_COLUMNS = """
    doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"""


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. Only `min_bytes` affects results; the others tune performance."""

    min_bytes: int = 50
    block_bytes: int = 3 << 20
    frequent_from: int = 20_000


def _serialize_payload(*arrays: np.ndarray) -> bytes:
    sizes = np.array([array.nbytes for array in arrays], np.uint32)
    return zstandard.compress(b"".join([sizes, *arrays]), 1)


def _deserialize_payloads(
    rows: pa.Table, *dtypes: type
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the arrays concatenated across payloads, and the payload offsets in the first one."""
    columns = [[np.zeros(0, dtype)] for dtype in dtypes]
    for payload in rows["parcel"].to_pylist():
        buffer = memoryview(zstandard.decompress(payload))
        sizes = np.frombuffer(buffer, np.uint32, len(dtypes))
        byte_ranges = pairwise(lengths_to_offsets(sizes) + sizes.nbytes)
        for column, dtype, (start, end) in zip(columns, dtypes, byte_ranges):
            column.append(np.frombuffer(buffer[start:end], dtype))
    return list(map(np.concatenate, columns)), lengths_to_offsets(
        list(map(len, columns[0][1:]))
    )


def _build_responses(
    questions: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Replace each request payload in `questions` with its slice of `results`."""
    payloads = [
        _serialize_payload(results[start:end]) for start, end in pairwise(offsets)
    ]
    return questions.drop_columns("parcel").append_column(
        "parcel", pa.array(payloads, pa.binary())
    )


def _deduplicate_strings(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, their minimum doc ids, and each input's dictionary index."""
    encoded = strings.dictionary_encode()
    indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, indices, doc_ids)
    return encoded.dictionary.cast(pa.large_binary()), min_doc_ids, indices


def _classify_anchors(questions: pa.Table, settings: RepeatSettings) -> pa.Table:
    """Classify one bucket's anchors as UNIQUE, SHARED or FREQUENT (round 1)."""
    (hashes, counts), offsets = _deserialize_payloads(questions, np.uint32, np.uint32)
    indices = pa.array(hashes).dictionary_encode().indices.to_numpy()
    totals = np.bincount(indices, counts)
    anchor_classes = np.select(
        [totals == 1, totals < settings.frequent_from], [UNIQUE, SHARED], FREQUENT
    )
    return _build_responses(
        questions, anchor_classes.astype(np.uint8)[indices], offsets
    )


def _resolve_duplicate_strings(
    questions: pa.Table, settings: RepeatSettings
) -> pa.Table:
    """Flag one bucket's substrings that also occur in a document with a smaller id (round 2)."""
    length = settings.min_bytes
    arrays, offsets = _deserialize_payloads(
        questions, np.int32, np.int64, np.uint8, np.uint8
    )
    counts, doc_ids, batch_ids, data = arrays
    requested = to_binary_array(data, lengths_to_offsets(counts + length - 1))
    segments, segment_doc_ids, indices = _deduplicate_strings(requested, doc_ids)
    sizes = pc.binary_length(segments).to_numpy() - length + 1
    segment_batch_ids = np.empty(len(segments), np.uint8)
    segment_batch_ids[indices] = batch_ids

    segment_offsets = lengths_to_offsets(sizes)
    min_doc_ids = np.empty(segment_offsets[-1], np.int64)
    for batch_id in np.unique(segment_batch_ids):
        selected = np.flatnonzero(segment_batch_ids == batch_id)
        text, bounds = flatten_to_bytes(segments.take(selected))
        starts = concat_ranges(bounds[:-1], sizes[selected])
        batch_doc_ids = np.repeat(segment_doc_ids[selected], sizes[selected])
        min_doc_ids[concat_ranges(segment_offsets[selected], sizes[selected])] = (
            find_min_owners(text, starts, batch_doc_ids, length)
        )
    is_duplicate = min_doc_ids[
        concat_ranges(segment_offsets[indices], counts)
    ] < np.repeat(doc_ids, counts)
    return _build_responses(
        questions, is_duplicate, lengths_to_offsets(counts)[offsets]
    )


@dataclass
class _CandidateSegments:
    """A chunk's candidate duplicate segments. Distinct segments are sorted by routing key."""

    segments: Segments
    owners: np.ndarray
    numbers: np.ndarray
    distinct: pa.Array
    distinct_owners: np.ndarray
    distinct_routes: np.ndarray


class _TextBlock:
    """The concatenated texts of one block. Large blocks are processed in chunks (stretches)."""

    def __init__(self, rows: pa.Table, buckets: int, settings: RepeatSettings):
        # Responses are matched by position, so row order must be the same in every task attempt.
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._ids = self._rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self._data, self._bounds = flatten_to_bytes(self._rows["text"].combine_chunks())
        self._buckets = buckets
        self._length = settings.min_bytes
        self._stretch_bytes = 2 * settings.block_bytes

    def _stretches(self) -> Iterator[tuple[int, Segments]]:
        positions = range(len(self._data) - self._length + 1)
        for chunk_start in positions[:: self._stretch_bytes]:
            chunk = positions[chunk_start : chunk_start + self._stretch_bytes]
            yield chunk_start, split_segments(
                self._data, self._bounds, chunk, self._length
            )

    def _parcels(
        self,
        chunk_start: int,
        routing_keys: np.ndarray,
        slice_arrays: Callable[[int, int], tuple],
    ) -> Iterator[dict]:
        """Yield a payload row per target bucket. `routing_keys` must be sorted."""
        buckets = (routing_keys >> np.uint64(32)) * np.uint64(
            self._buckets
        ) >> np.uint64(32)
        target_buckets, starts = np.unique(buckets, return_index=True)
        source = {"block": self._rows["block"][0].as_py(), "stretch": chunk_start}
        for bucket, (start, end) in zip(
            target_buckets.tolist(), pairwise([*starts, len(routing_keys)])
        ):
            yield dict(
                source,
                bucket=bucket,
                parcel=_serialize_payload(*slice_arrays(start, end)),
            )

    @staticmethod
    def _answers(responses: pa.Table, chunk_start: int) -> np.ndarray:
        chunk_responses = responses.filter(
            pc.equal(responses["stretch"], chunk_start)
        ).sort_by("bucket")
        return _deserialize_payloads(chunk_responses, np.uint8)[0][0]

    def _suspects(
        self, segments: Segments, anchor_classes: np.ndarray
    ) -> _CandidateSegments:
        anchor_classes = anchor_classes[
            np.unique(segments.routes, return_inverse=True)[1]
        ]
        exploded = explode_segments(
            self._data, segments.where(anchor_classes == FREQUENT), self._length
        )
        segments = Segments.join([segments.where(anchor_classes == SHARED), exploded])
        segments = segments.where(np.argsort(segments.routes, kind="stable"))
        doc_ids = self._ids[
            np.searchsorted(self._bounds, segments.starts, side="right") - 1
        ]
        strings = segment_texts(self._data, segments, self._length)
        distinct, min_doc_ids, indices = _deduplicate_strings(strings, doc_ids)
        routing_keys = np.empty(len(distinct), np.uint64)
        routing_keys[indices] = segments.routes
        return _CandidateSegments(
            segments, doc_ids, indices, distinct, min_doc_ids, routing_keys
        )

    def ask_about_anchors(self) -> Iterator[dict]:
        for chunk_start, segments in self._stretches():
            routing_keys, counts = np.unique(segments.routes, return_counts=True)
            # Anchors whose 32-bit hashes collide count as one, at worst causing an extra lookup.
            hashes, counts = routing_keys.astype(np.uint32), counts.astype(np.uint32)
            yield from self._parcels(
                chunk_start, routing_keys, lambda a, b: (hashes[a:b], counts[a:b])
            )

    def ask_about_strings(self, anchor_classes: pa.Table) -> Iterator[dict]:
        for chunk_start, segments in self._stretches():
            candidates = self._suspects(
                segments, self._answers(anchor_classes, chunk_start)
            )
            text, bounds = flatten_to_bytes(candidates.distinct)
            counts = (np.diff(bounds) - self._length + 1).astype(np.int32)
            doc_ids, routing_keys = (
                candidates.distinct_owners,
                candidates.distinct_routes,
            )
            batch_ids = (routing_keys % np.uint64(LOTS)).astype(np.uint8)
            yield from self._parcels(
                chunk_start,
                routing_keys,
                lambda a, b: (
                    counts[a:b],
                    doc_ids[a:b],
                    batch_ids[a:b],
                    text[bounds[a] : bounds[b]],
                ),
            )

    def _repeated_starts(
        self, anchor_classes: pa.Table, duplicate_flags: pa.Table
    ) -> np.ndarray:
        """Return a mask of the start positions of substrings that occur in an earlier document."""
        is_duplicate = np.zeros(len(self._data), bool)
        for chunk_start, segments in self._stretches():
            candidates = self._suspects(
                segments, self._answers(anchor_classes, chunk_start)
            )
            (starts, counts, _), indices = candidates.segments, candidates.numbers
            offsets = lengths_to_offsets(
                pc.binary_length(candidates.distinct).to_numpy() - self._length + 1
            )
            seen_in_bucket = self._answers(duplicate_flags, chunk_start)[
                concat_ranges(offsets[indices], counts)
            ]
            seen_in_chunk = np.repeat(
                candidates.distinct_owners[indices] < candidates.owners, counts
            )
            is_duplicate[concat_ranges(starts, counts)] = seen_in_bucket | seen_in_chunk
        return is_duplicate

    def remove_repeats(
        self, anchor_classes: pa.Table, duplicate_flags: pa.Table
    ) -> pa.Table:
        edges = np.flatnonzero(
            np.diff(
                self._repeated_starts(anchor_classes, duplicate_flags), prepend=False
            )
        )
        starts = edges[::2]
        ends = edges[1::2] + self._length - 1
        doc_indices = np.searchsorted(self._bounds, starts, side="right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        doc_indices = doc_indices[is_boundary[:-1]]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self._data)
        )
        retained_bytes = self._data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self._bounds)))
        doc_starts = self._bounds[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        columns = {
            "doc_id": self._rows["doc_id"],
            "n_bytes": np.diff(self._bounds),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                retained_bytes,
                self._bounds - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
        return pa.table(columns)


def _to_payload_table(payload_rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(payload_rows), PAYLOAD_SCHEMA)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal removed `spans` and the
    `kept` UTF-8 bytes. Substrings never cross document boundaries and are matched against the
    original input. Rows with the same id are not deduplicated against each other. Null ids sort
    last, and null text is treated as empty.
    """
    if settings.min_bytes < 2 * NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * NGRAM_BYTES}")
    spark = docs.sparkSession
    ship_package(spark)
    corpus = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    total_bytes = corpus.agg(F.sum(F.length("text") + NGRAM_BYTES)).first()[0] or 0
    min_buckets = math.ceil(total_bytes / (settings.block_bytes * BLOCKS_PER_BUCKET))
    buckets = max(min_buckets, spark.sparkContext.defaultParallelism)

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        return _to_payload_table(
            _TextBlock(rows, buckets, settings).ask_about_anchors()
        )

    def build_substring_requests(rows: pa.Table, anchor_classes: pa.Table) -> pa.Table:
        return _to_payload_table(
            _TextBlock(rows, buckets, settings).ask_about_strings(anchor_classes)
        )

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        is_final = responses["final"]
        anchor_classes = responses.filter(pc.invert(is_final))
        duplicate_flags = responses.filter(is_final)
        return _TextBlock(rows, buckets, settings).remove_repeats(
            anchor_classes, duplicate_flags
        )

    def process_requests(
        questions: DataFrame, handler: Callable[..., pa.Table]
    ) -> DataFrame:
        by_bucket = questions.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda rows: handler(rows, settings), PAYLOAD_COLUMNS
        )

    # All three passes over the blocks are in one query plan, so they reuse the same text shuffle.
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets * BLOCKS_PER_BUCKET))
    blocks = corpus.withColumn("block", block_id).groupBy("block")
    anchor_classes = process_requests(
        blocks.applyInArrow(build_anchor_requests, PAYLOAD_COLUMNS), _classify_anchors
    )
    cogrouped = blocks.cogroup(anchor_classes.groupBy("block"))
    duplicate_flags = process_requests(
        cogrouped.applyInArrow(build_substring_requests, PAYLOAD_COLUMNS),
        _resolve_duplicate_strings,
    )
    responses = anchor_classes.withColumn("final", F.lit(False)).union(
        duplicate_flags.select("*", F.lit(True))
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        deduplicate_block, RESULT_COLUMNS
    )
