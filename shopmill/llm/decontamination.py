"""Detect documents that are contaminated with benchmark items.

Each document is scanned with sliding windows roughly the size of an item. Their SimHash
fingerprints are looked up in a multi-index of the items' windows, which returns all entries within
a Hamming radius. Each candidate is then verified by computing its exact similarity: the weighted
fraction of the item's word shingles present at that position in the document. Word comparison
ignores case and punctuation.

Verbatim copies are always detected, at any position. Edited copies are detected if at least one
window is within the radius. The benchmark is broadcast, so document text is not shuffled.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopmill.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_text_batches,
)
from shopmill.llm.common.corpus import select_texts, text_or_empty
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.skew import coalesce_by_row_count, with_group_aggregates
from shopmill.llm.common.words import WordMapper
from shopmill.llm.hamming import MAX_WINDOW_WORDS, HammingIndex, WindowBitCounts
from shopmill.sources.scratch import materialize

# In scripts written without spaces, each character is treated as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
WORD_OR_BREAK = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED_SCRIPTS}]]+|[{UNSPACED_SCRIPTS}\n]"
)

WORDS_PER_STEP = 1 << 15
WORDS_PER_CHECK = 1 << 19
SHARE_SLOTS = 1 << 20
TYPICAL_ITEM_WORDS = 50
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
    }
)
MATCH_COLUMNS = """
    doc_id bigint, text_hash bigint, item_id bigint, similarity double, first_word bigint"""


@dataclass(frozen=True)
class MatchSettings:
    """Matching thresholds and the size of each broadcast chunk of the benchmark."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 9
    # Larger benchmarks are split into chunks of about this size, each requiring one corpus scan.
    words_per_index: int = 100_000


def _hash_words(stretches: list[str]) -> pa.LargeListArray:
    """Hash the words in each text segment. Segments may contain only leading whitespace."""
    lines = "".join([f"{segment.lstrip()}\n" for segment in stretches])
    tokens = WORD_OR_BREAK.findall(unicodedata.normalize("NFKC", lines).casefold())
    hashes = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    is_break = hashes == xxh64_intdigest("\n")
    counts = np.diff(np.flatnonzero(is_break), prepend=-1) - 1
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), hashes[~is_break].view(np.int64)
    )


@cache
def _get_word_hash_mapper() -> WordMapper:
    return WordMapper(lambda data: data < ord("0"), _hash_words, width=1, slots=1 << 21)


def _hash_shingles(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the shingle of `size` words at each position in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        hashes = mix64(hashes + words[starts + offset].view(np.uint64))
    return hashes.view(np.int64)


def _stride(size: int) -> int:
    """Return the stride, in words, for document windows of `size` words."""
    return max(size // 5, 1)


def window_size(item_words: int) -> int:
    """Return the window size used to search for an item of `item_words` words.

    Sizes grow in steps of about 25% so that items of similar length share a size. Each item is
    indexed at every offset, covering at least one stride, so one always aligns with a document
    window.
    """
    size = 1
    while (next_size := size + max(size // 4, 1)) <= MAX_WINDOW_WORDS:
        if next_size + _stride(next_size) - 1 > item_words:
            break
        size = next_size
    return size


class ItemIndex:
    """Index of benchmark item windows, with the shingle weights needed to verify candidates."""

    def __init__(self, items: pa.Table, settings: MatchSettings):
        self._settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self._lengths = pc.list_value_length(items["words"]).to_numpy()
        # Each (item, shingle) pair is keyed by the shingle hash plus the item index.
        parent_indices = pc.list_parent_indices(items["shingles"]).to_numpy()
        keys, weights = (
            pc.list_flatten(items[col]).to_numpy() for col in ("shingles", "weights")
        )
        self._keys, unique_indices = np.unique(keys + parent_indices, return_index=True)
        norm_weights = weights / np.bincount(parent_indices, weights)[parent_indices]
        self._shares = norm_weights[unique_indices]
        self._greatest_shares = np.zeros(SHARE_SLOTS)
        np.maximum.at(self._greatest_shares, keys % SHARE_SLOTS, norm_weights)
        windows_by_size = defaultdict(list)
        for item_idx, words in enumerate(items["words"].to_numpy()):
            size = window_size(len(words))
            offsets = np.arange(len(words) - size + 1)
            fingerprints = WindowBitCounts(words).fingerprints(offsets, size)
            windows_by_size[size].append(
                (fingerprints, np.full_like(offsets, item_idx), offsets)
            )
        self._windows = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*windows))
            self._windows[size] = (
                HammingIndex(fingerprints, settings.radius),
                item_indices,
                offsets,
            )

    def _candidates(
        self, words: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidates as arrays of document indices, item indices and estimated starts."""
        chunk_starts = np.arange(0, len(words) + WORDS_PER_STEP, WORDS_PER_STEP)
        starts_by_size = {}
        for size in self._windows:
            counts = np.maximum((np.diff(doc_offsets) - size) // _stride(size) + 1, 0)
            starts = concat_ranges(doc_offsets[:-1], counts, _stride(size))
            starts_by_size[size] = np.split(
                starts, np.searchsorted(starts, chunk_starts[1:])
            )
        for chunk_idx, base in enumerate(chunk_starts[:-1]):
            bit_counts = WindowBitCounts(
                words[base : base + WORDS_PER_STEP + MAX_WINDOW_WORDS]
            )
            hits = [np.zeros((3, 0), np.int64)]
            for size, (index, item_indices, offsets) in self._windows.items():
                starts = starts_by_size[size][chunk_idx]
                probes, entries = index.search(
                    bit_counts.fingerprints(starts - base, size)
                )
                doc_indices = (
                    np.searchsorted(doc_offsets, starts[probes], side="right") - 1
                )
                hits.append(
                    [
                        doc_indices,
                        item_indices[entries],
                        starts[probes] - offsets[entries],
                    ]
                )
            if (candidates := np.concatenate(hits, axis=1)).size:
                yield candidates

    def _at_most(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the similarity between each span of `words` and any item.

        Repetitive text produces many overlapping candidates, so each position is hashed only once.
        """
        size = self._settings.shingle_words
        base = starts.min()
        starts, ends = starts - base, np.maximum(ends - size + 1, starts) - base
        coverage_deltas = np.bincount(starts, minlength=ends.max() + 1) - np.bincount(
            ends
        )
        covered = np.flatnonzero(np.cumsum(coverage_deltas))
        shingles = _hash_shingles(words, base + covered, size)
        max_weights = np.zeros(len(coverage_deltas) + 1)
        max_weights[covered + 1] = self._greatest_shares[shingles % SHARE_SLOTS]
        prefix_sums = np.cumsum(max_weights)
        return prefix_sums[ends] - prefix_sums[starts] + 1e-6

    def _verify(
        self, words: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's weighted shingle containment and first match position in its span."""
        size = self._settings.shingle_words
        num_keys = len(self._keys)
        counts = np.maximum(ends - starts - size + 1, 0)
        spans = np.repeat(np.arange(len(items)), counts)
        positions = concat_ranges(starts, counts)
        keys = _hash_shingles(words, positions, size) + items[spans]
        key_indices = np.searchsorted(self._keys, keys) % num_keys
        is_match = self._keys[key_indices] == keys
        matched = np.unique(spans[is_match] * num_keys + key_indices[is_match])
        first_positions = ends.copy()
        np.minimum.at(first_positions, spans[is_match], positions[is_match])
        similarities = np.bincount(
            matched // num_keys, self._shares[matched % num_keys], len(items)
        )
        return similarities.round(12), first_positions

    def matches(
        self, words: np.ndarray, doc_offsets: np.ndarray
    ) -> dict[tuple, tuple[float, int]]:
        """Return the best similarity and its earliest word offset per matching (document, item)."""
        best = {}
        min_similarity = self._settings.min_similarity
        for docs, items, item_starts in self._candidates(words, doc_offsets):
            lengths = self._lengths[items]
            margin = lengths // 4
            starts = np.maximum(item_starts - margin, doc_offsets[docs])
            ends = np.minimum(item_starts + lengths + margin, doc_offsets[docs + 1])
            eligible = np.flatnonzero(
                self._at_most(words, starts, ends) >= min_similarity
            )
            for chunk in np.array_split(
                eligible, lengths[eligible].sum() // WORDS_PER_CHECK + 1
            ):
                verified = self._verify(words, items[chunk], starts[chunk], ends[chunk])
                for doc, item, similarity, position in zip(
                    docs[chunk], items[chunk], *verified
                ):
                    if similarity >= min_similarity:
                        match = similarity, position - doc_offsets[doc]
                        candidates = match, best.get((doc, item), match)
                        best[doc, item] = max(candidates, key=lambda m: (m[0], -m[1]))
        return best


def _shingle_items(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_text_batches(batches):
        words, offsets = _get_word_hash_mapper()(batch["text"])
        items = np.split(words, offsets[1:-1])
        shingles = [
            np.unique(
                _hash_shingles(
                    item, np.arange(len(item) - shingle_words + 1), shingle_words
                )
            )
            for item in items
        ]
        arrays = [
            pa.array(column, pa.list_(pa.int64())) for column in (items, shingles)
        ]
        yield pa.record_batch(
            [batch["item_id"], *arrays], ["item_id", "words", "shingles"]
        )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return `key`, `item_id`, `words`, `shingles` and `weights` for the deduplicated items.

    Shingles are weighted by inverse document frequency across items, which down-weights
    boilerplate such as shared instructions.
    """
    shingled = map_batches(
        benchmark.select(
            F.col("item_id").cast("bigint"), text_or_empty().alias("text")
        ),
        partial(_shingle_items, shingle_words=shingle_words),
        "item_id bigint, words array<bigint>, shingles array<bigint>",
    )
    keyed = shingled.withColumn("key", F.xxhash64("item_id", "words"))
    estimated_words = benchmark.count() * TYPICAL_ITEM_WORDS
    items = materialize(
        coalesce_by_row_count(keyed.dropDuplicates(["key"]), estimated_words)
    )
    item_shingles = items.select("key", F.explode("shingles").alias("shingle"))
    idf = F.log1p(items.count() / F.count("*"))
    weighted = (
        with_group_aggregates(item_shingles, ["shingle"], ["key"], weight=idf)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("all"))
        .select(
            "key",
            F.col("all.shingle").alias("shingles"),
            F.col("all.weight").alias("weights"),
        )
    )
    return materialize(
        coalesce_by_row_count(
            items.drop("shingles").join(weighted, "key"), estimated_words
        )
    )


def _match_partition(
    batches: Batches, items: Broadcast, settings: MatchSettings
) -> Batches:
    index = None
    for batch in split_text_batches(batches):
        index = index or ItemIndex(items.value, settings)
        doc_keys = batch.select(["doc_id", "text_hash"]).to_pylist()
        matches = index.matches(*_get_word_hash_mapper()(batch["text"]))
        rows = [
            dict(
                doc_keys[doc],
                item_id=index.item_ids[item],
                similarity=score,
                first_word=offset,
            )
            for (doc, item), (score, offset) in matches.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    The output columns are `doc_id`, `text_hash` (distinguishes documents with duplicate or null
    ids), `item_id`, the best `similarity`, and `first_word` (word offset of the earliest match
    with that similarity). Null items and items shorter than one shingle never match. Duplicate
    items are counted once.
    """
    items = _build_weighted_items(benchmark, settings.shingle_words)
    total_words = items.agg(F.sum(F.size("words"))).first()[0] or 1
    num_chunks = math.ceil(total_words / settings.words_per_index)
    corpus = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    chunk_matches = []
    for chunk_idx in range(num_chunks):
        chunk_items = items.where(
            F.pmod("key", F.lit(num_chunks)) == chunk_idx
        ).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(chunk_items)
        match_fn = partial(_match_partition, items=broadcast_items, settings=settings)
        chunk_matches.append(materialize(map_batches(corpus, match_fn, MATCH_COLUMNS)))
        broadcast_items.unpersist()
    return reduce(DataFrame.union, chunk_matches)


def _join_by_document(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Wrap each document in a `row` struct and join `matches` on id (null-safe) and text hash."""
    rows = docs.select(
        F.struct("*").alias("row"), F.xxhash64(text_or_empty()).alias("row_hash")
    )
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    return rows.join(matches, same_id & (F.col("row_hash") == F.col("text_hash")), how)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `similarity` for each input row.

    Unmatched documents, including null or empty ones, get 0 for `n_items` and `similarity`.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, settings)
        .distinct()
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return _join_by_document(select_texts(docs), match_stats, "left").select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, unchanged."""
    matches = find_benchmark_matches(docs, benchmark, settings)
    return _join_by_document(docs, matches, "left_anti").select("row.*")
