"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

A tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound
on Hamming distance, so only tiles whose popcounts differ by at most `max_distance` are paired.
Each pair is compared exhaustively using NumPy's XOR and bit count.

To avoid work that is quadratic in the corpus size, tiles are built within shards of bounded
expected size. Each fingerprint is replicated to a few shards, chosen so that any two fingerprints
within `max_distance` share at least one. No matches are missed at any corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopmill.llm.common.components import (
    find_connected_components,
    find_local_components,
)
from shopmill.llm.common.corpus import select_texts, text_or_empty
from shopmill.llm.common.shipping import Batches, map_batches
from shopmill.llm.common.skew import (
    salted_left_join,
    coalesce_by_row_count,
    with_group_aggregates,
)
from shopmill.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 2048
TILES_PER_SHARD = 8
CELLS_PER_STEP = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the word shingle hashes, including duplicates.
    Only A-Z are lowercased. Text with fewer than `shingle_words` words forms a single shingle,
    and text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprint_partition(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            simhash(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.binary())
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def shard_masks(max_distance: int, key_bits: int) -> list[int]:
    """Return masks of up to `key_bits` bits such that near-duplicates agree on at least one.

    By the pigeonhole principle, if the bits are split into `max_distance + matching_blocks`
    blocks, at least `matching_blocks` of them must be identical.
    """
    matching_blocks = 1
    while (
        matching_blocks * (BITS // (max_distance + matching_blocks)) < key_bits
        and matching_blocks < max_distance
    ):
        matching_blocks += 1
    num_blocks = max_distance + matching_blocks
    masks = []
    for key_blocks in combinations(range(num_blocks), matching_blocks):
        bits = [bit for bit in range(BITS - 1) if bit % num_blocks in key_blocks]
        masks.append(sum(1 << bit for bit in bits[:key_bits]))
    return masks


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Return tiles as rows of `shard`, `ones` (popcount), `part` and `members`.

    Each (shard, popcount) group is hash-partitioned into parts of up to about `tile_size` members.
    """
    fingerprint = F.col("fingerprint")
    shard_keys = [
        F.struct(F.lit(index).alias("mask"), fingerprint.bitwiseAND(mask).alias("bits"))
        for index, mask in enumerate(masks)
    ]
    sharded = fingerprints.select(
        fingerprint,
        F.explode(F.array(shard_keys)).alias("shard"),
        F.bit_count(fingerprint).alias("ones"),
    )
    with_part_counts = with_group_aggregates(
        sharded,
        ["shard", "ones"],
        ["fingerprint"],
        parts=F.ceil(F.count("*") / tile_size),
    )
    part = F.pmod(F.xxhash64(fingerprint), F.col("parts")).alias("part")
    return with_part_counts.groupBy("shard", "ones", part).agg(
        F.collect_list(fingerprint).alias("members")
    )


def candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique tile pairs per shard whose popcounts differ by at most `max_distance`."""
    tile_keys = tiles.select("shard", "ones", "part")
    right_tiles = tiles.toDF("shard", "other_ones", "other_part", "others")
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + max_distance))
    return (
        tile_keys.withColumn("other_ones", candidate_popcounts)
        .join(right_tiles.drop("others"), ["shard", "other_ones"])
        .where(
            (F.col("ones") < F.col("other_ones"))
            | (F.col("part") <= F.col("other_part"))
        )
        .join(tiles, ["shard", "ones", "part"])
        .join(right_tiles, ["shard", "other_ones", "other_part"])
    )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows_per_step = max(CELLS_PER_STEP // len(right), 1)
    for start in range(0, len(left), rows_per_step):
        distances = np.bitwise_count(left[start : start + rows_per_step, None] ^ right)
        if distances.min() <= max_distance:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(right)
            )
            yield left[start + rows], right[columns]


def _compare_tiles(batches: Batches, max_distance: int) -> Batches:
    """Compare tile pairs and reduce each pair's matches to at most one edge per fingerprint."""
    for batch in batches:
        for pair in zip(batch["members"], batch["others"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            if matches := list(_find_close_pairs(left, right, max_distance)):
                nodes, roots = find_local_components(
                    *np.concatenate(matches, axis=1).view(np.int64)
                )
                if (is_non_root := nodes != roots).any():
                    yield pa.record_batch(
                        {"src": nodes[is_non_root], "dst": roots[is_non_root]}
                    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add a connected component label, `group`, to rows of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated first, so exact duplicates add no comparison cost.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError("max_distance must be between 0 and 10 bits")
    distinct = fingerprints.select("fingerprint").distinct()
    count = distinct.count()
    num_shards = max(count / (tile_size * TILES_PER_SHARD), TILES_PER_SHARD)
    masks = shard_masks(max_distance, math.ceil(math.log2(num_shards)))
    tiles = materialize(
        coalesce_by_row_count(
            _build_tiles(distinct, masks, tile_size), count * len(masks)
        )
    )
    pairs = candidate_tile_pairs(tiles, max_distance).select("members", "others")
    edges = map_batches(
        coalesce_by_row_count(pairs, count * len(masks) * (max_distance + 1)),
        partial(_compare_tiles, max_distance=max_distance),
        "src bigint, dst bigint",
    )
    components = find_connected_components(edges).toDF("fingerprint", "group")
    grouped = salted_left_join(fingerprints, components, ["fingerprint"], ["doc_id"])
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and near-duplicate `group` for each document."""
    fingerprints = map_batches(
        select_texts(docs).withColumn("text_hash", F.xxhash64("text")),
        partial(_fingerprint_partition, shingle_words=shingle_words),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. Null
    and blank texts have fingerprint 0 and are matched like any other text.
    """
    grouped = _group_documents(docs, shingle_words, max_distance)
    components = with_group_aggregates(
        grouped, ["group"], ["doc_id"], component_id=F.min("doc_id")
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, sorting null ids last.

    Identical rows are reduced to one. Different texts that share an id are evaluated separately.
    """
    doc_id = F.col("doc_id").cast("bigint")
    sort_keys = [
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
    ]
    canonical_keys = (
        _group_documents(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(F.struct(*sort_keys, "text_hash")).alias("first"))
        .select("first.*")
    )
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    keyed = docs.select(F.struct("*").alias("row"), *sort_keys, text_hash)
    deduplicated = keyed.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).dropDuplicates(canonical_keys.columns)
    return deduplicated.select("row.*")
