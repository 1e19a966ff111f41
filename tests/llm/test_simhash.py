"""Test SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopmill.llm.queries import near_duplicates
from shopmill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    shard_masks,
    candidate_tile_pairs,
)
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, to_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = []
    for fingerprint in set(fingerprints):
        connected_groups = [
            g
            for g in groups
            if any(((fingerprint ^ other) % 2**64).bit_count() <= 4 for other in g)
        ]
        groups = [group for group in groups if group not in connected_groups]
        groups.append(frozenset({fingerprint}.union(*connected_groups)))
    return set(groups)


def flip_random_bits(fingerprint, num_bits, rng):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def corpus():
    text = generate_text(900, 77)
    edited_rows = [
        (40 + n, text[: 300 * n] + " edit " + text[300 * n :]) for n in range(8)
    ]
    return [
        *generate_edge_case_rows(),
        *edited_rows,
        (60, text.upper().replace("É", "é").replace("Ñ", "ñ")),
    ]


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in corpus()]
    group_by_fingerprint = {
        member: group
        for group in reference_groups(f for _, f in rows)
        for member in group
    }
    expected = []
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if other_fingerprint in group_by_fingerprint[fingerprint]
            and other_id is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert max(map(len, group_by_fingerprint.values())) > 3
    documents(spark, corpus()).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(near_duplicates(spark, str(tmp_path)), expected)


def test_small_tiles_preserve_connectivity_in_chains_and_dense_clusters(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    fingerprints = [
        flip_random_bits(centre, rng.randint(0, 3), rng) for _ in range(300)
    ]
    for _ in range(100):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(5):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([4, 4, 5]), rng)
            )
    fingerprints = [value - 2**64 * (value >= 2**63) for value in fingerprints]
    fingerprints_df = create_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(fingerprints)
    )
    grouped = group_fingerprints(fingerprints_df, tile_size=8).groupBy("group")
    actual = to_tuples(grouped.agg(F.collect_set("fingerprint")))
    assert {frozenset(members) for _, members in actual} == reference_groups(
        fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
@pytest.mark.parametrize("key_bits", [3, 12, 13, 22])
def test_fingerprints_within_hamming_radius_share_a_shard(radius, key_bits):
    rng = random.Random(4)
    masks = shard_masks(radius, key_bits)
    for _ in range(500):
        differing_bits = flip_random_bits(0, radius, rng)
        assert any(differing_bits & mask == 0 for mask in masks)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    tiles = [(0, popcount, 0, [popcount]) for popcount in (30, 34, 35)]
    tiles = create_df(
        spark, "shard int, ones int, part int, members array<bigint>", tiles
    )
    pairs_df = candidate_tile_pairs(tiles, 4).select("ones", "other_ones")
    assert_same_rows(pairs_df, [(30, 30), (30, 34), (34, 34), (34, 35), (35, 35)])


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(200, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (8, ""),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text_a), (3, text_b), (None, text_c), (7, None)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
