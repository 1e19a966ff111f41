"""Tests for benchmark matching and its Hamming index. All benchmark items are synthetic."""

import math
import re

import numpy as np
import pytest

from shopmill.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from shopmill.llm.hamming import HammingIndex, WindowBitCounts
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, to_tuples


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def count_words(text):
    return len(re.findall(r"中|[^\W中]+", text))


@pytest.mark.parametrize("radius", [0, 2, 3, 4, 9, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, False)) for n in range(4000)
    ]
    probes = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(probes), expected)


@pytest.mark.parametrize("size", [1, 12, 255])
def test_window_bit_counts_compute_simhash_per_window(size):
    word_hashes = np.random.default_rng(1).integers(
        0, 2**64, 1500, dtype=np.uint64
    ) | np.uint64(3)
    starts = np.arange(0, 1200, 97)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (word_hashes[start : start + size] >> bit & 1).sum() > size
        )
        for start in starts
    ]
    assert WindowBitCounts(word_hashes).fingerprints(starts, size).tolist() == expected


def test_finds_exact_matches_of_any_length_and_offset_with_sharded_index(spark):
    items = [
        (size, generate_text(size, 1000 + size)) for size in [*range(5, 70), 254, 700]
    ]
    rows = [
        (100 + n, generate_text(n % 23, n) + text + generate_text(n % 3, n + 1))
        for n, text in items
    ]
    expected = [
        (100 + n, n, 1.0, count_words(generate_text(n % 23, n))) for n, _ in items
    ]
    rows.append(
        (99, generate_text(70_000, 99) + items[20][1].upper().replace(" ", " … "))
    )
    expected.append((99, 25, 1.0, count_words(generate_text(70_000, 99))))
    docs = documents(spark, rows + generate_edge_case_rows())
    settings = MatchSettings(words_per_index=2000)
    matches = find_benchmark_matches(docs, benchmark(spark, items), settings)
    assert_same_rows(matches.drop("text_hash"), expected)


def test_matches_near_duplicates_but_not_reversed_items(spark):
    items = [(n, generate_text(50, 2000 + n).split()) for n in range(100)]
    edited_items = [
        (n, [*words[: n % 50], "edit", *words[n % 50 + 1 :]]) for n, words in items
    ]
    reversed_items = [(1000 + n, words[::-1]) for n, words in items]
    rows = [
        (n, generate_text(30, n) + " ".join(words))
        for n, words in edited_items + reversed_items
    ]
    benchmark_df = benchmark(spark, [(n, " ".join(words)) for n, words in items])
    matches = to_tuples(
        find_benchmark_matches(documents(spark, rows), benchmark_df).select(
            "doc_id", "item_id"
        )
    )
    assert len(matches) >= 97
    assert all(doc_id == item_id for doc_id, item_id in matches)


def test_downweights_instruction_shared_by_all_items(spark):
    instruction = "".join(f"word{n} " for n in range(44))
    items = benchmark(
        spark, [(n, f"{instruction} question{n} answer{n}") for n in range(40)]
    )
    docs = documents(spark, [(1, instruction + generate_text(20, 1))])
    similarities = find_benchmark_matches(
        docs, items, MatchSettings(min_similarity=0.1)
    ).select("similarity")
    weighted_similarity = 40 * math.log(2) / (40 * math.log(2) + 2 * math.log(41))
    assert weighted_similarity < 0.8 < 40 / 42
    assert_same_rows(similarities, [(weighted_similarity,)] * 40)


def test_flags_and_drops_per_row_with_edge_case_documents_and_items(spark):
    item = generate_text(20, 500)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "One")]
    )
    contaminated_rows = [(8, item), (None, item), (50, item), (50, item)]
    docs = documents(spark, generate_edge_case_rows() + contaminated_rows)
    expected = [(doc_id, False, 0, 0.0) for doc_id, _ in generate_edge_case_rows()]
    expected += [(doc_id, True, 2, 1.0) for doc_id, _ in contaminated_rows]
    assert_same_rows(flag_contaminated(docs, items), expected)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), generate_edge_case_rows())


def test_empty_tables(spark):
    rows = [(1, generate_text(9, 1))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).count() == 0
