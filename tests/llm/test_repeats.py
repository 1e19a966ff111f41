"""Test substring deduplication against a brute-force index of the corpus's substrings."""

import math
import random
import re

import numpy as np
import pytest

from shopmill.llm import suffix_array
from shopmill.llm.repeats import RepeatSettings, remove_repeats
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, to_tuples


def reference_substring_dedup(rows, min_bytes):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    doc_rank = {doc_id: math.inf if doc_id is None else doc_id for doc_id, _ in rows}
    min_rank_by_substring = {}
    for doc_id, text in sorted(encoded_rows, key=lambda row: -doc_rank[row[0]]):
        min_rank_by_substring.update(
            (text[i : i + min_bytes], doc_rank[doc_id])
            for i in range(len(text) - min_bytes + 1)
        )
    for doc_id, text in encoded_rows:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if min_rank_by_substring[text[i : i + min_bytes]] < doc_rank[doc_id]:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_rows():
    rng = random.Random(1)
    source = generate_text(400, 70)
    rows = [
        (200, "x" * 49),
        (201, "x" * 50),
        (202, "x" * 49),
        (203, "x" * 50),
        (204, "a" * 70),
    ]
    for doc_id in rng.sample(range(300, 900), 150):
        slices = [(rng.randrange(len(source)), rng.randint(10, 120)) for _ in range(4)]
        rows.append(
            (
                doc_id,
                source[:60]
                + "".join(source[start : start + size] for start, size in slices),
            )
        )
    return rows + [
        (n, "".join(rng.choices("ab", [9, 1], k=300))) for n in range(1000, 1030)
    ]


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffixes_are_sorted_lexicographically(monkeypatch, letters):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_STEP", 50)
    data = np.tile(
        np.random.default_rng(1).integers(1, letters + 1, 400, dtype=np.uint8), 3
    )
    text = data.tobytes()
    suffix_order = suffix_array.sort_suffixes(data, len(data)).tolist()
    assert suffix_order == sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [
        text[start : start + 50] for start in suffix_array.sort_suffixes(data, 50)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "settings",
    [
        RepeatSettings(),
        RepeatSettings(block_bytes=20_000, frequent_from=6),
        RepeatSettings(min_bytes=17, frequent_from=2),
    ],
    ids=["default", "small blocks and frequent anchors", "short strings"],
)
def test_removed_bytes_match_brute_force(spark, settings):
    rows = generate_edge_case_rows() + generate_overlapping_rows()
    deduplicated_df = remove_repeats(documents(spark, rows), settings)
    assert_same_rows(
        deduplicated_df, reference_substring_dedup(rows, settings.min_bytes)
    )


def test_sample_documents_match_brute_force_with_single_file_scan(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    deduplicated_df = remove_repeats(docs)
    assert_same_rows(
        deduplicated_df,
        reference_substring_dedup(to_tuples(docs.select("doc_id", "text")), 50),
    )
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert to_tuples(remove_repeats(documents(spark, [(1, None)]))) == [(1, 0, [], b"")]
