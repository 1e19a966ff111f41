"""Tests for Merkle roots against a reference implementation, tree similarity and edit location."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from shopmill.llm.merkle import (
    PARAGRAPH_PATTERN,
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows, create_df

LINES = [f"This is line {number:03d} 😀\n" for number in range(200)]
LINE_LENGTH = len(LINES[0])


def reference_merkle_root(text):
    def digest(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    paragraphs = re.findall(PARAGRAPH_PATTERN, text)
    sections = [""]
    assert "".join(paragraphs) == text
    for paragraph in paragraphs:
        sections[-1] += (leaf := digest("paragraph", paragraph))
        if leaf[0] in "01" or paragraph.endswith("\n\n"):
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def test_roots_match_reference_and_differ_for_distinct_texts(spark):
    rows = generate_edge_case_rows() + list(
        enumerate(["a\nb", "a\n\nb", "a\nb\n", "b\na", "\na\nb", "ab"], 100)
    )
    actual = fingerprint_documents(documents(spark, rows))
    expected = [
        (doc_id, reference_merkle_root(text or ""), len(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(actual.select("doc_id", "tree.digest", "tree.length"), expected)
    assert len({root for _, root, _ in expected}) == len(
        {text or "" for _, text in rows}
    )


def test_similarity_is_length_weighted_fraction_of_shared_paragraphs(spark):
    cases = [
        ("".join(LINES), "".join(LINES), 1.0),
        ("".join(LINES[:100]), "".join(LINES[50:150]), 0.5),
        ("".join(LINES[:100]), "".join(LINES[100:]), 0.0),
        ("aaa\nb", "aaa\nccc", 8 / 12),
        (None, "", 1.0),
        ("", "text", 0.0),
    ]
    pairs = create_df(spark, "one string, two string", [case[:2] for case in cases])
    similarity = tree_similarity(
        build_merkle_tree(F.col("one")), build_merkle_tree(F.col("two"))
    )
    assert_same_rows(pairs.withColumn("alike", similarity), cases)


def test_locates_added_and_removed_paragraphs(spark):
    edited = [*LINES[:20], "new\n", *LINES[20:150], "changed\n", *LINES[151:]]
    before = [(1, "".join(LINES)), (2, "same"), (3, "gone")]
    after = [(1, "".join(edited)), (2, "same"), (3, None)]
    trees = (
        fingerprint_documents(documents(spark, rows, 1)) for rows in (before, after)
    )
    assert_same_rows(
        locate_edits(*trees),
        [
            (1, "added", 20 * LINE_LENGTH, 20 * LINE_LENGTH + 4),
            (1, "removed", 150 * LINE_LENGTH, 151 * LINE_LENGTH),
            (1, "added", 150 * LINE_LENGTH + 4, 150 * LINE_LENGTH + 12),
            (3, "removed", 0, 4),
        ],
    )


def test_edit_span_is_narrow_in_text_without_line_breaks_or_full_stops(spark):
    before = [
        (n, sep.join(map(str, range(3000)))) for n, sep in enumerate([" ", "", "中。"])
    ]
    after = [(n, f"{text[:5000]}#{text[5001:]}") for n, text in before]
    trees = (
        fingerprint_documents(documents(spark, rows, 1)) for rows in (before, after)
    )
    is_localized = F.expr("5000 BETWEEN start AND end - 1 AND end - start <= 400")
    assert_same_rows(
        locate_edits(*trees).select("doc_id", "change", is_localized),
        [(n, change, True) for n, _ in before for change in ("added", "removed")],
    )


def test_empty_table_produces_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
