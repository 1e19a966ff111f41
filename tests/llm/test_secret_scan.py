"""Test secret detection against a pure-Python reference. All credentials here are fake."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopmill.llm.queries import secret_findings
from shopmill.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows, create_df, to_tuples, write_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RANDOM_KEY = "q7Zx2Lp9Vb4Kc8Wm1Rt6Yh3Nd5Gf0Js"
FRAGMENTS = [
    *("token", "PassWord", "api_key", "APIKEY", "secret", "toKen", "ſecret"),
    *("AKIA", "AKIA7Q2W9E4R"),
    *(
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "x",
        "0a1b2c3d",
        "FEED42",
        "a/b+c.d-e_f",
    ),
]


def find_pattern_spans(text):
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 16)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_findings_match_python_regex_search(spark, tmp_path):
    rng = random.Random(3)
    rows = [(100 + n, "".join(rng.choices(FRAGMENTS, k=150))) for n in range(300)]
    rows += [*generate_edge_case_rows(), (99, "😀 token=0123456789abcdef0 " * 3000)]
    write_rows(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    expected = []
    for doc_id, text in rows:
        spans = find_pattern_spans(text)
        counts = Counter(kind for _, _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    assert all(
        sum(row[column_index] > 0 for row in expected) > 20
        for column_index in (1, 2, 3)
    )
    assert_same_rows(secret_findings(spark, str(tmp_path)).drop("spans"), expected)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(5)
    window_size = characters.window
    runs = [
        "".join(
            rng.choices(
                characters.alphabet[:alphabet_size], k=window_size + extra_length
            )
        )
        for alphabet_size in (1, 2, 9, 99)
        for extra_length in (0, 1, 70)
    ]
    runs_df = create_df(spark, "run string", [(run,) for run in runs]).repartition(2)
    runs_df = runs_df.withColumn("bits", max_window_entropy(F.col("run"), characters))
    max_entropies = [
        max(
            entropy(run[i : i + window_size]) for i in range(len(run) - window_size + 1)
        )
        for run in runs
    ]
    assert_same_rows(runs_df, zip(runs, max_entropies), tolerance=1e-5)


def test_entropy_detects_unknown_keys_and_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        "getQuickBrownFoxJumpsOverLazyDogValue2",
        "docs/v2/quick-brown-fox-jumps_over-2024",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "THE_QUICK_BROWN_FOX_JUMPS_OVER",
        "Ab1" * 20,
    ]
    padded_key = "A" * 60 + RANDOM_KEY + "A" * 60
    rows = [(1, f"é {RANDOM_KEY}."), (2, " ".join(non_secrets)), (3, padded_key)]
    rows.append((4, "token=changeme_placeholder"))
    assert dict(to_tuples(scan_secrets(documents(spark, rows)))) == {
        1: [{"start": 2, "end": 33, "kind": "entropy_mixed"}],
        2: [],
        3: [{"start": 0, "end": 151, "kind": "entropy_mixed"}],
        4: [{"start": 0, "end": 26, "kind": "assign"}],
    }
    (unsuppressed,) = to_tuples(
        scan_secrets(documents(spark, rows[1:2]), allow_list=())
    )
    assert len(unsuppressed[1]) >= 4


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f'😀 token = "{"0a1b2c3d4e5f6789" * 2}" and {RANDOM_KEY}'
    docs = documents(spark, [*generate_edge_case_rows(), (50, text_with_secrets)])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    # Document 7 is a long run of the letter "a", so it matches the hex key pattern.
    redacted_texts = {7: "[REDACTED]", 50: '😀 [REDACTED]" and [REDACTED]'}
    expected = [
        row for row in generate_edge_case_rows() if row[0] not in redacted_texts
    ] + list(redacted_texts.items())
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_scan_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    findings_df = scan_secrets(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search(
        "Python|Arrow|Exchange", findings_df._jdf.queryExecution().toString()
    )
    assert findings_df.count() == 0
