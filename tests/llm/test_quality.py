"""Test the rule ensemble on held-out labels and check its compiled scores against plain Python."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmill.llm.lasso import fit_lasso
from shopmill.llm.quality import (
    Condition,
    RuleEnsemble,
    TrainingSettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
    parse_tree_paths,
)
from shopmill.llm.queries import is_held_out, quality_scores
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, records, to_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    # Flip the held-out labels so that any leakage into training shows up in the scores.
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scored_rows = records(quality_scores(spark, str(tmp_path)))
    true_labels = dict(to_tuples(labels.select("doc_id", "quality")))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert (
            sum(abs(row["score"] - label) for row in held_out_rows) / len(held_out_rows)
            < 0.1
        )


def test_text_statistics_for_short_and_empty_text(spark):
    texts = create_df(
        spark, "text string", [("Go go go, go go!" + "\n#1 É" * 3,), ("",)]
    )
    (stats,), (empty_stats,) = to_tuples(texts.select(text_statistics(F.col("text"))))
    assert stats == pytest.approx(
        {
            "log_length": math.log(32),
            "word_length": 31 / 11,
            "line_length": 31 / 4,
            "short_word_share": 1.0,
            "repeated_word_share": 5 / 11,
            "repeated_phrase_share": 2 / 11,
            "repeated_line_share": 2 / 4,
            "upper_share": 4 / 31,
            "digit_share": 3 / 31,
            "punctuation_share": 2 / 31,
            "symbol_share": 3 / 31,
        }
    )
    assert set(empty_stats.values()) == {0.0}


def test_parses_one_rule_per_non_root_tree_node():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 1 <= 0.5)
     If (feature 1 <= 1.0E-4)
      Predict: 1.0
     Else (feature 1 > 1.0E-4)
      Predict: 0.0
    Else (feature 1 > 0.5)
     Predict: 1.0"""
    assert [
        " and ".join(map(str, rule))
        for rule in parse_tree_paths(debug_string, ["a", "b"])
    ] == [
        "b <= 0.5",
        "b <= 0.0001",
        "b <= 0.5 and b > 0.0001",
        "b > 0.5",
    ]


def test_lasso_converges_and_selects_only_informative_features():
    rng, penalty = np.random.default_rng(1), 0.02
    features = rng.random((3000, 30)) < 0.5
    labels = (
        rng.random(3000) < 0.1 + 0.5 * features[:, 3] + 0.3 * ~features[:, 7]
    ).astype(float)
    intercept, weights = fit_lasso(features, labels, penalty)
    residuals = labels - 1 / (1 + np.exp(-intercept - features @ weights))
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [3, 7]
    assert [residuals.mean(), *gradient[[3, 7]]] == pytest.approx(
        [0, penalty, -penalty], abs=1e-5
    )
    assert np.abs(gradient).max() < penalty + 1e-5


def test_compiled_rules_score_and_filter_edge_case_rows(spark):
    medium_length_rule = Condition("log_length", True, 5.0), Condition(
        "log_length", False, 8.0
    )
    model = RuleEnsemble(-1.0, ((medium_length_rule, 3.0),))
    docs = documents(spark, generate_edge_case_rows())
    matching_rows = [
        row
        for row in generate_edge_case_rows()
        if 5 < math.log1p(len(row[1] or "")) <= 8
    ]
    expected = [
        (row[0], 1 / (1 + math.exp(-2 if row in matching_rows else 1)))
        for row in generate_edge_case_rows()
    ]
    assert_same_rows(score_quality(docs, model), expected)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), matching_rows)


def test_training_handles_edge_case_labels_and_high_penalty_prunes_rules(spark):
    low_quality_rows = [
        (100 + n, generate_text(60, n).replace(" ", "$$$ ")) for n in range(20)
    ]
    labels = [(n, 1) for n in range(10, 30)] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows
    ]
    labels += [(None, 0), (1, None), (8, 1), (8, 1), (4, 0), (4, 1), (999, 0)]
    docs = documents(spark, generate_edge_case_rows() + low_quality_rows)
    model = fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), TrainingSettings(trees=6)
    )
    scores = dict(to_tuples(score_quality(docs, model)))
    assert min(scores[n] for n in range(10, 30)) > 0.9
    assert max(scores[doc_id] for doc_id, _ in low_quality_rows) < 0.1
    high_penalty_settings = TrainingSettings(trees=6, lasso_penalty=1.0)
    assert (
        fit_quality_model(
            docs, create_df(spark, LABELS_SCHEMA, labels), high_penalty_settings
        ).rules
        == ()
    )


def test_model_trained_without_labels_keeps_all_documents(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert drop_low_quality(
        documents(spark, generate_edge_case_rows()), model
    ).count() == len(generate_edge_case_rows())
    assert score_quality(documents(spark, []), model).count() == 0
