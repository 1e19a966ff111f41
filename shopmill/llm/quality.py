"""Score text quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on a small set of text statistics. Every root-to-node path becomes a
candidate rule, lasso logistic regression selects a sparse subset, and the selected rules are
compiled into one column expression. Scoring a corpus is then a scan with no Python UDF or shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.costly import once
from shopmill.llm.common.columns import let
from shopmill.llm.common.corpus import select_texts, text_or_empty
from shopmill.llm.lasso import fit_lasso
from shopmill.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.7
TREE_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)

# Long texts naturally repeat words, so repeats are counted only within passages of this many words.
PASSAGE_WORDS = 128

# Character classes whose ratios are used as features. All others are letters or whitespace.
CHARACTER_RATIO_PATTERNS = {
    "upper_share": r"\p{Lu}",
    "digit_share": r"\p{N}",
    "punctuation_share": r"""[.,;:!?'"()-]""",
    "symbol_share": r"""[^\p{L}\p{M}\p{N}.,;:!?'"()-]""",
}


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample size and model hyperparameters."""

    # Maximum number of labelled documents to train on, sampled by the hash of their id.
    max_training_rows: int = 20_000
    trees: int = 24
    tree_depth: int = 3
    lasso_penalty: float = 0.0005
    seed: int = 7


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _evaluate_rule(
    rule: Rule, statistics: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Evaluate `rule` against a struct column or the training sample's arrays."""
    predicates = [
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    ]
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as `intercept` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality for a `text_statistics` struct."""
        terms = (
            _evaluate_rule(rule, statistics).cast("double") * weight
            for rule, weight in self.rules
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _duplicate_ratio(values: Column) -> Column:
    def compute_ratio(array: Column) -> Column:
        return _safe_ratio(
            F.size(array) - F.size(F.array_distinct(array)), F.size(array)
        )

    return let(values, compute_ratio)


def text_statistics(text: Column) -> Column:
    """Return a struct of language-agnostic statistics for the full text; all 0 for empty text."""

    def compute_statistics(parts: Column) -> Column:
        length = parts["length"]
        words = parts["words"]
        lines = parts["lines"]
        word_count = F.size(words)
        word_hashes = F.transform(
            words, lambda word, i: F.xxhash64(word, i - i % PASSAGE_WORDS)
        )
        trigram_hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        short_words = F.filter(words, lambda word: F.length(word) <= 3)
        statistics = {
            "log_length": F.log1p(length),
            "word_length": _safe_ratio(length, word_count),
            "line_length": _safe_ratio(length, F.size(lines)),
            "short_word_share": _safe_ratio(F.size(short_words), word_count),
            "repeated_word_share": _duplicate_ratio(word_hashes),
            "repeated_phrase_share": _duplicate_ratio(trigram_hashes),
            "repeated_line_share": _duplicate_ratio(lines),
        }
        for name, pattern in CHARACTER_RATIO_PATTERNS.items():
            statistics[name] = _safe_ratio(
                F.regexp_count(parts["unusual"], F.lit(pattern)), length
            )
        return F.struct(*(column.alias(name) for name, column in statistics.items()))

    parts = F.struct(
        F.length(text).alias("length"),
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Most characters are in none of the counted classes; strip them once to avoid rescanning.
        F.regexp_replace(text, r"[a-z\s\p{Ll}]+", "").alias("unusual"),
    )
    return let(parts, compute_statistics)


def parse_tree_paths(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Yield a rule for each path in a Spark forest's debug string, keeping the tightest bounds."""
    path: dict[int, Condition] = {}
    for indent, feature_idx, op, threshold in TREE_BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_idx)], op == ">", float(threshold)
        )
        yield tuple(
            sorted({condition[:2]: condition for condition in path.values()}.values())
        )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministically ordered sample with `doc_id`, `label` and `statistics`."""
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    votes = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("vote"))
    majority_labels = votes.where(F.col("vote") != 0.5).select(
        "doc_id", F.round("vote").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    featurized = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(F.col("text")).alias("statistics"))
    )
    return materialize(
        featurized.distinct().orderBy("doc_id", "statistics").limit(max_rows)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null labels and ids are ignored. Multiple labels for a document are resolved by majority vote,
    and ties are dropped. If either class is missing, the model has no rules; with no negative
    examples, it accepts every document.
    """
    sample = _build_training_sample(docs, labels, settings.max_training_rows).coalesce(
        1
    )
    examples = sample.select("label", "statistics.*").toArrow()
    statistics = {name: examples[name].to_numpy() for name in examples.column_names}
    targets = statistics.pop("label")
    num_positive = targets.sum()
    num_negative = len(targets) - targets.sum()
    if not (num_positive and num_negative):
        return RuleEnsemble(math.log((num_positive + 3) / (num_negative + 1)))

    features = array_to_vector(F.array("statistics.*")).alias("features")
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.tree_depth,
        maxBins=512,
        seed=settings.seed,
    ).fit(sample.select("label", features))
    rules = sorted(set(parse_tree_paths(forest.toDebugString, list(statistics))))
    rules.sort(key=len)
    rule_matrix = np.array(
        [_evaluate_rule(rule, statistics) for rule in rules], bool
    ).reshape(-1, len(targets))
    intercept, weights = fit_lasso(rule_matrix.T, targets, settings.lasso_penalty)
    selected_rules = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )


def _score_documents(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each document as a `row` struct alongside its `score`."""
    statistics = once(text_statistics(text_or_empty())).alias("statistics")
    featurized = docs.select(F.struct("*").alias("row"), statistics)
    return featurized.select("row", model.score(F.col("statistics")).alias("score"))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 per input row; null text is scored as empty."""
    return _score_documents(select_texts(docs), model).select("row.doc_id", "score")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    return (
        _score_documents(docs, model).where(F.col("score") >= min_score).select("row.*")
    )
