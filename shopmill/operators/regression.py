"""Logistic regression: a single multi-feature model, or one single-feature model per group."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.sources.scratch import materialize

MAX_NEWTON_STEPS = 100


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_probability_model(
    training_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a model on numeric `features` and return an expression for the probability of `label`.

    Falls back to the smoothed base rate unless both classes are present. Coefficients are rounded
    so that Spark's floating-point summation order does not affect the scores.
    """
    values = [F.col(name).cast("double") for name in features]
    vector = array_to_vector(F.array(*values))
    training_df = materialize(training_df.select(*features, label))
    total, positives = training_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=1 / total).fit(
        training_df.select(
            vector.alias("features"), F.col(label).cast("double").alias("label")
        )
    )
    terms = [
        value * round(float(weight), 6)
        for value, weight in zip(values, model.coefficients)
    ]
    return _sigmoid(sum(terms, F.lit(round(model.intercept, 6))))


def _newton_step(outcome_counts: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Accept each group's pending Newton step and compute the next, or halve it on overshoot."""
    x = F.col("x")
    trials = F.col("trials")
    successes = F.col("successes")
    intercept = F.col("intercept") + F.col("step_0")
    slope = F.col("slope") + F.col("step_1")
    log_odds = F.col("log_odds")
    log_normalizer = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    residual = successes - trials * _sigmoid(log_odds)
    weight = trials * _sigmoid(log_odds) * _sigmoid(-log_odds)
    sums = (
        outcome_counts.join(models, key)
        .withColumn("log_odds", intercept + slope * x)
        .groupBy(*models.columns)
        .agg(
            F.sum(successes * log_odds - trials * log_normalizer).alias("tried"),
            *[F.sum(residual * x**power).alias(f"g{power}") for power in range(2)],
            *[F.sum(weight * x**power).alias(f"h{power}") for power in range(3)],
        )
    )
    g0, g1, h0, h1, h2 = (F.col(name) for name in ("g0", "g1", "h0", "h1", "h2"))
    determinant = h0 * h2 - h1 * h1
    is_accepted = (F.col("tried") >= F.col("log_likelihood") * (1 + 1e-12)) & (
        determinant > 0
    )
    updates = {
        "intercept": intercept,
        "slope": slope,
        "log_likelihood": F.col("tried"),
        "step_0": (h2 * g0 - h1 * g1) / determinant,
        "step_1": (h0 * g1 - h1 * g0) / determinant,
    }
    halved_steps = {"step_0": F.col("step_0") / 2, "step_1": F.col("step_1") / 2}
    return sums.select(
        key,
        *[
            F.when(is_accepted, value)
            .otherwise(halved_steps.get(name, F.col(name)))
            .alias(name)
            for name, value in updates.items()
        ],
    )


def fit_logistic_by_group(
    outcome_counts: DataFrame,
    group_totals: DataFrame,
    key: str,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit the maximum-likelihood `intercept` and `slope` on `x` for each group.

    `outcome_counts` holds `trials` and `successes` by `key` and `x`; `group_totals` holds them by
    `key`. A group's outcomes must overlap in `x` (no separation). Each Newton step updates all
    groups in a single aggregation.
    """
    models = group_totals.select(
        key,
        F.log(F.col("successes") / (F.col("trials") - F.col("successes"))).alias(
            "intercept"
        ),
        F.lit(float("-inf")).alias("log_likelihood"),
        *[F.lit(0.0).alias(name) for name in ("slope", "step_0", "step_1")],
    )
    not_converged = F.abs("step_0") + F.abs("step_1") > tolerance * (1 + F.abs("slope"))
    for _ in range(MAX_NEWTON_STEPS):
        models = materialize(_newton_step(outcome_counts, models, key))
        if models.where(not_converged).isEmpty():
            return models.select(
                key,
                (F.col("intercept") + F.col("step_0")).alias("intercept"),
                (F.col("slope") + F.col("step_1")).alias("slope"),
            )
    raise RuntimeError(f"the regression did not settle in {MAX_NEWTON_STEPS} steps")
