"""Evaluate models on held-out data and check for leakage from after the training cutoff."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopmill.defaults import TRAINING_END
from shopmill.models import (
    discounts,
    forecast,
    impostors,
    outlook,
    recommendations,
    segments,
)
from shopmill.operators.cleaning import filter_written_before
from shopmill.sources.datasets import read_dataset, read_facts, read_history
from shopmill.statements import load_statement
from tests.brute_force import (
    read_dataset_rows,
    distinct,
    read_fact_rows,
    group_rows_by,
    filter_by_action,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    records,
    run_sql,
    transaction,
    to_tuples,
)

MARCH = at("03-01 00:00")
APRIL = at("04-01 00:00")
MAY = at("05-01 00:00")


def area_under_curve(scored_df) -> float:
    """Compute ROC AUC from (score, label) rows."""
    scores, labels = map(pd.Series, zip(*to_tuples(scored_df)))
    assert scores.between(0, 1).all()
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def between(rows, start, end):
    return [row for row in rows if start <= row["last_updated"] < end]


def filter_before_april(rows):
    return [row for row in rows if row["last_updated"] < APRIL]


def test_purchase_propensity_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_curve(outlook.purchase_propensity(spark, large_dir).drop("user_id"))
        >= 0.75
    )


def test_churn_risk_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_curve(outlook.churn_risk(spark, large_dir).drop("user_id")) >= 0.67
    )


def score_with_and_without_future_data(spark, data_dir, score_fn):
    full_dfs = [
        read_history(spark, data_dir),
        read_dataset(spark, data_dir, "user_history"),
    ]
    pre_cutoff_dfs = [filter_written_before(df, TRAINING_END) for df in full_dfs]
    return [
        to_tuples(score_fn(*dfs, TRAINING_END)) for dfs in (full_dfs, pre_cutoff_dfs)
    ]


def test_propensity_scores_all_known_users_without_leakage(spark, awkward_dir):
    history = read_dataset_rows(awkward_dir)
    buyers = distinct(
        filter_by_action(between(history, APRIL, MAY), "purchase"), "user_id"
    )
    known_users = distinct(filter_before_april(history), "user_id")
    full_scores, pre_cutoff_scores = score_with_and_without_future_data(
        spark, awkward_dir, outlook.score_propensity
    )
    assert_same_rows(
        [row[::2] for row in full_scores],
        [(user_id, user_id in buyers) for user_id in known_users],
    )
    assert_same_rows(
        [row[:2] for row in full_scores], [row[:2] for row in pre_cutoff_scores]
    )


def test_churn_scores_last_months_active_accounts_without_leakage(spark, sample_dir):
    history = read_dataset_rows(sample_dir)
    accounts = distinct(
        filter_before_april(read_dataset_rows(sample_dir, "user_history")), "user_id"
    )
    active = accounts & distinct(between(history, MARCH, APRIL), "user_id")
    retained = distinct(between(history, APRIL, MAY), "user_id")
    full_scores, pre_cutoff_scores = score_with_and_without_future_data(
        spark, sample_dir, outlook.score_churn
    )
    assert_same_rows(
        [row[::2] for row in full_scores],
        [(user_id, user_id not in retained) for user_id in active],
    )
    assert_same_rows(
        [row[:2] for row in full_scores], [row[:2] for row in pre_cutoff_scores]
    )


def test_crawler_detection_meets_auc_threshold(spark, large_dir):
    scored_df = impostors.crawler_session_scores(spark, large_dir).where(
        "records >= 10"
    )
    assert area_under_curve(scored_df.select("score", "declared")) >= 0.8


def test_masking_identifiers_does_not_change_session_scores(spark, awkward_dir):
    sessions = group_rows_by(read_fact_rows(awkward_dir), "short_term")
    holdout_sessions = {
        session_id: rows
        for session_id, rows in sessions.items()
        if rows[0]["last_updated"] >= APRIL
    }
    facts_df = read_facts(spark, awkward_dir)
    masked_columns = {
        column: F.when(F.col("short_term").isin(*holdout_sessions), "masked").otherwise(
            F.col(column)
        )
        for column in ("user_agent", "ip", "user_id", "long_term")
    }
    unmasked_df = impostors.score_sessions(facts_df, TRAINING_END)
    masked_df = impostors.score_sessions(
        facts_df.withColumns(masked_columns), TRAINING_END
    )
    assert_same_rows(unmasked_df.drop("declared"), masked_df.drop("declared"))
    assert_same_rows(
        unmasked_df.drop("score"),
        [
            (
                session_id,
                len(rows),
                bool(distinct(rows, "user_agent") & {"a GoogleBot/2", "YETI"}),
            )
            for session_id, rows in holdout_sessions.items()
        ],
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_five_segments_explain_most_of_the_variance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    users = segments.customer_segments(spark, data_dir).toArrow()
    expected_features = [
        (
            user_id,
            len(distinct(rows, "short_term")),
            len(distinct(rows, "product_id")),
            len(orders),
        )
        for user_id, rows in group_rows_by(
            read_dataset_rows(data_dir), "user_id"
        ).items()
        for orders in [distinct(filter_by_action(rows, "purchase"), "short_term")]
    ]
    assert_same_rows(users.drop_columns("segment"), expected_features)
    users = users.to_pandas()
    features = np.log1p(users[list(segments.FEATURES)])
    within_cluster_sse = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.28 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_five_distinct_user_profiles_get_separate_segments(spark, kinds):
    rows = [
        transaction(user_id=f"u{profile}-{user_index}", short_term=f"s{session}")
        for profile in range(kinds)
        for user_index in range(2 if profile else 200)
        for session in range(profile + 1)
    ]
    users_df = segments.segment_users(create_df(spark, "transaction_history", rows))
    assert set(to_tuples(users_df.select("sessions", "segment"))) == {
        (n + 1, n) for n in range(kinds)
    }


def get_validated_recommendations(spark, data_dir):
    """Validate recommendations and yield (user ID, recommended products, popularity baseline)."""
    history = filter_before_april(read_dataset_rows(data_dir))
    training_rows = [row for row in history if row["product_id"] is not None]
    user_counts = Counter(
        product for _, product in group_rows_by(training_rows, "user_id", "product_id")
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    recs_df = recommendations.product_recommendations(spark, data_dir).orderBy("place")
    recs_by_user = group_rows_by(records(recs_df), "user_id")
    history_by_user = group_rows_by(training_rows, "user_id")
    assert recs_by_user.keys() == history_by_user.keys()
    for user_id, rows in history_by_user.items():
        purchased = distinct(filter_by_action(rows, "purchase"), "product_id")
        baseline = [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        recommended = distinct(recs_by_user[user_id], "product_id")
        scores = [r["score"] for r in recs_by_user[user_id]]
        assert [row["place"] for row in recs_by_user[user_id]] == list(
            range(1, len(baseline) + 1)
        )
        assert (
            len(recommended - purchased) == len(baseline)
            and recommended <= user_counts.keys()
        )
        assert scores == sorted(scores, reverse=True)
        yield user_id, recommended, baseline


def test_recommends_all_eligible_products_when_catalog_is_small(spark, awkward_dir):
    assert (
        min(
            len(recommended)
            for _, recommended, _ in get_validated_recommendations(spark, awkward_dir)
        )
        < 10
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    holdout = group_rows_by(
        between(read_dataset_rows(large_dir), APRIL, MAY), "user_id", "product_id"
    )
    hits = Counter()
    for user_id, recommended, baseline in get_validated_recommendations(
        spark, large_dir
    ):
        hits["model"] += sum((user_id, product) in holdout for product in recommended)
        hits["baseline"] += sum((user_id, product) in holdout for product in baseline)
    assert hits["model"] >= 1.05 * hits["baseline"]


def test_forecast_beats_four_week_mean_baseline(spark, large_dir):
    baseline_sql = f"""
        SELECT main, count(DISTINCT (access_date, short_term)) / 28
        FROM ({load_statement("dated_history")})
        WHERE access_date BETWEEN '2024-03-20' AND '2024-04-16' GROUP BY main"""
    baseline = dict(to_tuples(run_sql(large_dir, baseline_sql)))
    forecast_rows = to_tuples(forecast.traffic_forecast(spark, large_dir))
    model_error = sum(
        abs(sessions - predicted) for _, _, sessions, predicted in forecast_rows
    )
    baseline_error = sum(
        abs(sessions - baseline.get(main, 0)) for main, _, sessions, _ in forecast_rows
    )
    assert model_error <= 0.85 * baseline_error


def test_forecast_covers_zero_traffic_days_without_leakage(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    start_date = date(2024, 4, 17)
    full_forecast_df = forecast.forecast_sessions(history_df, start_date)
    pre_cutoff_forecast_df = forecast.forecast_sessions(
        history_df.where("access_day < '2024-04-17'"), start_date
    )
    assert_same_rows(
        full_forecast_df.drop("sessions"),
        pre_cutoff_forecast_df.drop("sessions").where("forecast >= 0"),
    )
    rows = read_dataset_rows(awkward_dir)
    by_day = group_rows_by(rows, "main", "access_day")
    assert_same_rows(
        full_forecast_df.drop("forecast"),
        [
            (
                main,
                day,
                len(distinct(by_day.get((main, day.isoformat()), []), "short_term")),
            )
            for main in distinct(rows, "main")
            for day in pd.date_range(start_date, periods=14).date
        ],
    )


def test_forecast_uses_oldest_days_of_300_day_history(spark):
    start_date = date(2024, 4, 17)
    rows = [
        transaction(
            main=main,
            access_day=f"{start_date - timedelta(days_ago)}",
            short_term=f"s{i}",
        )
        for main, initial_sessions in [("steady", 4), ("grown", 1), ("shrunk", 7)]
        for days_ago in range(1, 301)
        for i in range(initial_sessions if days_ago > 250 else 4)
    ]
    forecast_df = forecast.forecast_sessions(
        create_df(spark, "transaction_history", rows), start_date, days=1
    )
    predictions = dict(to_tuples(forecast_df.select("main", "forecast")))
    assert predictions["steady"] == pytest.approx(4)
    assert predictions["shrunk"] < 3.9 and predictions["grown"] > 4.1


def test_discount_fits_solve_the_likelihood_equations(spark, awkward_dir):
    observations = []
    for (_, product), rows in group_rows_by(
        read_fact_rows(awkward_dir), "short_term", "product_id"
    ).items():
        for row in filter_by_action(rows, "view"):
            original_price = row["original_price"]
            special_price = row["special_price"]
            is_complete = None not in (
                product,
                row["category"],
                original_price,
                special_price,
            )
            if (
                is_complete
                and original_price > 0
                and 0 <= special_price <= original_price
            ):
                carted = bool(filter_by_action(rows, "add_cart"))
                observations.append(
                    row | {"x": 1 - special_price / original_price, "y": carted}
                )
                break
    by_category = group_rows_by(observations, "category")
    fits = to_tuples(discounts.discount_response(spark, awkward_dir))
    assert sorted(fit[0] for fit in fits) == sorted(by_category)
    assert any(fit[-1] is not None for fit in fits)
    for category, count, carted, intercept, slope in fits:
        x, y = (np.array([row[name] for row in by_category[category]]) for name in "xy")
        assert (count, carted) == (len(y), y.sum())
        discount_diffs = np.subtract.outer(x[y], x[~y])
        if (discount_diffs > 0.001).any() and (discount_diffs < -0.001).any():
            residuals = y - 1 / (1 + np.exp(-intercept - slope * x))
            assert [residuals.sum(), residuals @ x] == pytest.approx([0, 0], abs=1e-8)
        else:
            assert intercept is None and slope is None


def test_fits_steep_response_and_returns_null_for_perfect_separation(spark):
    def build_view_events(category, special_price, carted):
        row = transaction(
            category=category, original_price=100.0, special_price=special_price
        )
        row["product_id"] = row["doc_id"]
        return [
            row,
            *[transaction(product_id=row["product_id"], action="add_cart")] * carted,
        ]

    steep_cases = [(50.0, 0)] * 40 + [(50.0, 1), (49.8, 0)] + [(49.8, 1)] * 40
    rows = [row for case in steep_cases for row in build_view_events("steep", *case)]
    rows += build_view_events("split", 100.0, 0) + build_view_events("split", 50.0, 1)
    slope = float(2 * np.log(40) / 0.002)
    assert_same_rows(
        discounts.fit_discount_response(create_df(spark, "transaction_history", rows)),
        [("steep", 82, 41, -0.501 * slope, slope), ("split", 2, 1, None, None)],
        tolerance=1e-7,
    )
