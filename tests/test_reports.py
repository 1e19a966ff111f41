"""Report tests for boundary conditions, using small inputs and hand-calculated expected values."""

import math
from datetime import date, timedelta

import pytest

from shopmill.reports.campaigns import ab_test_readout, revenue_attribution
from shopmill.reports.customers import rfm_scores
from shopmill.reports.estimates import estimate_category_overlap
from shopmill.reports.metrics import view_stats
from shopmill.reports.sessions import purchase_funnel
from shopmill.reports.traffic import traffic_anomalies
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    transaction,
    to_tuples,
    write_datasets,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, history, **datasets):
        return query(
            spark, write_datasets(tmp_path, transaction_history=history, **datasets)
        )

    return run_report


def row(time, **overrides):
    return transaction(last_updated=at(time), **overrides)


def purchase(time, price=1.0, **overrides):
    return row(time, action="purchase", special_price=price, quantity=1, **overrides)


def test_view_stats_sorts_days_lexicographically(report):
    days = [f"2024-03-{day:02d}" for day in range(1, 31)] + ["2024/01/05", "20240105"]
    result_df = report(
        view_stats, [transaction(access_day=day) for day in reversed(days)]
    )
    assert [stamp for stamp, *_ in to_tuples(result_df)] == days


def test_attribution_lookback_bounds_are_inclusive(report):
    history = [
        row("03-01 09:59:59.999999", short_term="s0", source="too early"),
        row("03-01 10:00", short_term="s1", source="mail"),
        row("03-02 10:00", short_term="s1", source="no touch"),
        row("03-03 10:00", short_term="s2", source=None),
        purchase("03-08 10:00", 9.0, short_term="s3", source="search"),
        row("01-01 00:00", user_id="u2", source="stale"),
        purchase("03-01 00:00", 2.0, user_id="u2", source="own"),
    ]
    assert_same_rows(
        report(revenue_attribution, history),
        [
            ("mail", 900, 0, 300.0),
            (None, 0, 0, 300.0),
            ("search", 0, 900, 300.0),
            ("own", 200, 200, 200.0),
        ],
    )


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(report):
    minutes = {
        "at once": (5, 5, 5),
        "cart first": (5, 4, 6),
        "bought first": (5, 30, 20),
    }
    history = [
        row(
            f"03-01 10:{minute:02d}",
            action=action,
            product_id=product,
            main="m",
            category=product,
        )
        for product, step_minutes in minutes.items()
        for action, minute in zip(["view", "add_cart", "purchase"], step_minutes)
    ]
    assert_same_rows(
        report(purchase_funnel, history).drop("main"),
        [
            ("at once", 1, 1, 1, 1.0, 1.0),
            ("cart first", 1, 0, 0, 0.0, None),
            ("bought first", 1, 1, 0, 1.0, 0.0),
        ],
    )


def test_rfm_scores_count_strictly_lower_ranked_buyers(report):
    history = [
        purchase("04-30 23:59", 5.0, user_id="a"),
        purchase("04-30 00:00", 2.0, user_id="b"),
        purchase("01-01 00:00", 2.0, user_id="b", short_term="s2"),
        purchase("04-29 23:59", 9.0, user_id="c"),
    ]
    assert_same_rows(
        report(rfm_scores, history),
        [
            ("a", 1, 1, 500, 2, 1, 2),
            ("b", 1, 2, 400, 2, 4, 1),
            ("c", 2, 1, 900, 1, 1, 4),
        ],
    )


def test_ab_test_counts_purchases_within_two_weeks_of_exposure(report):
    variants = [
        ("a", "control"),
        ("b", "control"),
        ("c", "new"),
        ("d", "new"),
        ("d", "control"),
    ]
    exposures = [
        (f"e{i}", uid, "x", arm, at("03-01 00:00"))
        for i, (uid, arm) in enumerate(variants)
    ]
    times = {
        "a": "03-15 00:00",
        "b": "02-29 23:59",
        "c": "03-01 00:00",
        "d": "03-02 00:00",
    }
    history = [purchase(time, user_id=uid) for uid, time in times.items()]
    assert_same_rows(
        report(ab_test_readout, history, ab_test_docs=exposures),
        [("x", "control", 2, 0, 0.0, None), ("x", "new", 1, 1, 1.0, math.sqrt(3))],
    )


def test_anomaly_baseline_includes_zero_traffic_days_and_zero_variance_gives_null_score(
    report,
):
    sessions = {
        "flat": [1] * 28 + [9],
        "spike": [2, 0] * 14 + [5],
        "calm": [2, 0] * 14 + [4],
    }
    start, end = date(2024, 3, 1), date(2024, 3, 29)
    history = [
        transaction(
            source=source, access_day=f"{start + timedelta(offset)}", short_term=f"s{i}"
        )
        for source, daily_counts in sessions.items()
        for offset, count in enumerate(daily_counts)
        for i in range(count)
    ]
    stddev = math.sqrt(28 / 27)
    assert_same_rows(
        report(traffic_anomalies, history),
        [
            ("flat", end, 9, 1.0, None, False),
            ("spike", end, 5, 1.0, 4 / stddev, True),
            ("calm", end, 4, 1.0, 3 / stddev, False),
        ],
    )


def test_category_overlap_returns_each_pair_once_with_small_blocks(spark):
    visitors = {"a": "xy", "b": "yz", "c": "w", "d": "xyzw", "e": "x"}
    rows = [
        (category, visitor) for category, ids in visitors.items() for visitor in ids
    ]
    history_df = create_df(spark, "category string, long_term string", rows)
    expected = [
        (left, right, len({*left_ids, *right_ids}), len({*left_ids} & {*right_ids}))
        for left, left_ids in visitors.items()
        for right, right_ids in visitors.items()
        if left < right
    ]
    assert_same_rows(estimate_category_overlap(history_df, block_sketches=2), expected)
