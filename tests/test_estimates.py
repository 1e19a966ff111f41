"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from shopmill.plans.extracts import sample_visitors, sample_whole_visitors
from shopmill.reports import estimates
from shopmill.sources.datasets import read_history
from shopmill.statements import load_statement
from tests.brute_force import read_dataset_rows, distinct, group_rows_by
from tests.support import assert_same_rows, records, run_sql, to_tuples


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir):
    return read_dataset_rows(data_dir)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_product_traffic_is_estimated_within_five_percent(spark, data_dir, history):
    groups = group_rows_by(history, "main", "category", "product_type")
    expected = {
        key: tuple(
            approx_count(len(distinct(rows, id_col)))
            for id_col in ("short_term", "long_term")
        )
        for key, rows in groups.items()
        if key[0] is not None
    }
    estimated = to_tuples(estimates.approx_product_stats(spark, data_dir))
    assert {row[:3]: row[3:5] for row in estimated} == expected
    assert all(
        row[5:] == (len(groups[row[:3]]), row[5] / row[4], "2024-05")
        for row in estimated
    )


def test_reach_counts_distinct_visitors_per_period(spark, data_dir):
    visits_sql = f"SELECT DISTINCT source, access_date, long_term FROM ({load_statement('dated_history')})"
    audiences = defaultdict(set)
    for source, day, visitor in to_tuples(
        run_sql(data_dir, f"{visits_sql} WHERE access_date NOT NULL")
    ):
        week_start = day - timedelta(days=day.weekday())
        for period in {
            "day": day,
            "week": week_start,
            "month": day.replace(day=1),
            "all": None,
        }.items():
            audiences[source, *period].add(visitor)
    reach = {
        row[:3]: row[3]
        for row in to_tuples(estimates.approx_visitor_reach(spark, data_dir))
    }
    assert reach == {
        period: approx_count(len(visitors)) for period, visitors in audiences.items()
    }


def test_duplicate_sketches_do_not_change_reach(spark, awkward_dir):
    sketches_df = estimates.build_daily_visitor_sketches(
        read_history(spark, awkward_dir)
    )
    reach_df = estimates.estimate_reach_from_sketches(sketches_df.union(sketches_df))
    assert_same_rows(reach_df, estimates.estimate_reach_from_sketches(sketches_df))


def test_overlaps_are_estimated_within_three_percent_of_the_union(
    spark, data_dir, history
):
    by_category = group_rows_by(history, "category")
    audiences = {
        category: distinct(rows, "long_term") for category, rows in by_category.items()
    }
    estimated = to_tuples(estimates.approx_audience_overlap(spark, data_dir))
    pairs = combinations(sorted(distinct(history, "category")), 2)
    assert sorted(row[:2] for row in estimated) == list(pairs)
    for a, b, union_size, intersection_size in estimated:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(3, 0.03 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    orders_sql = f"SELECT source, short_term, sum(worth) AS worth FROM ({load_statement('facts')})"
    by_source = group_rows_by(
        records(run_sql(data_dir, f"{orders_sql} WHERE bought GROUP BY ALL")), "source"
    )
    estimated = to_tuples(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (name, len(rows)) for name, rows in by_source.items()
    }
    for source, count, *quantiles in estimated:
        values, rank_error = [
            order["worth"] for order in by_source[source]
        ], 0.002 + 1 / count
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / count
                <= probability + rank_error
            )
            assert (
                sum(value <= quantile for value in values) / count
                >= probability - rank_error
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_values(
    spark, data_dir, history
):
    columns = ["user_id", "ip", "user_agent", "product_id"]
    total = len(history)
    exact = Counter((column, row[column]) for row in history for column in columns)
    exact = {key: count for key, count in exact.items() if key[1] is not None}
    estimated = {
        row[:2]: row[2]
        for row in to_tuples(estimates.approx_heavy_hitters(spark, data_dir))
    }
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= total * 0.01
    }
    for key, count in estimated.items():
        assert exact[key] >= total * 0.005
        assert abs(count - exact[key]) <= math.ceil(total * 0.0025)


def test_sample_keeps_all_rows_for_about_ten_percent_of_visitors(
    spark, data_dir, history
):
    sample = sample_whole_visitors(spark, data_dir).toArrow()
    sampled_ids = distinct(records(sample), "long_term")
    visitor_count = len(distinct(history, "long_term"))
    assert abs(len(sampled_ids) - 0.1 * visitor_count) <= 1.5 * math.sqrt(visitor_count)
    expected = [row for row in history if row["long_term"] in sampled_ids]
    assert_same_rows(
        sample, [tuple(row[name] for name in sample.column_names) for row in expected]
    )

    visitor_ids_df = (
        read_history(spark, data_dir).select("long_term").distinct().repartition(3)
    )
    assert (
        distinct(records(sample_visitors(visitor_ids_df)), "long_term") == sampled_ids
    )
