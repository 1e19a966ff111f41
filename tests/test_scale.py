"""Scalability tests for predicate pushdown, column pruning, shuffle reduction and skew handling."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shopmill.models.recommendations import product_recommendations
from shopmill.operators import sequences
from shopmill.plans.previews import cleaned_transactions, extract_window
from shopmill.reports.metrics import (
    count_traffic_with_bitmaps,
    count_traffic,
    view_stats,
)
from shopmill.reports.products import category_rollup, roll_up_hierarchy
from shopmill.reports.traffic import daily_conversion
from tests.support import assert_same_rows, create_df, transaction

NUM_ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_tasks(spark):
    """Lower the AQE partition sizes so that small inputs are split across tasks like large ones."""
    conf_keys = ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"]
    for key in conf_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "4k")
    yield
    for key in conf_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


@pytest.fixture
def hot_rows(spark, small_tasks):
    """Return a skewed DataFrame with a single key and one row per minute."""
    time_col = F.timestamp_seconds(F.col("id") * 60)
    return spark.range(0, NUM_ROWS, 1, 4).withColumns(
        {"key": F.lit("hot"), "time": time_col}
    )


def test_extract_window_pushes_down_time_filters(spark, sample_dir, plan_of):
    (filters,) = re.findall(
        "PushedFilters: .*", plan_of(extract_window(spark, sample_dir))
    )
    assert (
        "GreaterThanOrEqual(last_updated" in filters
        and "LessThan(last_updated" in filters
    )


def test_view_stats_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(view_stats(spark, sample_dir))
    assert (
        "ReadSchema: struct<short_term:string,long_term:string,access_day:string>"
        in plan
    )


def test_cleaning_parses_json_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of
):
    plan = plan_of(cleaned_transactions(spark, sample_dir).where("main is not null"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_daily_conversion_deduplicates_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(daily_conversion(spark, sample_dir))


def test_recommendations_apply_top_k_per_user_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(product_recommendations(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan and "REPARTITION_BY_COL" not in plan


def test_rollup_pre_aggregates_facts_before_expand(spark, sample_dir, plan_of):
    plan = plan_of(category_rollup(spark, sample_dir))
    first_expand = re.search(r"\n\(\d+\) Expand", plan).start()
    assert re.search(r"Keys \[5\]: \[main.*short_term.*long_term", plan[:first_expand])


def test_rollup_counts_distinct_ids_without_grouping_by_id_at_each_level(
    spark, plan_of
):
    columns = "main", "category", "product_type", "short_term", "long_term"
    views = [
        ("a", None, None, "x", "x"),
        ("a", None, "t", "x", "x"),
        ("a", "c", "t", "y", "x"),
        ("b", "c", "t", "y", None),
    ]
    rows = [transaction(**dict(zip(columns, view))) for view in views]
    rollup_df = roll_up_hierarchy(create_df(spark, "transaction_history", rows))
    key_counts = re.findall(r"Keys \[(\d+)\]: .*spark_grouping_id", plan_of(rollup_df))
    assert set(key_counts) == {"4"}
    assert_same_rows(
        rollup_df,
        [
            (0, None, None, None, 2, 1, 4, 0),
            (1, "a", None, None, 2, 1, 3, 0),
            (1, "b", None, None, 1, 0, 1, 0),
            (2, "a", None, None, 1, 1, 2, 0),
            (2, "a", "c", None, 1, 1, 1, 0),
            (2, "b", "c", None, 1, 0, 1, 0),
            (3, "a", None, None, 1, 1, 1, 0),
            (3, "a", None, "t", 1, 1, 1, 0),
            (3, "a", "c", "t", 1, 1, 1, 0),
            (3, "b", "c", "t", 1, 0, 1, 0),
        ],
    )


def test_bitmap_counts_are_exact_with_multiple_words_and_nulls(spark, small_tasks):
    rng, keys = random.Random(1), ["main", "category"]
    values = [None, "", *map(str, range(25))]
    columns = [*keys, "short_term", "long_term"]
    views = [
        transaction(**{name: rng.choice(values) for name in columns})
        for _ in range(5_000)
    ]
    views.append(transaction(main="nobody", short_term=None, long_term=None))
    df = create_df(spark, "transaction_history", views)
    assert_same_rows(count_traffic_with_bitmaps(df, keys), count_traffic(df, keys))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sequences.with_lag_and_lead(df, ["key"], ["time"], "id"),
        lambda df: sequences.join_as_of(df, df, ["key"], "time"),
        lambda df: sequences.trailing_counts(df, ["key"], "time", timedelta(minutes=5)),
    ],
    ids=["neighbours", "as_of", "trailing"],
)
def test_sequence_operators_distribute_hot_key_across_tasks(hot_rows, operator):
    tasks = (
        operator(hot_rows)
        .select("*", F.spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert len(tasks) == NUM_ROWS and tasks.value_counts().max() < 0.4 * NUM_ROWS


def test_hot_key_with_single_timestamp_is_distributed_across_tasks(
    hot_rows, monkeypatch
):
    monkeypatch.setattr(sequences, "ROWS_PER_CUT", 100)
    df = hot_rows.withColumn("time", F.timestamp_seconds(F.lit(0)))
    lag_lead_df = sequences.with_lag_and_lead(df, ["key"], ["time", "id"], "id")
    as_of_df = sequences.join_as_of(df, df, ["key"], "time")
    checks = [
        (lag_lead_df, "nvl(previous, -1) = id - 1"),
        (as_of_df, f"match.id = {NUM_ROWS - 1}"),
    ]
    for result_df, expr in checks:
        pdf = result_df.selectExpr(
            f"{expr} AS is_right", "spark_partition_id() AS task"
        ).toPandas()
        assert (
            pdf.is_right.sum() == NUM_ROWS
            and pdf.task.value_counts().max() < 0.4 * NUM_ROWS
        )


def test_hot_partition_is_written_by_multiple_tasks(warehouse, hot_rows):
    table = warehouse.save("things", hot_rows, "key")
    assert len(table.read(["hot"]).inputFiles()) > 1
