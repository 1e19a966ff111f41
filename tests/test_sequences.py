"""Tests that bucketed sequence operators match simple per-key reference implementations."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmill.operators import sequences
from tests.support import assert_same_rows, at, create_df, to_tuples

SCHEMA = "key string, time timestamp, id int, amount bigint"


def apply_reference_window(expr):
    return expr.over(Window.partitionBy("key").orderBy("time", "id"))


def generate_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    """Generate rows with a hot key, a null key, ties, and timestamps at or near bucket bounds."""
    rng = random.Random(seed)

    def random_time():
        jitter = timedelta(
            seconds=rng.choice([-60, -59, 0, 0, 1]), microseconds=rng.choice([-1, 0])
        )
        return (
            at("05-01 00:00")
            + timedelta(minutes=20 * rng.choice([0, 1, 2, 3, 4, 9, 30]))
            + jitter
        )

    keys = ["hot", "hot", "hot", "a", "", None]
    amounts = [-2, 0, 5, None]
    return [
        (rng.choice(keys), random_time(), i, rng.choice(amounts))
        for i in range(num_rows)
    ]


def test_lag_and_lead_cross_bucket_boundaries(spark):
    df = create_df(
        spark, SCHEMA, [*generate_rows(1), ("alone", at("05-01 00:00"), 0, 0)]
    )
    expected_cols = {
        "previous": apply_reference_window(F.lag("id")),
        "following": apply_reference_window(F.lead("id")),
    }
    result_df = sequences.with_lag_and_lead(df, ["key"], ["time", "id"], "id")
    assert_same_rows(result_df, df.withColumns(expected_cols))


@pytest.mark.parametrize("aggregate", [F.sum, F.max, F.min])
def test_running_aggregates_accumulate_across_buckets(spark, aggregate):
    df = create_df(spark, SCHEMA, generate_rows(2))
    bucket = sequences.default_time_bucket(F.col("time"))
    result_df = sequences.with_running_aggregates(
        df, ["key"], bucket, ["time", "id"], {"amount": aggregate}
    )
    assert_same_rows(
        result_df, df.withColumn("amount", apply_reference_window(aggregate("amount")))
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event_per_key(spark, forward):
    rows = generate_rows(3)
    events = [*generate_rows(4, 20), ("hot", None, 99, 1)]

    def find_nearest_event_id(key, time):
        candidates = [
            (ts, event_id) for k, ts, event_id, _ in events if k == key and ts
        ]
        if key is None:
            return None
        if forward:
            return min(
                (event for event in candidates if event[0] >= time), default=[None]
            )[-1]
        return max((event for event in candidates if event[0] <= time), default=[None])[
            -1
        ]

    joined_df = sequences.join_as_of(
        create_df(spark, SCHEMA, rows),
        create_df(spark, SCHEMA, events),
        ["key"],
        "time",
        forward,
    )
    assert_same_rows(
        joined_df.select("id", F.col("match.id").alias("event")),
        [(row_id, find_nearest_event_id(key, time)) for key, time, row_id, _ in rows],
    )


def test_trailing_counts_exclude_window_start(spark):
    rows = generate_rows(5)
    duration = timedelta(seconds=60)
    expected = {
        (
            key,
            time,
            sum(k == key and time - duration < ts <= time for k, ts, *_ in rows),
        )
        for key, time, *_ in rows
    }
    result_df = sequences.trailing_counts(
        create_df(spark, SCHEMA, rows), ["key"], "time", duration
    )
    assert_same_rows(result_df, expected)


def test_visit_extends_to_latest_interval_end(spark):
    intervals = [
        ("10:00", "12:00"),
        ("10:10", "10:20"),
        ("12:30", "12:30"),
        ("13:01", "13:05"),
    ]
    rows = [("a", at(f"05-01 {start}"), at(f"05-01 {end}")) for start, end in intervals]
    df = create_df(spark, "key string, started_at timestamp, ended_at timestamp", rows)
    visits_df = sequences.number_visits(df, ["key"], timedelta(minutes=30))
    assert_same_rows(
        visits_df, [(*row, visit) for row, visit in zip(rows, [1, 1, 1, 2])]
    )


def test_log_scale_buckets_are_non_decreasing(spark):
    numbers = [-(2**63), -1000, -1, 0, 1, 2, 1000, 1001, 2**63 - 1]
    df = create_df(spark, "number bigint", [(number,) for number in numbers])
    buckets = to_tuples(df.select(sequences.log_scale_bucket(F.col("number"))))
    assert all(previous <= current for previous, current in itertools.pairwise(buckets))
