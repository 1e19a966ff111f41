"""Streaming tests for late, duplicate and out-of-order data, and for failed micro-batches."""

import itertools
from functools import partial

import pytest

from shopmill.streaming import figures, hourly, journeys, loads
from shopmill.streaming.runner import run_available_now, read_documents_stream
from tests.support import (
    assert_same_rows,
    at,
    details,
    create_df,
    stop_at,
    transaction,
    write_rows,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that lands any documents as one file, then runs a job on available data."""
    landing_dir = tmp_path / "landing"
    file_ids = itertools.count()

    def write_and_process(job, *docs):
        if docs:
            write_rows(
                landing_dir / f"{next(file_ids)}.parquet", "transaction_docs", docs
            )
        run_available_now(
            job(read_documents_stream(spark, str(landing_dir)), warehouse)
        )

    return write_and_process


def purchase(price, quantity, **overrides):
    line_item = details(product_id="p1", special_price=price, quantity=quantity)
    return transaction(action="purchase", details=line_item, **overrides)


def test_daily_traffic_counts_retried_batches_and_duplicate_rows_once(feed, warehouse):
    duplicate = transaction()
    job = figures.keep_daily_traffic
    feed(job, duplicate, duplicate)
    with stop_at("live_view_stats"):
        feed(job, duplicate, transaction(short_term="s2"), transaction(long_term=""))
    feed(job)
    feed(job)
    assert_same_rows(warehouse.read("live_view_stats"), [("2024-05-02", 1, 2, 3, 3.0)])


def test_batch_replay_after_write_is_idempotent(feed, warehouse, monkeypatch):
    def write_then_fail(*args):
        original_fold_into(*args)
        raise InterruptedError("stopped by the test")

    original_fold_into = figures.fold_into
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(figures, "fold_into", write_then_fail)
        feed(figures.keep_daily_traffic, transaction())
    feed(figures.keep_daily_traffic, transaction())
    assert_same_rows(warehouse.read("live_view_stats"), [("2024-05-02", 1, 1, 2, 2.0)])


def test_later_purchase_converts_user_without_double_counting(spark, feed, warehouse):
    profiles_df = create_df(spark, "user_id string, country string", [("u1", "Korea")])
    job = partial(figures.keep_country_conversion, profiles=profiles_df)
    feed(job, transaction(), transaction(user_id="guest"))
    feed(job, purchase("$1", 1), purchase("$1", 1), transaction(user_id=""))
    assert_same_rows(
        warehouse.read("live_conversion_stats"), [("Korea", 1, 1), (None, 1, 0)]
    )


def test_update_retracts_previous_revenue_once_despite_batch_failure(feed, warehouse):
    job = figures.keep_daily_revenue
    update_ts = at("05-04 00:00")
    moved = purchase("$10.00", 1)
    cancelled = purchase("$5.00", 2)
    feed(job, moved, cancelled)
    updates = [
        purchase(
            "$10.00",
            3,
            doc_id=moved["doc_id"],
            access_day="2024-05-03",
            last_updated=update_ts,
        ),
        cancelled | {"action": "cancel", "last_updated": update_ts},
    ]
    with stop_at("live_revenue_ledger"):
        feed(job, *updates)
    feed(job, moved, purchase("N/A", 1, access_day=None))
    assert_same_rows(
        warehouse.read("live_revenue"), [("2024-05-03", 1, 0, 3000), (None, 1, 1, 0)]
    )


def test_trending_products_rank_by_distinct_viewers(feed, warehouse):
    def make_view(product_id, visitor_id):
        return transaction(long_term=visitor_id, details=details(product_id=product_id))

    feed(figures.keep_trending_products, make_view("a", "v1"), make_view("b", "v1"))
    feed(figures.keep_trending_products, make_view("a", "v1"), make_view("b", "v2"))
    window_starts = [at("05-02 06:00"), at("05-02 08:00"), at("05-02 10:00")]
    assert_same_rows(
        warehouse.read("live_trending").drop("day"),
        [
            (start, *ranking)
            for start in window_starts
            for ranking in [(1, "b", 2), (2, "a", 1)]
        ],
    )


def test_late_event_merges_visits_across_midnight(feed, warehouse):
    times = ["05-01 23:30", "05-02 00:30", "05-02 01:00:00.000001"]
    before_midnight, after_midnight, after_gap = (
        transaction(last_updated=at(ts)) for ts in times
    )
    feed(journeys.keep_visits, before_midnight, after_midnight, after_gap)
    assert warehouse.read("live_visits").count() == 3
    feed(
        journeys.keep_visits,
        purchase("$1", 1, last_updated=at("05-02 00:00")),
        before_midnight,
    )
    assert_same_rows(
        warehouse.read("live_visits").drop("day"),
        [
            ("v1", at(times[0]), at(times[1]), 3, 1),
            ("v1", at(times[2]), at(times[2]), 1, 0),
        ],
    )


@pytest.mark.parametrize("stopped_at", ["live_carts", "live_carts_seen"])
def test_cart_matches_earliest_purchase_regardless_of_arrival_order(
    feed, warehouse, stopped_at
):
    def make_cart_event(time):
        return transaction(
            action="add_cart", details=details(product_id="p1"), last_updated=time
        )

    job = journeys.keep_cart_outcomes
    first_ts = at("05-01 22:00")
    second_ts = at("05-01 23:30")
    feed(job, purchase("$1", 1, last_updated=at("05-02 00:30")))
    with stop_at(stopped_at):
        feed(job, make_cart_event(first_ts), make_cart_event(second_ts))
    feed(job, purchase("$1", 1, last_updated=at("05-02 00:10")))
    outcomes_df = warehouse.read("live_carts").select("carted_at", "purchased_at")
    assert_same_rows(outcomes_df, [(first_ts, None), (second_ts, at("05-02 00:10"))])


def test_older_version_does_not_overwrite_newer_version(feed, warehouse):
    older = transaction(action="older")
    newer = older | {"action": "newer", "last_updated": at("05-03 00:00")}
    with stop_at("current_transaction"):
        feed(loads.keep_current_transactions, newer, transaction(last_updated=None))
    feed(loads.keep_current_transactions, older)
    assert_same_rows(
        warehouse.read("current_transaction").select("action"), [("newer",)]
    )
    assert warehouse.read("current_transaction_quarantine").count() == 1


def test_each_arriving_file_is_loaded_once(warehouse, tmp_path):
    def run_load():
        run_available_now(
            loads.load_arriving_files(str(landing_dir), "user", warehouse)
        )

    # The second record is deliberately truncated.
    landing_dir = tmp_path / "landing"
    csv_text = "header\nu1,,F,30,Korea,,true,a,b\nu2,,F\n"
    run_load()
    (landing_dir / "a.csv").write_text(csv_text)
    with stop_at("user_file_quarantine"):
        run_load()
    (landing_dir / "b.csv").write_text(csv_text)
    run_load()
    run_load()
    for table_name in ("user_file", "user_file_quarantine"):
        assert_same_rows(
            warehouse.read(table_name).select("file_name"), [("a.csv",), ("b.csv",)]
        )


def test_closed_hour_is_final_and_late_events_go_to_late_table(feed, warehouse):
    def make_event(time):
        return transaction(last_updated=at(f"05-02 {time}"))

    first = make_event("10:00")
    future_event = transaction(last_updated=at("05-02 10:00").replace(2999))
    feed(hourly.close_hours, first, make_event("12:59"), future_event)
    assert warehouse.read("hourly_traffic").isEmpty()
    with stop_at("hourly_traffic_waiting"):
        feed(hourly.close_hours, first, make_event("10:59"), make_event("13:00"))
    late_events = [
        make_event("10:30"),
        make_event("08:00"),
        transaction(last_updated=None),
    ]
    feed(hourly.close_hours, first, make_event("11:30"), *late_events, *late_events)
    assert_same_rows(
        hourly.build_hourly_report(warehouse),
        [
            (at("05-02 08:00"), 0, 0, 0, None, 1, "final"),
            (at("05-02 10:00"), 1, 1, 2, 2.0, 1, "final"),
            *(
                (at(f"05-02 {hour}:00"), 1, 1, 1, 1.0, 0, "open")
                for hour in (11, 12, 13)
            ),
            (future_event["last_updated"], 1, 1, 1, 1.0, 0, "open"),
            (None, 0, 0, 0, None, 1, "untimed"),
        ],
    )
    assert warehouse.read("hourly_traffic_late").count() == 3
    assert warehouse.read("hourly_traffic_waiting").count() == 4
