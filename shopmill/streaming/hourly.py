"""Append-only hourly traffic metrics for consumers that cannot handle updates.

Spark's built-in watermark silently drops late rows. This job tracks its own watermark so that
every record version is counted exactly once: in a finalized hour, in an open hour, or as late.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmill.defaults import RUN_DATE
from shopmill.functions.dates import (
    to_microseconds,
    start_of_day,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from shopmill.operators.cleaning import null_empty_text
from shopmill.parallel import run_in_parallel
from shopmill.reports.metrics import count_traffic
from shopmill.sources.datasets import read_dataset
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming.runner import for_each_batch, replay
from shopmill.streaming.state import filter_unseen_rows

ROW_SCHEMA = """doc_id string, short_term string, long_term string, last_updated timestamp,
    hour bigint"""
HOUR = timedelta(hours=1)
MIN_HOUR_SENTINEL = -(2**62)


def _hour_start() -> Column:
    return F.timestamp_micros(F.col("hour") * to_microseconds(HOUR)).alias("hour_start")


def get_hourly_table(warehouse: Warehouse) -> Table:
    """Return the table of metrics for finalized hours."""
    schema = """hour_start timestamp, access_cnts bigint, access_users bigint, page_views bigint,
        pv_per_user double"""
    return warehouse.table("hourly_traffic", schema)


def get_late_records_table(warehouse: Warehouse) -> Table:
    """Return the table of records first seen after their hour closed or with no event time."""
    return warehouse.table("hourly_traffic_late", ROW_SCHEMA)


def get_pending_records_table(warehouse: Warehouse) -> Table:
    """Return the table of records in open hours. The allowed lateness bounds its size."""
    return warehouse.table("hourly_traffic_waiting", ROW_SCHEMA)


def close_hours(
    documents: DataFrame,
    warehouse: Warehouse,
    allowance: timedelta = timedelta(hours=2),
) -> DataStreamWriter:
    """Finalize each hour once the maximum event time is at least `allowance` past its end.

    Duplicate deliveries are counted once. An event time later than `arrived_at` indicates clock
    skew: the row is buffered for its hour as usual, but does not advance the watermark.
    """
    event_time = F.col("last_updated")
    hour = F.col("hour")
    events_df = (
        null_empty_text(documents)
        .select("doc_id", "short_term", "long_term", event_time, "arrived_at")
        .withColumns(
            {"hour": time_bucket(event_time, HOUR), "day": utc_date(event_time)}
        )
    )
    state_table = warehouse.table(
        "hourly_traffic_seen", events_df.drop("arrived_at").schema, "day"
    )
    hourly_table = get_hourly_table(warehouse)
    late_table = get_late_records_table(warehouse)
    pending_table = get_pending_records_table(warehouse)

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        last_marker = pending_table.receipt(marker.writer)
        previous_watermark = (
            last_marker.figures["open_from"] if last_marker else MIN_HOUR_SENTINEL
        )
        max_event_time = F.max(F.when(event_time <= F.col("arrived_at"), event_time))
        batch_watermark = time_bucket(shift_timestamp(max_event_time, -allowance), HOUR)
        (watermark,) = batch_df.agg(
            F.greatest(batch_watermark, F.lit(previous_watermark))
        ).first()

        is_on_time = F.coalesce(hour >= previous_watermark, F.lit(False))
        new_df = filter_unseen_rows(batch_df.drop("arrived_at"), state_table)
        pending_df = pending_table.read().union(new_df.where(is_on_time).drop("day"))
        finalized_df = count_traffic(
            pending_df.where(hour < watermark), [_hour_start()]
        )
        write_finalized = partial(hourly_table.append, finalized_df, marker)
        write_late = partial(late_table.append, new_df.where(~is_on_time), marker)
        run_in_parallel(warehouse.spark, [write_finalized, write_late])
        pending_marker = CommitMarker(
            marker.writer, marker.sequence, {"open_from": watermark}
        )
        pending_table.overwrite(pending_df.where(hour >= watermark), pending_marker)
        state_table.append(new_df, marker)

    return for_each_batch(events_df, warehouse, "hourly_traffic", process_batch)


def build_hourly_report(warehouse: Warehouse) -> DataFrame:
    """Return the traffic metrics, `late_records` count and `status` for each hour.

    The status is `final` or `open`; records with no event time are grouped into one `untimed` row.
    Page views plus late records equal the number of distinct record versions delivered.
    """
    finalized_df = (
        get_hourly_table(warehouse).read().withColumn("status", F.lit("final"))
    )
    open_df = count_traffic(
        get_pending_records_table(warehouse).read(), [_hour_start()]
    )
    late_df = get_late_records_table(warehouse).read()
    late_counts_df = late_df.groupBy(_hour_start()).agg(
        F.count("*").alias("late_records")
    )
    hourly_df = finalized_df.unionByName(open_df.withColumn("status", F.lit("open")))
    status = F.coalesce(
        "status", F.when(F.isnull("hour_start"), "untimed"), F.lit("final")
    )
    return (
        hourly_df.join(late_counts_df, "hour_start", "full")
        .fillna(0, ["access_cnts", "access_users", "page_views", "late_records"])
        .select(*open_df.columns, "late_records", status.alias("status"))
    )


def stream_close_feed_hours(
    spark: SparkSession,
    data_dir: str,
    batch_dates: Sequence[date] = (date(2024, 5, 3), RUN_DATE),
) -> DataFrame:
    """Replay the transaction feed through `close_hours` in arrival order and report on each hour.

    A new micro-batch starts on each of `batch_dates`. Each hour is final or open, and
    `late_records` counts the record versions that first arrived after it was finalized.
    """
    batch_index = sum(
        (F.col("arrived_at") >= start_of_day(day)).cast("int") for day in batch_dates
    )
    warehouse = Warehouse(spark)
    feed = read_dataset(spark, data_dir, "transaction_feed")
    replay(feed, F.lit(batch_index), close_hours, warehouse)
    return build_hourly_report(warehouse)
