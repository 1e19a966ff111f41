"""Streaming sessionization of visitor activity and cart-to-purchase matching."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmill.functions.actions import is_cart, is_purchase
from shopmill.functions.dates import shift_timestamp, time_bucket, utc_date
from shopmill.functions.text import is_non_empty
from shopmill.operators.documents import lift_fields
from shopmill.operators.sequences import join_as_of, number_visits
from shopmill.parallel import run_in_parallel
from shopmill.reports.sessions import INACTIVITY_TIMEOUT
from shopmill.sources.merging import KeyedTable, fold_into
from shopmill.sources.scratch import materialize
from shopmill.sources.table import CommitMarker, Table
from shopmill.sources.warehouse import Warehouse
from shopmill.streaming.runner import for_each_batch, replay_dataset
from shopmill.streaming.state import for_each_deduplicated_batch


def get_visits_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_visits`, partitioned by the `day` a visit ends."""
    columns = """long_term string, started_at timestamp, ended_at timestamp, records bigint,
        purchases bigint, day date"""
    return warehouse.table("live_visits", columns, "day")


def get_carts_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_cart_outcomes`, partitioned by add-to-cart `day`."""
    columns = """doc_id string, short_term string, product_id string, carted_at timestamp,
        purchased_at timestamp, day date"""
    return warehouse.table("live_carts", columns, "day")


def _merge_visits(
    visits: KeyedTable, idle: timedelta, rows: DataFrame, receipt: CommitMarker
) -> None:
    """Merge new rows into the stored visits that they extend, fall within or connect.

    Reads only the day partitions in which a visitor from `rows` ended a visit.
    """
    event_time = F.col("last_updated")
    (first_day,) = rows.agg(
        utc_date(shift_timestamp(F.min(event_time), -idle)).cast("string")
    ).first()
    if first_day is None:
        return
    spans = rows.groupBy("long_term", time_bucket(event_time, idle).alias("slice")).agg(
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        F.count("*").alias("records"),
        F.count_if("bought").alias("purchases"),
        utc_date(F.max(event_time)).alias("day"),
    )
    candidate_partitions = [day for day in visits.homes(rows) if day >= first_day]
    visit_keys = ["long_term", "visit_no"]
    visit_spans = materialize(
        visits.stored(rows, candidate_partitions)
        .unionByName(spans, allowMissingColumns=True)
        .transform(number_visits, ["long_term"], idle)
        .withColumn("new_spans", F.count("slice").over(Window.partitionBy(*visit_keys)))
        .where(F.col("new_spans") > 0)
    )
    merged = visit_spans.groupBy(*visit_keys).agg(
        F.min("started_at").alias("started_at"),
        *[F.max(name).alias(name) for name in ("ended_at", "day")],
        *[F.sum(name).alias(name) for name in ("records", "purchases")],
    )
    replaced = visit_spans.where(F.col("slice").isNull())
    affected_partitions = visits.table.partitions_of(replaced)
    unchanged = visits.table.read(affected_partitions).join(
        replaced, ["long_term", "started_at"], "left_anti"
    )
    visits.store(merged.drop("visit_no"), unchanged, affected_partitions, receipt)


def keep_visits(
    documents: DataFrame, warehouse: Warehouse, idle: timedelta = INACTIVITY_TIMEOUT
) -> DataStreamWriter:
    """Maintain each visitor's visits, including open ones. A gap longer than `idle` ends a visit."""
    valid_docs = documents.where(
        F.col("last_updated").isNotNull() & is_non_empty(F.col("long_term"))
    )
    activity = valid_docs.select(
        "doc_id", "last_updated", "long_term", is_purchase().alias("bought")
    )
    activity = activity.withColumn("day", utc_date(F.col("last_updated")))
    merge_batch = partial(
        _merge_visits, KeyedTable(get_visits_table(warehouse), "long_term"), idle
    )
    seen_table = warehouse.table("live_visits_seen", activity.schema, "day")
    return for_each_deduplicated_batch(
        activity, seen_table, warehouse, "live_visits", merge_batch
    )


def match_carts_to_purchases(events: DataFrame, patience: timedelta) -> DataFrame:
    """Match each cart addition to its session's first purchase of the product within `patience`."""
    join_keys = ["short_term", "product_id"]
    carts = events.where(is_cart()).drop("action")
    purchases = events.where(is_purchase()).select(*join_keys, "last_updated")
    carted_at = F.col("last_updated")
    purchased_at = F.col("match.last_updated")
    return join_as_of(carts, purchases, join_keys, forward=True).select(
        "doc_id",
        *join_keys,
        carted_at.alias("carted_at"),
        F.when(
            purchased_at <= shift_timestamp(carted_at, patience), purchased_at
        ).alias("purchased_at"),
        "day",
    )


def keep_cart_outcomes(
    documents: DataFrame, warehouse: Warehouse, patience: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Maintain a table of cart additions with their purchase times, null until matched.

    Cart and purchase events may arrive in either order. New rows can only make a match earlier,
    so the upsert keeps the minimum purchase time.
    """
    event_time = F.col("last_updated")
    events = (
        documents.where(is_cart() | is_purchase())
        .where(event_time.isNotNull() & is_non_empty(F.col("short_term")))
        .transform(lift_fields, "details", ["product_id"])
        .where(F.col("product_id").isNotNull())
        .select(
            "doc_id",
            "short_term",
            "product_id",
            "action",
            event_time,
            utc_date(event_time).alias("day"),
        )
    )
    carts_table = get_carts_table(warehouse)
    seen_table = warehouse.table("live_carts_seen", events.schema, "day")
    candidate_days = F.sequence(
        utc_date(shift_timestamp(event_time, -patience)),
        utc_date(shift_timestamp(event_time, patience)),
    )

    def process_batch(batch: DataFrame, receipt: CommitMarker) -> None:
        days = seen_table.partitions_of(
            batch.select(F.explode(candidate_days).alias("day"))
        )
        batch_keys = materialize(batch.select("short_term", "product_id").distinct())
        related_events = (
            seen_table.read(days)
            .join(batch_keys, batch_keys.columns, "left_semi")
            .unionByName(batch)
        )

        def upsert_outcomes() -> None:
            outcomes = match_carts_to_purchases(related_events.distinct(), patience)
            fold_into(
                carts_table, outcomes, {"purchased_at": F.min}, receipt, partitions=days
            )

        # A retried batch gives the same outcomes whether or not it is already in `seen_table`.
        run_in_parallel(
            warehouse.spark,
            [upsert_outcomes, partial(seen_table.append, batch, receipt)],
        )

    return for_each_batch(events, warehouse, "live_carts", process_batch)


def stream_visitor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_visits` and return its table.

    One row per browser visit, including open visits. A visit ends after more than 30 minutes of
    inactivity, and a late-arriving row may merge two visits.
    """
    return (
        get_visits_table(replay_dataset(spark, data_dir, keep_visits))
        .read()
        .drop("day")
    )


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions through `keep_cart_outcomes` and return its table.

    One row per cart addition. `purchased_at` is null unless the product was purchased in the same
    session within one hour.
    """
    return (
        get_carts_table(replay_dataset(spark, data_dir, keep_cart_outcomes))
        .read()
        .drop("day")
    )
