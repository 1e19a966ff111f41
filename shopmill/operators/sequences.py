"""Skew-resistant window operations over ordered rows.

A standard window sends all rows of a key to one task, and a single reseller account or crawler
session can make up a third of the table. These operators split each key into buckets, usually by
time, process the buckets in parallel, and pass only one or two rows per bucket to the per-key
step. An oversized bucket, such as a bulk import with a single timestamp, is split further by the
full sort order. Results are identical to those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import to_microseconds, shift_timestamp, time_bucket
from shopmill.sources.scratch import materialize

Aggregate = Callable[[str], Column]

# Narrow enough for one task to sort a hot key's bucket, wide enough for one to merge its buckets.
BUCKET_WIDTH = timedelta(minutes=10)

# About one in this many rows is sampled as a split point. Split points are broadcast, so cap them.
ROWS_PER_CUT = 200_000
MAX_SPLIT_POINTS = 1024


def default_time_bucket(timestamp: Column) -> Column:
    """Return the `BUCKET_WIDTH` time bucket that contains `timestamp`."""
    return time_bucket(timestamp, BUCKET_WIDTH)


def _with_range_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_by: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `_slice`, a bucket ID that is non-decreasing within a key sorted by ascending `order_by`.

    Hash-sampled split points subdivide each `bucket_by` bucket in proportion to its size.
    """
    sort_key = F.struct(
        *(
            F.coalesce(value).alias(f"by_{index}")
            for index, value in enumerate(order_by)
        )
    )
    keyed_df = rows.withColumns(
        {"_home": F.struct(*keys, bucket_by.alias("_by")), "_place": sort_key}
    )
    row_hash = F.xxhash64("_home", "_place")
    sampled_df = (
        keyed_df.where(row_hash % ROWS_PER_CUT == 0)
        .select("_home", "_place")
        .orderBy(row_hash)
    )
    split_points = (
        sampled_df.limit(MAX_SPLIT_POINTS)
        .groupBy("_home")
        .agg(F.collect_set("_place").alias("_cuts"))
    )
    sub_bucket = F.size(
        F.filter("_cuts", lambda split_point: split_point < F.col("_place"))
    )
    return (
        keyed_df.join(F.broadcast(split_points), "_home", "left")
        .withColumn("_slice", F.struct("_home._by", sub_bucket.alias("part")))
        .drop("_home", "_place", "_cuts")
    )


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add the lag (`previous`) and lead (`following`) of `value` within each key.

    `order_by` must start with a timestamp and be unique within a key. `value` must be non-null, so
    that a null lag or lead marks the start or end of the sequence.
    """
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    windowed_df = (
        _with_range_buckets(
            rows, keys, default_time_bucket(F.col(order_by[0])), order_by
        )
        .withColumns(
            {
                "previous": F.lag(value).over(bucket_window),
                "following": F.lead(value).over(bucket_window),
            }
        )
        .drop("_slice")
    )
    is_boundary = F.col("previous").isNull() | F.col("following").isNull()
    boundary_df = windowed_df.where(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(key_window)),
            "following": F.coalesce("following", F.lead(value).over(key_window)),
        }
    )
    return windowed_df.where(~is_boundary).unionByName(boundary_df)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_by: Column,
    order_by: Sequence[Column | str],
    columns: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each of `columns` with its running sum, max or min per key, through the current row.

    `bucket_by` must be non-decreasing along ascending `order_by`. Each bucket is seeded with one
    extra row that holds the aggregate of all preceding buckets.
    """
    bucketed_df = _with_range_buckets(materialize(rows), keys, bucket_by, order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(*[aggregate(name).alias(name) for name, aggregate in columns.items()])
        .withColumns(
            {
                name: aggregate(name).over(preceding_window)
                for name, aggregate in columns.items()
            }
        )
        .dropna(how="all", subset=list(columns))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_original"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.withColumn("_original", F.lit(True))
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate(name).over(running_window)
                for name, aggregate in columns.items()
            }
        )
        .where("_original")
        .drop("_slice", "_original")
    )


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str = "last_updated",
    forward: bool = False,
) -> DataFrame:
    """Add a `match` struct with the key's latest event at or before each row, or null if none.

    With `forward`, match the earliest event at or after the row. The struct holds the event's
    `time` followed by its other columns, which break ties in that order. Null keys and timestamps
    never match. Rows and events are unioned rather than joined, which keeps the cost linear.
    """
    payload_columns = [name for name in events.columns if name not in (*keys, time)]
    event_structs = events.dropna(subset=[*keys, time]).select(
        *keys, time, F.struct(time, *payload_columns).alias("match")
    )
    timeline = rows.withColumn("_row", F.lit(True)).unionByName(
        event_structs, allowMissingColumns=True
    )
    direction = -1 if forward else 1
    matched_df = with_running_aggregates(
        timeline,
        keys,
        default_time_bucket(F.col(time)) * direction,
        # Order among rows with the same timestamp is irrelevant, but a hash provides a tiebreaker.
        [F.unix_micros(time) * direction, "_row", F.xxhash64(*rows.columns, "match")],
        {"match": F.min if forward else F.max},
    )
    return matched_df.where("_row").drop("_row")


def trailing_counts(
    rows: DataFrame, keys: Sequence[str], time: str, lookback: timedelta
) -> DataFrame:
    """Return the rolling row count (`recent`) over `lookback` for each key and timestamp.

    The window start is exclusive. Rows near the end of a bucket are replicated into the next one.
    """
    bucket_width = lookback * 10
    first_bucket = time_bucket(F.col(time), bucket_width)
    last_bucket = time_bucket(shift_timestamp(F.col(time), lookback), bucket_width)
    timestamp_counts = (
        rows.select(
            *keys,
            time,
            F.explode(F.sequence(first_bucket, last_bucket)).alias("_slice"),
        )
        .groupBy(*keys, "_slice", time)
        .count()
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(F.unix_micros(time))

    def count_rows_up_to(offset: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("count").over(frame), F.lit(0))

    # Spark recomputes a sliding frame for every row; two expanding frames need only one pass.
    return (
        timestamp_counts.withColumn(
            "recent", count_rows_up_to(0) - count_rows_up_to(-to_microseconds(lookback))
        )
        .where(F.col("_slice") == first_bucket)
        .select(*keys, time, "recent")
    )


def number_visits(spans: DataFrame, keys: Sequence[str], idle: timedelta) -> DataFrame:
    """Sessionize possibly overlapping activity spans (`started_at`, `ended_at`), adding `visit_no`.

    A visit ends once its key has been inactive for longer than `idle`. Callers pre-aggregate to
    one span per `idle`-wide bucket, so the number of spans per key is bounded by the time range.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    last_active_at = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = last_active_at.isNull() | (
        F.col("started_at") > shift_timestamp(last_active_at, idle)
    )
    return (
        spans.withColumn("_opens", is_new_visit)
        .withColumn("visit_no", F.count_if("_opens").over(key_window))
        .drop("_opens")
    )


def log_scale_bucket(number: Column) -> Column:
    """Bucket numbers of unknown range for `with_running_aggregates`; buckets are under 2% wide."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number.cast("double"))) * 64)
