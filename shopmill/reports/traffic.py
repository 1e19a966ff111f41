"""Traffic reports: daily volume, conversion, visitor retention and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.functions.money import purchase_revenue_cents
from shopmill.functions.network import names_crawler
from shopmill.operators.cleaning import with_access_date
from shopmill.reports.metrics import views_per_visitor
from shopmill.sources.datasets import read_facts, read_history
from shopmill.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def compute_human_traffic(facts: DataFrame) -> DataFrame:
    """Compute daily human traffic. Any crawler user agent excludes its entire session."""
    daily_sessions = materialize(
        facts.groupBy(
            F.col("access_day").alias("stamp"), "short_term", "long_term"
        ).agg(
            F.count("*").alias("views"),
            F.bool_or(names_crawler(F.col("user_agent"))).alias("crawler"),
        )
    )
    crawler_sessions = materialize(
        daily_sessions.where("crawler").select("short_term", "crawler").distinct()
    )
    is_human = F.col("crawler").isNull()
    return (
        daily_sessions.drop("crawler")
        .join(crawler_sessions, "short_term", "left")
        .groupBy("stamp")
        .agg(
            F.count_distinct(F.when(is_human, F.col("long_term"))).alias(
                "access_users"
            ),
            F.count_distinct(F.when(is_human, F.col("short_term"))).alias(
                "access_cnts"
            ),
            F.sum(F.when(is_human, F.col("views")).otherwise(0)).alias("page_views"),
            F.sum("views").alias("all_views"),
        )
        .withColumn("pv_per_user", views_per_visitor())
        .withColumn("crawler_views", F.col("all_views") - F.col("page_views"))
        .drop("all_views")
    )


def compute_daily_conversion(facts: DataFrame) -> DataFrame:
    """Compute daily total and purchasing sessions and visitors, conversion rate and revenue."""
    daily_sessions = facts.groupBy(
        F.col("access_day").alias("stamp"), "short_term", "long_term"
    ).agg(
        F.bool_or(is_purchase()).alias("bought"),
        F.sum(purchase_revenue_cents()).alias("worth"),
    )
    return (
        daily_sessions.groupBy("stamp")
        .agg(
            F.count_distinct("short_term").alias("access_cnts"),
            F.count_distinct("long_term").alias("access_users"),
            F.expr("count(DISTINCT short_term) FILTER (WHERE bought)").alias(
                "buying_sessions"
            ),
            F.expr("count(DISTINCT long_term) FILTER (WHERE bought)").alias(
                "buying_visitors"
            ),
            F.sum("worth").alias("worth"),
        )
        .withColumn("conversion_rate", F.col("buying_sessions") / F.col("access_cnts"))
        .withColumn("revenue_cents", F.col("worth"))
        .drop("worth")
    )


def _get_distinct_visit_dates(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per visitor and valid date, which bounds the rows per visitor."""
    return with_access_date(history.select("long_term", "access_day").distinct())


def active_visitors(history: DataFrame) -> DataFrame:
    """Count exact distinct visitors in the 1, 7 and 30-day windows ending on each date.

    A visit counts only until the visitor's next one, so each visitor counts once on any date.
    Visits are pre-aggregated by that duration before being exploded over the following days.
    """
    next_visit = F.lead("access_date").over(
        Window.partitionBy("long_term").orderBy("access_date")
    )
    days_covered = F.least(
        F.date_diff(next_visit, "access_date"), F.lit(max(ACTIVE_WINDOW_DAYS))
    )
    visit_counts = (
        _get_distinct_visit_dates(history)
        .withColumn("days", days_covered)
        .groupBy("access_date", "days")
        .count()
    )
    visitor_aggs = [
        F.sum(F.when(F.col("age") < window_days, F.col("count"))).alias(
            f"visitors_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    ]
    return (
        visit_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("access_date", "age").alias("access_date"))
        .agg(*visitor_aggs)
        .where(F.col("visitors_1d").isNotNull())
        .withColumn("stickiness", F.col("visitors_1d") / F.col("visitors_30d"))
    )


def compute_visitor_growth(history: DataFrame) -> DataFrame:
    """Count weekly new, retained and returned visitors, and those lost since the previous week."""
    week = F.col("week_start")
    visitor_window = Window.partitionBy("long_term").orderBy(week)
    prev_active_week = F.lag(week).over(visitor_window)
    next_active_week = F.lead(week).over(visitor_window)
    visitor_weeks = (
        _get_distinct_visit_dates(history)
        .select("long_term", F.trunc("access_date", "week").alias("week_start"))
        .repartition("long_term")
        .distinct()
        .withColumns(
            {
                "status": F.when(prev_active_week.isNull(), "new")
                .when(prev_active_week == F.date_sub(week, 7), "retained")
                .otherwise("returned"),
                "leaves": ~next_active_week.eqNullSafe(F.date_add(week, 7)),
            }
        )
    )
    churn_event = F.struct(
        F.date_add(week, 7).alias("week_start"), F.lit("lost").alias("status")
    )
    status_events = F.array_compact(
        F.array(F.struct(week, "status"), F.when(F.col("leaves"), churn_event))
    )
    return (
        visitor_weeks.select(F.inline(status_events))
        .groupBy(week)
        .agg(
            F.count_if(F.col("status") != "lost").alias("active_visitors"),
            *[
                F.count_if(F.col("status") == status).alias(f"{status}_visitors")
                for status in ("new", "retained", "returned", "lost")
            ],
        )
        .where(F.col("active_visitors") > 0)
    )


def count_sessions_by_day(history: DataFrame, key: str) -> DataFrame:
    """Count distinct `sessions` by `key` and `access_date`."""
    daily = history.groupBy(key, "access_day").agg(
        F.count_distinct("short_term").alias("sessions")
    )
    return with_access_date(materialize(daily)).drop("access_day")


def detect_traffic_anomalies(
    history: DataFrame, baseline_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Score daily sessions per channel against the prior `baseline_days`; missing days are 0."""
    daily = count_sessions_by_day(history, "source")
    dates = daily.agg(F.collect_set("access_date")).scalar()
    first_date = daily.agg(F.min("access_date")).scalar()
    date_spine = (
        daily.select("source").distinct().withColumn("access_date", F.explode(dates))
    )
    zero_filled = (
        daily.unionByName(date_spine.withColumn("sessions", F.lit(0)))
        .groupBy("source", "access_date")
        .agg(F.sum("sessions").alias("sessions"))
    )
    baseline_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("access_date"))
        .rangeBetween(-baseline_days, -1)
    )

    def rolling_sum(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(baseline_window), F.lit(0))

    # Use exact decimal sums so that the variance of identical counts is exactly zero.
    sessions = F.col("sessions").cast("decimal(18,0)")
    variance_numerator = (
        rolling_sum(sessions * sessions) * baseline_days
        - rolling_sum(sessions) * rolling_sum(sessions)
    ).cast("double")
    stddev = F.sqrt(variance_numerator / (baseline_days * (baseline_days - 1)))
    baseline = rolling_sum(sessions).cast("double") / baseline_days
    return (
        zero_filled.withColumns(
            {
                "baseline": baseline,
                "z_score": F.try_divide(F.col("sessions") - baseline, stddev),
            }
        )
        .withColumn(
            "is_anomaly",
            F.coalesce(F.abs(F.round("z_score", 6)) > z_threshold, F.lit(False)),
        )
        .where(F.date_diff("access_date", first_date) >= baseline_days)
    )


def human_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily human traffic along with the excluded `crawler_views`.

    Each record counts once. A session is excluded if any of its user agents has a crawler token.
    """
    return compute_human_traffic(read_facts(spark, data_dir))


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily total and purchasing sessions and visitors, conversion rate and revenue.

    `conversion_rate` is the share of the day's sessions that have a purchase on that day.
    """
    return compute_daily_conversion(read_facts(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact rolling 1, 7 and 30-day distinct visitors for each date with traffic.

    `stickiness` is the ratio of daily to 30-day active visitors (DAU/MAU).
    """
    return active_visitors(read_history(spark, data_dir))


def weekly_visitor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly active visitors by status, and churn since the previous week.

    Weeks start on Monday. A visitor is new, retained from the week before, or returned after a gap.
    """
    return compute_visitor_growth(read_history(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily sessions with its previous 28 days to detect outages and spikes.

    Returns one row per channel and date, from day 29 on. `is_anomaly` flags a count more than three
    standard deviations from the mean; `z_score` is null when all 28 counts are equal.
    """
    return detect_traffic_anomalies(read_history(spark, data_dir))
