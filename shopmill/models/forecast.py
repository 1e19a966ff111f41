"""Forecast daily sessions as each main group's trend multiplied by shop-wide weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.reports.traffic import count_sessions_by_day
from shopmill.sources.datasets import read_history

# Days beyond this factor above or below their expected level are outliers (campaigns or outages).
OUTLIER_RATIO = 1.5


def _fill_missing_days(
    daily_sessions: DataFrame, main_groups: DataFrame, days: Column
) -> DataFrame:
    """Return `sessions` for each main group and each day in the `days` array; 0 if missing."""
    date_spine = main_groups.withColumn("day", F.explode(days))
    return date_spine.join(daily_sessions, ["main", "day"], "left").fillna(
        {"sessions": 0}
    )


def _weekly_seasonality(training: DataFrame) -> DataFrame:
    """Return each training `day` with its weekday `factor` and `is_usual` (false for outliers)."""
    week_window = Window.partitionBy(F.floor(F.col("day") / 7))
    weekday_window = Window.partitionBy(F.pmod("day", F.lit(7)))
    residual_ratio = F.col("ratio") / F.col("factor")
    return (
        training.groupBy("day")
        .agg((F.sum("sessions") + 1).alias("total"))
        .withColumn("ratio", F.col("total") / F.median("total").over(week_window))
        .withColumn("factor", F.median("ratio").over(weekday_window))
        .select(
            "day",
            "factor",
            residual_ratio.between(1 / OUTLIER_RATIO, OUTLIER_RATIO).alias("is_usual"),
        )
    )


def _fit_weighted_trend(level: Column, weight: Column) -> tuple[Column, Column]:
    """Return weighted least squares intercept and slope aggregates of non-null `level` on `day`."""

    def weighted_mean(value: Column) -> Column:
        valid_weight = F.when(level.isNotNull(), weight)
        return F.try_divide(F.sum(valid_weight * value), F.sum(valid_weight))

    day = F.col("day").cast("double")
    covariance = weighted_mean(day * level) - weighted_mean(day) * weighted_mean(level)
    raw_slope = F.try_divide(
        covariance, weighted_mean(day * day) - weighted_mean(day) ** 2
    )
    slope = F.coalesce(F.when(F.count(level) > 1, raw_slope), F.lit(0.0))
    return weighted_mean(level) - slope * weighted_mean(day), slope


def forecast_sessions(
    history: DataFrame, first_day: date, days: int = 14, half_life_days: float = 112
) -> DataFrame:
    """Return the `forecast` and actual `sessions` per main group for `days` days from `first_day`.

    Seasonality is pooled across the shop because one group's counts are too noisy to estimate seven
    weekday factors. The trend is a linear fit to a group's deseasonalized sessions, excluding
    outlier days. It uses the full prior history, with weights that halve every `half_life_days`.
    """
    day = F.col("day")
    daily_sessions = count_sessions_by_day(
        history.where(F.col("main").isNotNull()), "main"
    ).select(
        "main", F.date_diff("access_date", F.lit(first_day)).alias("day"), "sessions"
    )
    observed = daily_sessions.where(day < 0)
    main_groups = observed.select("main").distinct()
    training = _fill_missing_days(
        observed, main_groups, F.sequence(observed.agg(F.min(day)).scalar(), F.lit(-1))
    )

    seasonality = _weekly_seasonality(training)
    level = F.when(F.col("is_usual"), F.col("sessions") / F.col("factor"))
    intercept, slope = _fit_weighted_trend(
        level, F.pow(F.lit(2.0), day / half_life_days)
    )
    trends = (
        training.join(seasonality, "day")
        .groupBy("main")
        .agg(
            F.coalesce(intercept, F.avg("sessions")).alias("intercept"),
            slope.alias("slope"),
        )
    )
    weekday = F.pmod(day, F.lit(7)).alias("weekday")
    forecast = (F.col("intercept") + F.col("slope") * day) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        _fill_missing_days(
            daily_sessions, trends, F.sequence(F.lit(0), F.lit(days - 1))
        )
        .select("*", weekday)
        .join(seasonality.select(weekday, "factor").distinct(), "weekday", "left")
        .select(
            "main",
            F.date_add(F.lit(first_day), day).alias("access_date"),
            "sessions",
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 17)
) -> DataFrame:
    """Forecast each main group's sessions for 14 days from `first_day`, using all earlier days.

    `sessions` holds the actuals for comparison with `forecast`, and is 0 after the history ends.
    """
    return forecast_sessions(read_history(spark, data_dir), first_day)
