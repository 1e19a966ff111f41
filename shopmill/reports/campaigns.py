"""Marketing reports: channel attribution and A/B test results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.actions import is_purchase
from shopmill.functions.dates import shift_timestamp, time_bucket
from shopmill.functions.money import purchase_revenue_cents
from shopmill.operators.graphs import removal_success_probabilities
from shopmill.operators.sequences import (
    with_running_aggregates,
    with_lag_and_lead,
    default_time_bucket,
)
from shopmill.reports.sessions import ROW_ORDER, build_row_order_struct
from shopmill.sources.datasets import read_dataset, read_facts, read_history
from shopmill.sources.scratch import materialize

TOUCHES_PER_SLICE = 100_000

# Tie-break order for a user's events with equal timestamps; makes both lookback bounds inclusive.
LOOKBACK_OPENS, TOUCH, LOOKBACK_CLOSES = range(3)


def _count_touches(facts_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Build a per-user timeline of touches and purchase lookback bounds with a running `touch_no`."""
    checkout = F.when(
        is_purchase(), F.struct("source", F.col("last_updated").alias("bought_at"))
    )
    # Pre-aggregate each session to one row per checkout plus one row for all non-purchase events.
    aggregated_df = materialize(
        facts_df.groupBy("user_id", "short_term", checkout.alias("checkout")).agg(
            F.min(build_row_order_struct("source")).alias("first"),
            F.sum(purchase_revenue_cents()).alias("worth"),
        )
    )
    touches_df = (
        aggregated_df.groupBy("user_id", "short_term")
        .agg(F.min("first").alias("first"))
        .select(
            "user_id",
            "first.*",
            F.lit(TOUCH).alias("entry"),
            F.lit(1).alias("touch_no"),
        )
    )
    purchased_at = F.col("bought_at")
    bounds = F.create_map(
        F.lit(LOOKBACK_OPENS),
        shift_timestamp(purchased_at, -lookback),
        F.lit(LOOKBACK_CLOSES),
        purchased_at,
    )
    lookback_bounds_df = (
        aggregated_df.where(F.col("checkout").isNotNull())
        .groupBy("user_id", "checkout.source", "checkout.bought_at")
        .agg(F.sum("worth").alias("worth"))
        .select(
            "*",
            F.explode(bounds).alias("entry", "last_updated"),
            F.lit(0).alias("touch_no"),
        )
    )
    return with_running_aggregates(
        touches_df.unionByName(lookback_bounds_df, allowMissingColumns=True),
        ["user_id"],
        default_time_bucket(F.col("last_updated")),
        ["last_updated", "entry", "doc_id"],
        {"touch_no": F.sum},
    ).drop(*ROW_ORDER)


def _credit_touches(touches_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Attribute revenue to each touch from the purchases whose touch number range includes it.

    Each purchase adds its per-touch share to a running sum at the start of its range and subtracts
    it after the end. Decimal arithmetic ensures that the two deltas cancel exactly.
    """
    first_no = F.col("first_no")
    last_no = F.col("last_no")
    revenue = F.col("worth")
    share = (revenue / (last_no - first_no + 1)).cast("decimal(38,18)")
    zero = F.lit(0).cast("bigint")

    def build_delta(
        touch_no: Column,
        first_touch_credit: Column,
        last_touch_credit: Column,
        sign: int,
    ) -> Column:
        return F.struct(
            touch_no.alias("touch_no"),
            first_touch_credit.alias("as_first"),
            last_touch_credit.alias("as_last"),
            F.when(F.lit(sign != 0), share if sign > 0 else -share).alias("share"),
            F.lit(sign).alias("purchases"),
        )

    deltas = F.array(
        build_delta(first_no, revenue, zero, 1),
        build_delta(last_no, zero, revenue, 0),
        build_delta(last_no + 1, zero, zero, -1),
    )
    deltas_df = (
        purchases_df.select("user_id", F.inline(deltas))
        .unionByName(
            touches_df.select("user_id", "touch_no", "source"), allowMissingColumns=True
        )
        .groupBy("user_id", "touch_no")
        .agg(
            F.max("source").alias("source"),
            *[
                F.sum(name).alias(name)
                for name in ("as_first", "as_last", "share", "purchases")
            ],
        )
    )
    running_totals_df = with_running_aggregates(
        deltas_df,
        ["user_id"],
        F.floor(F.col("touch_no") / TOUCHES_PER_SLICE),
        ["touch_no"],
        {"share": F.sum, "purchases": F.sum},
    )
    return running_totals_df.where(F.col("purchases") > 0).select(
        "source", "as_first", "as_last", "share"
    )


def compute_revenue_attribution(
    facts_df: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute revenue by channel under first-touch, last-touch and linear attribution.

    A touch is a user's first event in a session. A purchase with no touches in its lookback window
    is attributed to its own channel. Each purchase is reduced to a range of touch numbers, which
    avoids a many-to-many join of purchases and touches for high-volume users such as resellers.
    """
    timeline_df = materialize(_count_touches(facts_df, lookback))
    is_touch = F.col("entry") == TOUCH
    purchases_df = (
        timeline_df.where(~is_touch)
        .groupBy("user_id", "source", "bought_at", "worth")
        .agg(
            (F.min("touch_no") + 1).alias("first_no"),
            F.max("touch_no").alias("last_no"),
        )
    )
    has_touches = F.col("first_no") <= F.col("last_no")
    return (
        _credit_touches(timeline_df.where(is_touch), purchases_df.where(has_touches))
        .union(
            purchases_df.where(~has_touches).select("source", "worth", "worth", "worth")
        )
        .groupBy("source")
        .agg(
            F.coalesce(F.sum("as_first"), F.lit(0)).alias("first_touch_cents"),
            F.coalesce(F.sum("as_last"), F.lit(0)).alias("last_touch_cents"),
            F.sum("share").cast("double").alias("linear_cents"),
        )
    )


def _channel_state(source: Column) -> Column:
    """Return a channel's Markov state name, distinct from `start`, `success` and `failure`."""
    return F.concat_ws(":", F.lit("channel"), source)


def _count_journey_transitions(sessions_df: DataFrame) -> DataFrame:
    """Count state transitions across customer journeys. A purchase ends a journey."""
    step = F.struct(_channel_state(F.col("source")).alias("state"), "bought")
    steps_df = with_lag_and_lead(
        sessions_df.withColumn("step", step), ["long_term"], ROW_ORDER, "step"
    )
    previous_state = F.when(
        ~F.col("previous.bought"), F.col("previous.state")
    ).otherwise("start")
    terminal_state = F.when(F.col("bought"), "success").when(
        F.col("following").isNull(), "failure"
    )
    state = F.col("step.state")
    transitions = F.arrays_zip(
        F.array(previous_state, state).alias("src"),
        F.array(state, terminal_state).alias("dst"),
    )
    return (
        steps_df.select(F.inline(transitions))
        .where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def compute_removal_effects(facts_df: DataFrame) -> DataFrame:
    """Compute the share of conversions lost by removing each channel from the Markov chain."""
    sessions_df = materialize(
        facts_df.groupBy("short_term")
        .agg(
            F.min(build_row_order_struct("long_term", "source")).alias("first"),
            F.bool_or(is_purchase()).alias("bought"),
        )
        .select("first.*", "bought")
    )
    conversion_flag = F.col("bought").cast("int")
    journey_counts_df = (
        with_running_aggregates(
            sessions_df.withColumn("successes", conversion_flag),
            ["long_term"],
            default_time_bucket(F.col("last_updated")),
            ROW_ORDER,
            {"successes": F.sum},
        )
        .groupBy("source")
        .agg(
            F.count_distinct("long_term", F.col("successes") - conversion_flag).alias(
                "journeys"
            )
        )
    )
    probabilities_df = removal_success_probabilities(
        _count_journey_transitions(sessions_df), "start", "success"
    )
    baseline_prob = (
        probabilities_df.where(F.col("removed") == "start").select("success").scalar()
    )
    prob_without_channel = F.least("success", baseline_prob)
    return journey_counts_df.join(
        probabilities_df, _channel_state(F.col("source")) == F.col("removed")
    ).select(
        "source",
        "journeys",
        prob_without_channel.alias("success_without"),
        (1 - F.try_divide(prob_without_channel, baseline_prob)).alias("removal_effect"),
    )


def analyze_experiments(
    exposures_df: DataFrame,
    history_df: DataFrame,
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Compute each variant's conversion rate within `horizon` and its z-score against control.

    Users exposed to multiple variants are excluded. Only a user's first and last purchase in each
    `horizon`-wide time bucket are needed to determine conversion, which keeps the join small.
    """
    participants_df = (
        exposures_df.dropna()
        .groupBy("experiment", "user_id")
        .agg(
            F.min("variant").alias("variant"),
            F.max("variant").alias("other_variant"),
            F.min("last_updated").alias("shown_at"),
        )
        .where(F.col("variant") == F.col("other_variant"))
    )
    purchases_df = (
        history_df.where(is_purchase())
        .groupBy("user_id", time_bucket(F.col("last_updated"), horizon))
        .agg(F.array(F.min("last_updated"), F.max("last_updated")).alias("bought_at"))
    )
    exposed_at = F.col("shown_at")
    has_converted = F.exists(
        "bought_at",
        lambda ts: (ts >= exposed_at) & (ts < shift_timestamp(exposed_at, horizon)),
    )
    variants_df = (
        participants_df.join(purchases_df, "user_id", "left")
        .groupBy("user_id", "experiment", "variant")
        .agg(F.bool_or(has_converted).alias("bought"))
        .groupBy("experiment", "variant")
        .agg(F.count("*").alias("users"), F.count_if("bought").alias("buyers"))
    )
    is_control = F.col("variant") == "control"
    users, buyers = F.col("users"), F.col("buyers")
    control_users, control_buyers = (
        F.max(F.when(is_control, count)).over(Window.partitionBy("experiment"))
        for count in (users, buyers)
    )
    pooled_rate = (buyers + control_buyers) / (users + control_users)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / users + 1 / control_users)
    )
    z_score = F.try_divide(
        buyers / users - control_buyers / control_users, standard_error
    )
    return variants_df.withColumns(
        {"conversion_rate": buyers / users, "z_score": F.when(~is_control, z_score)}
    )


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's revenue under first-touch, last-touch and linear attribution.

    Sessions that the buyer started in the seven days before a purchase are eligible for credit.
    Each attribution column sums to total revenue.
    """
    return compute_revenue_attribution(read_facts(spark, data_dir))


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of conversions that would be lost if each channel were removed.

    Each visitor's sessions are split into journeys that end at a purchase or the last recorded
    session. A Markov chain built from these journeys gives `success_without`, the probability of
    converting without passing through the channel.
    """
    return compute_removal_effects(read_facts(spark, data_dir))


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions within 14 days of first exposure for each experiment and variant.

    `z_score` compares the conversion rate with `control` using a pooled two-proportion z-test.
    Users exposed to multiple variants of an experiment are excluded from that experiment.
    """
    exposures_df = read_dataset(spark, data_dir, "ab_test_docs")
    return analyze_experiments(exposures_df, read_history(spark, data_dir))
