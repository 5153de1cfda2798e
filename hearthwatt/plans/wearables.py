"""Activity and sleep metrics from residents' wristband data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MINUTE
from hearthwatt.functions.numeric import quantile_position
from hearthwatt.operators.relations import max_row_per_key, all_not_null
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.spans import aggregate_within
from hearthwatt.plans.readings import (
    DEEP_SLEEP,
    LIGHT_SLEEP,
    TIE_DECIMALS,
    normalize_activity_columns,
    day,
    minute,
    filter_valid_power,
)

# Deduplication keeps the most recently synced sample; the other columns break ties deterministically.
LATEST_SAMPLE_ORDER = ("synced_at", "steps", "raw_intensity", "heart_rate", "raw_kind")
RESTING_QUANTILE = 0.05


def null_if_negative(column: str) -> Column:
    """Replace negative counts or intensities, which mean "not measured", with null."""
    return F.when(F.col(column) >= 0, F.col(column))


def valid_heart_rate() -> Column:
    """Return the heart rate, or null for the sentinel values 0 and 255 (no pulse detected)."""
    return F.when(F.col("heart_rate").between(1, 254), F.col("heart_rate"))


def activity_by_user_and_date(activity: DataFrame) -> DataFrame:
    """Aggregate steps, intensity, sleep and resting heart rate per user and day.

    Samples are deduplicated by user and timestamp, keeping the latest sync. Unmeasured values are
    ignored. The resting heart rate is the day's 0.05 quantile.
    """
    valid_df = normalize_activity_columns(activity).filter(
        all_not_null("user_id", "timestamp")
    )
    heart_rate = valid_heart_rate()
    by_heart_rate_df = (
        max_row_per_key(valid_df, ["user_id", "timestamp"], LATEST_SAMPLE_ORDER)
        .groupBy("user_id", day(), heart_rate.alias("pulse"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("raw_kind").isin(LIGHT_SLEEP, DEEP_SLEEP)).alias(
                "sleep_samples"
            ),
            F.coalesce(F.sum(null_if_negative("steps")), F.lit(0)).alias("steps"),
            F.sum(null_if_negative("raw_intensity")).alias("intensity"),
            F.count(null_if_negative("raw_intensity")).alias("intensities"),
            F.count(heart_rate).alias("pulses"),
        )
    )

    # At most 255 rows remain per user and day, so computing the quantile with a window is cheap.
    user_day_window = Window.partitionBy("user_id", "day")
    resting_position = quantile_position(
        F.sum("pulses").over(user_day_window), RESTING_QUANTILE
    )
    reaches_quantile = (
        F.sum("pulses").over(user_day_window.orderBy("pulse")) > resting_position
    )
    return (
        by_heart_rate_df.withColumn("pulse", F.when(reaches_quantile, F.col("pulse")))
        .groupBy("user_id", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("samples", "sleep_samples", "steps")
            ),
            F.try_divide(F.sum("intensity"), F.sum("intensities")).alias(
                "mean_intensity"
            ),
            F.min("pulse").alias("resting_heart_rate"),
        )
    )


def sleep_sessions(
    activity: DataFrame,
    key_columns: tuple[str, ...] = ("user_id",),
    max_gap: timedelta = 30 * MINUTE,
    min_minutes: int = 60,
) -> DataFrame:
    """Sessionize sleep minutes, grouping those that start at most ``max_gap`` after the previous.

    ``interruptions`` counts the gaps within a session, whether from waking or missing data.
    """
    is_asleep = all_not_null(*key_columns, "timestamp") & F.col("raw_kind").isin(
        LIGHT_SLEEP, DEEP_SLEEP
    )
    sleep_minutes_df = (
        normalize_activity_columns(activity)
        .filter(is_asleep)
        .groupBy(*key_columns, minute())
        .agg(F.bool_or(F.col("raw_kind") == DEEP_SLEEP).cast("int").alias("deep"))
    )
    segment_measures = {
        "asleep_minutes": (F.sum, F.lit(1)),
        "deep_minutes": (F.sum, F.col("deep")),
    }
    segments_df = find_runs(
        sleep_minutes_df,
        key_columns,
        start="minute",
        max_gap=MINUTE,
        measures=segment_measures,
    )
    session_measures = {name: (F.sum, F.col(name)) for name in segment_measures} | {
        "pieces": (F.sum, F.lit(1))
    }
    sessions_df = find_runs(
        segments_df,
        key_columns,
        start="started_at",
        end="ended_at",
        max_gap=max_gap,
        measures=session_measures,
    )
    return sessions_df.filter(F.col("asleep_minutes") >= min_minutes).select(
        *key_columns,
        "started_at",
        (F.col("ended_at") + F.lit(MINUTE)).alias("ended_at"),
        *segment_measures,
        (F.col("pieces") - 1).alias("interruptions"),
    )


def power_during_sleep(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarize home power draw per sleep session, including the area with the highest mean.

    Sessions come from :func:`sleep_sessions`. A reading counts toward every user in the home who
    was asleep at that time. Sessions without readings are kept, with ``readings`` set to 0.
    """
    sessions_df = sleep_sessions(activity, ("home_id", "user_id")).select(
        "home_id",
        "user_id",
        F.col("started_at").alias("since"),
        F.col("ended_at").alias("until"),
    )
    power = F.col("power")
    by_area_df = aggregate_within(
        sessions_df,
        filter_valid_power(electricity, "home_id"),
        ["home_id"],
        {
            "readings": (F.sum, F.lit(1)),
            "total": (F.sum, power),
            "peak": (F.max, power),
        },
        by=["area"],
        grain=MINUTE,
    )
    area_sort_key = F.struct(
        -F.round(F.col("total") / F.col("readings"), TIE_DECIMALS), "area"
    )
    return (
        by_area_df.groupBy(*sessions_df.columns)
        .agg(
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_power"),
            F.max("peak").alias("max_power"),
            F.min(F.when(all_not_null("area"), area_sort_key))["area"].alias(
                "top_area"
            ),
        )
        .withColumnsRenamed({"since": "started_at", "until": "ended_at"})
    )
