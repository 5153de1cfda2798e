"""Power time series analysis: resampling, smoothing, anomaly and change point detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MINUTE, is_valid_timestamp, elapsed
from hearthwatt.functions.numeric import array_quantile, zero_if_below
from hearthwatt.operators.sequences import with_next
from hearthwatt.operators.smoothing import with_smoothed
from hearthwatt.plans.readings import (
    POWER_TTL,
    ROOM_KEYS,
    TIE_DECIMALS,
    day,
    deduplicate_device_readings,
    minute,
    filter_valid_power,
)

NOISE_WATTS = 1e-9


def power_minute_grid(
    electricity: DataFrame, fill_limit: timedelta = POWER_TTL
) -> DataFrame:
    """Resample each meter's readings to one-minute intervals.

    Minutes with readings use their mean. Missing minutes are forward-filled from the last reading
    for up to ``fill_limit``, with its age in ``age_minutes``. Minutes beyond that are omitted.
    """
    minute_df = (
        deduplicate_device_readings(electricity, "power", minute=minute())
        .groupBy("device_id", "minute")
        .agg(
            F.count("*").alias("readings"),
            F.avg("power").alias("mean"),
            F.max_by("power", "timestamp").alias("last"),
        )
    )
    fill_minutes = F.least(
        elapsed("minute", "next_minute", MINUTE) - 1, F.lit(fill_limit // MINUTE)
    )
    age = F.col("age_minutes")
    return (
        with_next(minute_df, ["device_id"], order=["minute"], within=fill_limit)
        .withColumn(
            "age_minutes", F.explode(F.sequence(F.lit(0), fill_minutes.cast("int")))
        )
        .select(
            "device_id",
            (F.col("minute") + F.lit(MINUTE) * age).alias("minute"),
            F.when(age == 0, F.col("mean")).otherwise(F.col("last")).alias("power"),
            F.when(age == 0, F.col("readings")).otherwise(0).alias("readings"),
            age,
        )
    )


def power_smoothed(
    electricity: DataFrame, half_life: timedelta = 30 * MINUTE
) -> DataFrame:
    """Add exponentially smoothed power to each reading, for trend charts.

    A reading's weight grows with the time since the previous one, so a burst of readings does not
    outweigh a sparsely sampled hour. Each meter's series is initialized with its first reading.
    """
    readings_df = deduplicate_device_readings(electricity, "power")
    smoothed_df = with_smoothed(
        readings_df, ["device_id"], "power", half_life, "smoothed_power"
    )
    return smoothed_df.withColumn(
        "smoothed_power", zero_if_below("smoothed_power", NOISE_WATTS)
    )


def unusual_power_days(
    electricity: DataFrame, lookback_days: int = 14, min_history_days: int = 3
) -> DataFrame:
    """Compute an anomaly score for each room's daily mean power against its recent history.

    The score is the deviation from the rolling median, in median absolute deviations (MAD), so an
    outlier in the history does not mask the next one. The window input is one row per room and day.
    """
    lookback_window = (
        Window.partitionBy(*ROOM_KEYS)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )

    def deviation_from_median(power: Column) -> Column:
        return zero_if_below(power - F.col("usual_power"), NOISE_WATTS)

    has_min_history = F.col("history_days") >= min_history_days
    abs_deviations = F.transform(
        "history", lambda power: F.abs(deviation_from_median(power))
    )
    return (
        filter_valid_power(electricity, "home_id")
        .groupBy(*ROOM_KEYS, day())
        .agg(F.avg("power").alias("mean_power"))
        .withColumn("history", F.collect_list("mean_power").over(lookback_window))
        .withColumn("history_days", F.size("history"))
        .withColumn(
            "usual_power", F.when(has_min_history, array_quantile("history", 0.5))
        )
        .withColumn(
            "spread", F.when(has_min_history, array_quantile(abs_deviations, 0.5))
        )
        .withColumn(
            "score", F.try_divide(deviation_from_median(F.col("mean_power")), "spread")
        )
        .drop("history")
    )


def power_level_shifts(electricity: DataFrame, min_segment_days: int = 2) -> DataFrame:
    """Find the strongest change point in each meter's daily mean power.

    Picks the two-segment split that minimizes the sum of squared errors around the segment means,
    breaking ties by earliest day. The window input is one row per meter and day.
    """
    device_window = Window.partitionBy("device_id")
    before_window = device_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = device_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_segment_stats(window: WindowSpec) -> Column:
        count = F.count("*").over(window)
        squared_error = F.var_pop("power").over(window) * count
        mean = F.avg("power").over(window)
        return F.struct(
            count.alias("days"), mean.alias("mean"), squared_error.alias("error")
        )

    candidate_split = F.struct(
        F.round(F.col("before.error") + F.col("after.error"), TIE_DECIMALS).alias(
            "error"
        ),
        (F.col("before.days") + F.col("after.days")).cast("int").alias("days"),
        F.col("day").alias("shift_day"),
        F.col("before.mean").alias("mean_before"),
        F.col("after.mean").alias("mean_after"),
    )
    return (
        filter_valid_power(electricity, "device_id")
        .filter(is_valid_timestamp())
        .groupBy("device_id", day())
        .agg(F.avg("power").alias("power"))
        .withColumns(
            {
                "before": compute_segment_stats(before_window),
                "after": compute_segment_stats(after_window),
            }
        )
        .filter(F.least("before.days", "after.days") >= min_segment_days)
        .groupBy("device_id")
        .agg(F.min(candidate_split).alias("best"))
        .select("device_id", "best.*")
        .drop("error")
    )
