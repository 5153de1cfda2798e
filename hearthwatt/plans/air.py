"""Indoor air quality analyses: CO2 exposure and ventilation rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, MINUTE, SECOND, is_valid_timestamp, elapsed
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.sequences import (
    with_time_block,
    with_previous,
    with_running_aggregates,
)
from hearthwatt.plans.readings import day, deduplicate_device_readings

OUTDOOR_PPM = 420
# Below this excess over the outdoor level, sensor noise dominates the decay.
MIN_EXCESS_PPM = 50


def co2_exposure(
    air_quality: DataFrame,
    window: timedelta = 8 * HOUR,
    min_readings: int = 16,
    high_threshold_ppm: int = 1000,
) -> DataFrame:
    """Compute each sensor's daily peak rolling mean CO2, to identify poorly ventilated rooms.

    Each reading is added to a running total at its timestamp and subtracted one ``window`` later.
    A sliding frame would instead re-aggregate the whole window for every reading.
    """
    sign, co2 = F.col("sign"), F.col("co2")
    deltas = (
        deduplicate_device_readings(air_quality, "co2")
        .withColumn(
            "sign", F.explode(F.array(F.lit(1), F.lit(-1)).cast("array<bigint>"))
        )
        .withColumn(
            "timestamp", F.col("timestamp") + F.lit(window) * (sign < 0).cast("int")
        )
    )
    measures = {"in_window": (F.sum, sign), "total": (F.sum, sign * co2)}
    rolling_mean = F.when(
        F.col("in_window") >= min_readings, F.col("total") / F.col("in_window")
    )
    peak = F.min(F.when(rolling_mean.isNotNull(), F.struct(-rolling_mean, "timestamp")))
    return (
        with_running_aggregates(deltas, ["device_id"], measures)
        .filter(sign > 0)
        .groupBy("device_id", day())
        .agg(
            F.count("*").alias("readings"),
            F.count_if(co2 > high_threshold_ppm).alias("high_readings"),
            F.max(rolling_mean).alias("worst_mean"),
            peak["timestamp"].alias("worst_at"),
        )
    )


def ventilation_rates(
    air_quality: DataFrame,
    max_gap: timedelta = 30 * MINUTE,
    min_steps: int = 3,
    min_drop_ppm: int = 100,
) -> DataFrame:
    """Detect CO2 decay periods per sensor and estimate the air changes per hour for each.

    Once a room is vacated or ventilated, its excess CO2 over the outdoor level decays exponentially
    at the air exchange rate. A decay period is a run of strictly decreasing readings, each at most
    ``max_gap`` after the previous one.
    """
    co2 = F.col("co2")
    previous_co2 = F.col("previous_co2")
    readings = with_time_block(
        deduplicate_device_readings(air_quality.filter(is_valid_timestamp()), "co2")
    )
    decay_steps = with_previous(
        readings, ["device_id"], ["co2"], within=max_gap
    ).filter((co2 < previous_co2) & (co2 >= OUTDOOR_PPM + MIN_EXCESS_PPM))
    decay_runs = find_runs(
        decay_steps,
        ["device_id"],
        start="previous_timestamp",
        end="timestamp",
        max_gap=0 * SECOND,
        measures={
            "steps": (F.sum, F.lit(1)),
            "from_ppm": (F.max, previous_co2),
            "to_ppm": (F.min, co2),
        },
    )
    start_excess, end_excess = (
        F.col(name) - OUTDOOR_PPM for name in ("from_ppm", "to_ppm")
    )
    rate = F.log(start_excess / end_excess) / elapsed("started_at", "ended_at", HOUR)
    valid_runs = decay_runs.filter(
        (F.col("steps") >= min_steps) & (start_excess - end_excess >= min_drop_ppm)
    )
    return valid_runs.drop("next_at").withColumn("air_changes_per_hour", rate)
