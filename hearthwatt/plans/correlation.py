"""Correlations of power with residents' physical activity and with power in other rooms.

Every analysis first downsamples the readings to one mean per minute or hour. This bounds the size
of each room's or home's series by the time range, regardless of how often its meters report.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, MINUTE, time_bucket_index
from hearthwatt.functions.numeric import floor_divide, pearson
from hearthwatt.plans.readings import (
    ROOM_KEYS,
    TIE_DECIMALS,
    mean_home_intensity,
    mean_power,
    filter_valid_power,
)


def join_room_power_and_activity(
    electricity: DataFrame, activity: DataFrame
) -> DataFrame:
    """Inner join each room's mean ``power`` with its home's mean ``intensity`` by minute."""
    room_power_df = mean_power(
        filter_valid_power(electricity, "home_id"), list(ROOM_KEYS), MINUTE
    )
    return room_power_df.join(mean_home_intensity(activity), ["home_id", "timestamp"])


def power_activity_correlation(
    electricity: DataFrame, activity: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Compute Pearson and Spearman correlations between each room's power and resident activity.

    Both use only minutes with power and activity data, and are null if either series is constant.
    Spearman uses ranks (averaged for ties), so spikes such as a kettle's do not dominate it.
    """

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*ROOM_KEYS).orderBy(column)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    return (
        _round_columns(
            join_room_power_and_activity(electricity, activity), "power", "intensity"
        )
        .withColumns(
            {
                f"{column}_rank": average_rank(column)
                for column in ("power", "intensity")
            }
        )
        .groupBy(*ROOM_KEYS)
        .agg(
            F.count("*").alias("minutes"),
            pearson("power", "intensity").alias("pearson"),
            pearson("power_rank", "intensity_rank").alias("spearman"),
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def power_activity_lags(
    electricity: DataFrame,
    activity: DataFrame,
    max_lag_minutes: int = 30,
    min_minutes: int = 30,
) -> DataFrame:
    """Cross-correlate each home's activity and power; a positive lag means power follows activity.

    To avoid shuffling a copy of the series per lag, this uses a binned range join. Each activity
    minute is replicated to at most two time bins, and pairs are partially aggregated after the join.
    """
    bin_size = 2 * max_lag_minutes + 1
    minute_index = time_bucket_index("timestamp", MINUTE)
    power_df = (
        _round_columns(
            mean_power(filter_valid_power(electricity, "home_id"), ["home_id"], MINUTE),
            "power",
        )
        .select("home_id", "power", minute_index.alias("drawn"))
        .withColumn("stretch", floor_divide(F.col("drawn"), bin_size))
    )
    bin_bounds = [
        floor_divide(F.col("moved") + sign * max_lag_minutes, bin_size)
        for sign in (-1, 1)
    ]
    intensity_df = (
        _round_columns(mean_home_intensity(activity), "intensity")
        .select("home_id", "intensity", minute_index.alias("moved"))
        .withColumn("stretch", F.explode(F.sequence(*bin_bounds)))
    )
    lag = F.col("drawn") - F.col("moved")
    return (
        intensity_df.join(power_df, ["home_id", "stretch"])
        .filter(F.abs(lag) <= max_lag_minutes)
        .groupBy("home_id", lag.cast("int").alias("lag_minutes"))
        .agg(
            F.count("*").alias("minutes"),
            pearson("power", "intensity").alias("pearson"),
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def area_power_correlation(electricity: DataFrame, min_hours: int = 24) -> DataFrame:
    """Correlate hourly power for each pair of rooms in a home, over their overlapping hours.

    The output has one row per pair, so a self-join is unavoidable. To limit its size, hourly means
    are joined on home and hour, and rooms with fewer than ``min_hours`` are filtered out first.
    This drops the many one-off spellings of room names.
    """
    hourly_df = (
        _round_columns(
            mean_power(
                filter_valid_power(electricity, *ROOM_KEYS), list(ROOM_KEYS), HOUR
            ),
            "power",
        )
        .withColumn("room_hours", F.count("*").over(Window.partitionBy(*ROOM_KEYS)))
        .filter(F.col("room_hours") >= min_hours)
        .select("home_id", "timestamp", "area", "power")
    )
    left_df, right_df = (
        hourly_df.toDF("home_id", "timestamp", f"area_{suffix}", f"power_{suffix}")
        for suffix in "ab"
    )
    return (
        left_df.join(right_df, ["home_id", "timestamp"])
        .filter(F.col("area_a") < F.col("area_b"))
        .groupBy("home_id", "area_a", "area_b")
        .agg(
            F.count("*").alias("hours"), pearson("power_a", "power_b").alias("pearson")
        )
        .filter(F.col("hours") >= min_hours)
    )


def _round_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.round(name, TIE_DECIMALS) for name in columns})
