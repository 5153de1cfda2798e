"""Exact power distributions for groupings other than the calendar day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import array_quantile, is_finite, log_bucket
from hearthwatt.operators.asof import asof_join
from hearthwatt.operators.quantiles import describe
from hearthwatt.operators.relations import max_row_per_key, null_safe_join
from hearthwatt.operators.sequences import with_running_aggregates
from hearthwatt.plans.daily import DAILY_QUANTILES
from hearthwatt.plans.readings import (
    ROOM_KEYS,
    TIE_DECIMALS,
    day,
    mean_home_intensity,
    minute,
    filter_valid_power,
)
from hearthwatt.sources.scratch import Scratch

NORMAL_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
MEDIAN_AND_P95 = {"p50": 0.5, "p95": 0.95}


def power_by_area_and_period(electricity: DataFrame) -> DataFrame:
    """Compute weekly, monthly and all-time power statistics, by area and across all areas.

    Daily quantiles cannot be rolled up to longer periods, so these are computed directly from the
    finite readings. Weeks start on Monday. ``all_areas`` distinguishes total rows from the group
    whose area is null.
    """

    def build_period(name: str, start: Column) -> Column:
        return F.struct(
            F.lit(name).alias("period"), start.cast("date").alias("period_start")
        )

    expanded_df = (
        filter_valid_power(electricity)
        .select(
            "area",
            "power",
            *(F.trunc(day(), unit).alias(unit) for unit in ("week", "month"))
        )
        .withColumn("all_areas", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("area", F.when(~F.col("all_areas"), F.col("area")))
    )
    periods = F.array(
        build_period("week", F.col("week")),
        build_period("month", F.col("month")),
        build_period("all", F.lit(None)),
    )
    keys = ["all_areas", "area"]
    return describe(
        expanded_df,
        keys,
        "power",
        DAILY_QUANTILES,
        split_by=["week", "month"],
        roll_up=periods,
    ).select(
        "period",
        "period_start",
        *keys,
        "readings",
        "min",
        "mean",
        "max",
        *DAILY_QUANTILES
    )


def power_trailing_quantiles(electricity: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling power quantiles over ``days`` days for each area and day with data.

    The window covers the current and preceding calendar days, and weights all finite readings
    equally. ``days_with_data`` is the number of days in the window that have readings.
    """
    dated_df = filter_valid_power(electricity).select(
        "area", day().alias("read_on"), "power"
    )
    window_ends = F.array(
        *(F.struct(F.date_add("read_on", n).alias("day")) for n in range(days))
    )
    quantiles_df = describe(
        dated_df,
        ["area"],
        "power",
        NORMAL_BAND_QUANTILES,
        split_by=["read_on"],
        roll_up=window_ends,
    )

    trailing_window = (
        Window.partitionBy("area").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )
    coverage_df = (
        dated_df.select(F.col("read_on").alias("day"), "area")
        .distinct()
        .withColumn("days_with_data", F.count("*").over(trailing_window).cast("int"))
    )
    joined_df = null_safe_join(coverage_df, quantiles_df, ["day", "area"])
    return joined_df.select(
        "day", "area", "readings", "days_with_data", *NORMAL_BAND_QUANTILES
    )


def power_profile_by_weekday_hour(electricity: DataFrame) -> DataFrame:
    """Compute each room's load profile by weekday (1 is Monday) and hour of day.

    Uses finite readings with a non-null home and timestamp. A null area counts as a room.
    """
    time_columns = {"weekday": F.weekday(day()) + 1, "hour_of_day": F.hour("timestamp")}
    readings_df = filter_valid_power(electricity, "home_id").withColumns(time_columns)
    return _describe_power(
        readings_df, [*ROOM_KEYS, *time_columns], NORMAL_BAND_QUANTILES
    )


def power_by_activity_level(
    electricity: DataFrame, activity: DataFrame, bucket_width: int = 20
) -> DataFrame:
    """Compute each area's power statistics by the home's activity level in the same minute.

    The level is the minute's mean measured intensity, floored to a multiple of ``bucket_width``.
    Each finite reading is counted once, under a null level if it has no matching wearable sample.
    """
    level = (F.floor(F.col("intensity") / bucket_width) * bucket_width).cast("int")
    levels_df = mean_home_intensity(activity).withColumn("activity_level", level)
    readings_df = electricity.filter(is_finite("power")).withColumn(
        "timestamp", minute()
    )
    joined_df = null_safe_join(readings_df, levels_df, ["home_id", "timestamp"], "left")
    return _describe_power(joined_df, ["area", "activity_level"], MEDIAN_AND_P95)


def power_by_load_kind_and_date(
    electricity: DataFrame, zigbee_devices: DataFrame
) -> DataFrame:
    """Compute daily power statistics by appliance type, using each meter's point-in-time label.

    A plug may be moved to another appliance, so each reading is as-of joined to its meter's latest
    listing at or before it, with no age limit. Unmatched readings get a null ``load_kind``.
    """
    readings_df = (
        filter_valid_power(electricity)
        .groupBy("device_id", "timestamp", "power")
        .count()
    )
    labels_df = max_row_per_key(
        zigbee_devices, ["device_id", "timestamp"], ["load_kind"]
    )
    labelled_df = asof_join(readings_df, labels_df, ["device_id"]).withColumn(
        "day", day()
    )

    # Grouping sets yield a row per distinct power and a null-power row per meter in a single pass.
    keys = ["day", "load_kind"]
    counts_df = (
        labelled_df.groupingSets(
            [[*keys, "power"], [*keys, "device_id"]], *keys, "power", "device_id"
        )
        .agg(F.sum("count").alias("rows"))
        .withColumn("is_meter", F.col("device_id").isNotNull())
        .withColumn("rows", F.when(F.col("is_meter"), 1).otherwise(F.col("rows")))
    )
    count_conditions = {"meters": F.col("is_meter")}
    return _describe_power(
        counts_df,
        keys,
        MEDIAN_AND_P95,
        weight="rows",
        split_by=["is_meter"],
        tallies=count_conditions,
    )


def standby_power_by_home(
    electricity: DataFrame, min_daily_readings: int = 20
) -> DataFrame:
    """Compute each home's standby power and the fraction of homes with a lower value.

    A meter's standby power is the median of its daily 0.05 quantiles. These are summed per home.
    """
    meter_keys = ["home_id", "device_id"]
    consumption_df = (
        filter_valid_power(electricity, *meter_keys)
        .filter(F.col("power") >= 0)
        .withColumn("day", day())
    )
    standby_df = (
        describe(consumption_df, [*meter_keys, "day"], "power", {"low": 0.05})
        .filter(F.col("readings") >= min_daily_readings)
        .groupBy(*meter_keys)
        .agg(F.collect_list("low").alias("one_per_day"))
        .groupBy("home_id")
        .agg(
            F.count("*").alias("meters"),
            F.round(F.sum(array_quantile("one_per_day", 0.5)), TIE_DECIMALS).alias(
                "standby_power"
            ),
        )
    )
    homes_df, home_count = Scratch(electricity.sparkSession, "standby").save(standby_df)

    cumulative_counts_df = with_running_aggregates(
        homes_df.groupBy("standby_power").count(),
        keys=[],
        measures={"up_to_here": (F.sum, F.col("count"))},
        order="standby_power",
        block=log_bucket("standby_power"),
    )
    share_below = F.try_divide(F.col("up_to_here") - F.col("count"), F.lit(home_count))
    return homes_df.join(cumulative_counts_df, "standby_power").select(
        *homes_df.columns, share_below.alias("share_of_homes_below")
    )


def _describe_power(
    df: DataFrame, keys: list[str], quantiles: dict[str, float], **options
) -> DataFrame:
    stats_df = describe(df, keys, "power", quantiles, **options)
    return stats_df.drop("min", "max").withColumnRenamed("mean", "mean_power")
