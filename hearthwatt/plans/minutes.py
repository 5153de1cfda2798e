"""Per-minute aggregate tables that align sources with different reporting times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    MINUTE,
    floor_to_minute,
    is_timezone_aware,
    time_bucket_index,
)
from hearthwatt.functions.numeric import finite_or_null
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.plans.readings import ROOM_KEYS, normalize_activity_columns
from hearthwatt.sources.columns import (
    NUMERIC_TYPES,
    TIMESTAMP_TYPES,
    ColumnError,
    require_columns,
)


def power_values(electricity: DataFrame, *kept: Column) -> DataFrame:
    """Validate the schema and select ``timestamp``, power as ``value``, and any extra columns."""
    require_columns(
        electricity, "electricity", timestamp=TIMESTAMP_TYPES, power=NUMERIC_TYPES
    )
    return electricity.select(
        "timestamp", F.col("power").cast("double").alias("value"), *kept
    )


def activity_values(activity: DataFrame, *kept: Column) -> DataFrame:
    """Validate the schema and select ``timestamp``, intensity as ``value``, and extra columns."""
    require_columns(
        activity, "activity", TIMESTAMP=TIMESTAMP_TYPES, RAW_INTENSITY=NUMERIC_TYPES
    )
    columns = {name.lower(): F.col(name) for name in activity.columns}
    intensity = columns["raw_intensity"].cast("double")
    return activity.select(
        columns["timestamp"].alias("timestamp"), intensity.alias("value"), *kept
    )


def require_same_timestamp_type(electricity: DataFrame, activity: DataFrame) -> None:
    """Raise if only one timestamp is timezone-aware, since aligning them means guessing a zone."""
    if is_timezone_aware(electricity, "timestamp") != is_timezone_aware(
        activity, "timestamp"
    ):
        raise ColumnError(
            "only one of electricity.timestamp and activity.TIMESTAMP has a zone"
        )


def truncate_to_minute(rows: DataFrame) -> Column:
    """Return ``timestamp`` truncated to ``minute``, preserving its timezone awareness."""
    return floor_to_minute(rows, "timestamp").alias("minute")


def aggregate_by_minute(
    rows: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per key and ``minute``.

    Converting a minute index back to a wall-clock timestamp is slow, so it is done once per group.
    """
    minute = (
        truncate_to_minute(rows)
        if is_timezone_aware(rows, "timestamp")
        else time_bucket_index("timestamp", MINUTE)
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = rows.groupBy(*keys, minute).agg(
        F.min("timestamp").alias("timestamp"), *agg_exprs
    )
    return aggregated.select(*keys, truncate_to_minute(aggregated), *aggregates)


def power_by_minute(electricity: DataFrame) -> DataFrame:
    """Compute the unweighted mean power per minute across all homes and areas."""
    return aggregate_by_minute(power_values(electricity), avg_power=F.avg("value"))


def activity_by_minute(activity: DataFrame) -> DataFrame:
    """Compute the mean activity intensity per minute across all users."""
    return aggregate_by_minute(
        activity_values(activity), avg_raw_intensity=F.avg("value")
    )


def power_and_activity_by_minute(
    electricity: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute mean power and mean activity intensity for each minute in either table.

    Values are not cleaned or imputed. Null timestamps produce one null-minute row per table; these
    are not merged because they may refer to different times. A union followed by an aggregation
    takes one shuffle and is equivalent to a full outer join of the per-table means.
    """
    power = power_values(electricity)
    intensity = activity_values(activity)
    require_same_timestamp_type(electricity, activity)
    combined = union_all(
        df.withColumnRenamed("value", name).withColumn(
            "apart", F.when(F.isnull("timestamp"), i)
        )
        for i, (name, df) in enumerate([("power", power), ("intensity", intensity)])
    )
    means = {"avg_power": F.avg("power"), "avg_raw_intensity": F.avg("intensity")}
    return aggregate_by_minute(combined, ["apart"], **means).drop("apart")


def order_by_minute(df: DataFrame) -> DataFrame:
    """Sort by ``minute`` ascending, nulls first. Storage does not preserve row order."""
    return df.orderBy(F.asc_nulls_first("minute"))


def home_power_and_activity_by_minute(
    electricity: DataFrame, activity: DataFrame
) -> DataFrame:
    """Compute mean power and mean activity intensity per home and minute.

    Only rows with a null home or timestamp are dropped, and no values are imputed.
    ``power_rows`` and ``activity_rows`` distinguish a source with no rows from one with only nulls.
    """
    keys = ["home_id", "timestamp"]
    combined = union_all(
        [
            electricity.select(*keys, "power", F.lit(True).alias("from_meter")),
            normalize_activity_columns(activity).select(
                *keys, "raw_intensity", F.lit(False).alias("from_meter")
            ),
        ]
    )
    return (
        combined.filter(all_not_null(*keys))
        .groupBy("home_id", truncate_to_minute(combined))
        .agg(
            F.avg("power").alias("avg_power"),
            F.avg("raw_intensity").alias("avg_raw_intensity"),
            F.count_if("from_meter").alias("power_rows"),
            F.count_if(~F.col("from_meter")).alias("activity_rows"),
        )
    )


def room_sensors_by_minute(
    electricity: DataFrame,
    temperature_and_humidity: DataFrame,
    air_quality: DataFrame,
    motion_sensor: DataFrame,
) -> DataFrame:
    """Aggregate power, temperature, CO2 and motion per room and minute.

    The four tables are unioned and aggregated in one shuffle to avoid three outer joins.
    """
    keys = [*ROOM_KEYS, "timestamp"]
    combined = union_all(
        [
            electricity.select(*keys, "power"),
            temperature_and_humidity.select(*keys, "temperature"),
            air_quality.select(*keys, "co2"),
            motion_sensor.select(*keys, "occupancy"),
        ]
    )
    means = (
        F.avg(finite_or_null(m)).alias(f"avg_{m}")
        for m in ("power", "temperature", "co2")
    )
    by_minute = combined.filter(all_not_null(*keys)).groupBy(
        *ROOM_KEYS, truncate_to_minute(combined)
    )
    return by_minute.agg(*means, F.bool_or("occupancy").alias("motion"))
