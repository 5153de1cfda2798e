"""Forecast each meter's hourly power from its historical daily load profile."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HOUR,
    ORIGIN,
    is_valid_timestamp,
    timestamp_ntz_lit,
)
from hearthwatt.plans.readings import mean_power, filter_valid_power


def power_forecast(
    electricity: DataFrame, cutoff: datetime, hours: int = 48
) -> DataFrame:
    """Forecast power for ``hours`` hours from ``cutoff``, with actual values where available.

    The forecast for an hour of day is the median of the meter's historical hourly means at that
    hour and the two adjacent hours. The median minimises absolute error and is robust to short
    spikes; the adjacent hours allow for small shifts in usage times. An hour with no such history
    falls back to the median over the meter's other hours.
    """
    if (cutoff - ORIGIN) % HOUR or hours < 1:
        raise ValueError(
            "the cutoff must be on the hour, and at least one hour must follow"
        )
    start = timestamp_ntz_lit(cutoff)
    readings = filter_valid_power(electricity, "device_id").filter(is_valid_timestamp())
    history = readings.filter(F.col("timestamp") < start)
    actuals = readings.filter(
        F.col("timestamp").between(start, start + F.lit(hours * HOUR))
    )

    hour = F.hour("timestamp")
    profiles = (
        mean_power(history, ["device_id"], HOUR)
        .withColumn("hour", F.explode(F.array((hour + 23) % 24, hour, (hour + 1) % 24)))
        .groupBy("device_id", "hour")
        .agg(F.median("power").alias("power"))
        .groupBy("device_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "power"))).alias(
                "by_hour"
            ),
            F.median("power").alias("overall"),
        )
    )
    forecast = F.coalesce(F.try_element_at("by_hour", hour), "overall")
    return (
        profiles.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
        .withColumn("timestamp", start + F.lit(HOUR) * F.col("step"))
        .select("device_id", "timestamp", forecast.alias("forecast_power"))
        .join(
            mean_power(actuals, ["device_id"], HOUR), ["device_id", "timestamp"], "left"
        )
        .withColumnsRenamed({"timestamp": "hour_start", "power": "actual_power"})
    )
