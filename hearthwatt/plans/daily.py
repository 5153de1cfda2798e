"""Daily tables of summary statistics for each measure, by area and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import calendar_date
from hearthwatt.operators.quantiles import describe
from hearthwatt.plans.readings import stack_measures
from hearthwatt.sources.columns import (
    NUMERIC_TYPES,
    STRING_TYPES,
    TIMESTAMP_TYPES,
    require_columns,
)

# The date column is named "timestamp" because consumers of the stored table expect it.
DAILY_KEYS = ("timestamp", "area")
DAILY_QUANTILES = {"p95": 0.95, "p50": 0.5, "p05": 0.05}


def select_power_with_date(
    electricity: DataFrame, zone: str = "UTC", *extra_columns: Column
) -> DataFrame:
    """Select the date in ``zone``, area and power; raise on a missing column or a wrong type."""
    require_columns(
        electricity,
        "electricity",
        timestamp=TIMESTAMP_TYPES,
        area=STRING_TYPES + NUMERIC_TYPES,
        power=NUMERIC_TYPES,
    )
    date = calendar_date(electricity, "timestamp", zone)
    return electricity.select(date.alias("timestamp"), "area", "power", *extra_columns)


def compute_daily_statistics(
    df: DataFrame,
    value_column: str,
    keys: tuple[str, ...] = DAILY_KEYS,
    weight: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Compute min, mean, max and the daily quantiles for rows that already have a date column."""
    quantiles = (F.col(name).cast("double") for name in DAILY_QUANTILES)
    stats_df = describe(
        df, keys, value_column, DAILY_QUANTILES, weight=weight, distinct=distinct
    )
    return stats_df.select(*keys, "min", "mean", "max", *quantiles)


def power_by_area_and_date(electricity: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute the min, mean, max and exact quantiles of power per date and area.

    The input is not cleaned: duplicates and outliers are included, and a null date or area forms
    its own group. Dates are local to ``zone``, so a day may last 23 or 25 hours at a DST change.
    """
    return compute_daily_statistics(select_power_with_date(electricity, zone), "power")


def climate_by_area_and_date(
    temperature_and_humidity: DataFrame,
    air_quality: DataFrame,
    motion_sensor: DataFrame,
) -> DataFrame:
    """Compute daily statistics by ``measure`` for temperature, humidity, CO2, PM2.5 and light.

    The five columns are unpivoted so they can be aggregated in one pass. As in the daily power
    table, the input is not cleaned. A date and area with no values for a measure gets null statistics.
    """
    measures_df = stack_measures(
        list(DAILY_KEYS),
        (temperature_and_humidity, ["temperature", "humidity"]),
        (air_quality, ["co2", "pm25"]),
        (motion_sensor, ["illuminance"]),
    )
    dated_df = measures_df.withColumn(
        "timestamp", calendar_date(measures_df, "timestamp")
    )
    return compute_daily_statistics(dated_df, "value", ("measure", *DAILY_KEYS))
