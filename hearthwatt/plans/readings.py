"""Shared filtering, deduplication and aggregation of raw device messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, MINUTE, is_valid_timestamp, floor_time
from hearthwatt.functions.numeric import is_finite
from hearthwatt.operators.relations import max_row_per_key, all_not_null, union_all
from hearthwatt.operators.sizing import repartition_by_size, estimate_num_partitions

ROOM_KEYS = ("home_id", "area")

# How long a report stays valid unless superseded; slightly above each device's heartbeat interval.
POWER_TTL = 15 * MINUTE
PRESENCE_TTL = HOUR
BULB_TTL = 4 * HOUR

# Sentinel value that a meter sends when its 16-bit register (in units of 0.1 W) overflows.
OVERFLOW_WATTS = 6553.5
# Valid range in degrees Celsius; values outside it are sensor error codes.
PLAUSIBLE_TEMPERATURES = (-50, 100)

# Wall button gestures that count as a press.
PRESS_ACTIONS = ("single", "double", "hold")

# RAW_KIND codes reported by the wristbands.
AWAKE = 1
WALKING = 2
NOT_WORN = 3
LIGHT_SLEEP = 4
DEEP_SLEEP = 5

# Round means to this many decimals before ranking, so that floating-point summation order
# cannot affect tie-breaking.
TIE_DECIMALS = 6


def day() -> Column:
    """Return the date of ``timestamp``, aliased as ``day``."""
    return F.to_date("timestamp").alias("day")


def minute() -> Column:
    """Return ``timestamp`` truncated to the minute, aliased as ``minute``."""
    return floor_time("timestamp", MINUTE).alias("minute")


def filter_valid_power(electricity: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with finite power and non-null timestamp and ``required_cols``, even duplicates."""
    return electricity.filter(
        all_not_null("timestamp", *required_cols) & is_finite("power")
    )


def filter_plausible_power(electricity: DataFrame, *required_cols: str) -> DataFrame:
    """Apply :func:`filter_valid_power`, then drop overflow values and rows from an unset clock."""
    is_plausible = is_valid_timestamp() & (F.col("power") != OVERFLOW_WATTS)
    return filter_valid_power(electricity, *required_cols).filter(is_plausible)


def mean_power(df: DataFrame, keys: list[str], interval: timedelta) -> DataFrame:
    """Compute mean ``power`` per key and time bucket, with the bucket start as ``timestamp``."""
    bucket_start = floor_time("timestamp", interval).alias("timestamp")
    return df.groupBy(*keys, bucket_start).agg(F.avg("power").alias("power"))


def partial_power_aggregates() -> list[Column]:
    """Return partial power aggregates to be merged by :func:`final_power_aggregates`."""
    return [
        F.count("*").alias("rows"),
        F.sum("power").alias("sum"),
        F.max("power").alias("max"),
    ]


def final_power_aggregates() -> list[Column]:
    """Return aggregates that merge :func:`partial_power_aggregates` into count, mean and max."""
    return [
        F.sum("rows").alias("readings"),
        (F.sum("sum") / F.sum("rows")).alias("mean_power"),
        F.max("max").alias("max_power"),
    ]


def deduplicate_device_readings(
    messages: DataFrame, measure: str, **periods: Column
) -> DataFrame:
    """Deduplicate by ``device_id`` and ``timestamp``, keeping the highest finite reading.

    Args:
        periods: additional columns derived from ``timestamp``. A large input can then be grouped
            by device and these columns without another shuffle.
    """
    keys = ["device_id", "timestamp"]
    valid = messages.filter(all_not_null(*keys) & is_finite(measure)).select(
        *keys, measure
    )
    if not estimate_num_partitions(valid):
        return max_row_per_key(valid, keys, [measure]).withColumns(periods)
    # Deduplicate per input partition first, so a heavily duplicated message cannot skew one task.
    salted_keys = [*keys, "_split"]
    salted = repartition_by_size(
        valid.withColumn("_split", F.spark_partition_id()), *salted_keys
    )
    partially_deduped = max_row_per_key(salted, salted_keys, [measure]).withColumns(
        periods
    )
    repartitioned = repartition_by_size(
        partially_deduped, "device_id", *(periods or ["timestamp"])
    )
    return max_row_per_key(repartitioned, [*keys, *periods], [measure])


def stack_measures(keys: list[str], *tables: tuple[DataFrame, list[str]]) -> DataFrame:
    """Unpivot and union the given columns into rows of ``keys``, ``measure`` and ``value``."""
    return union_all(
        df.unpivot(
            keys,
            [F.col(m).cast("double").alias(m) for m in measures],
            "measure",
            "value",
        )
        for df, measures in tables
    )


def normalize_activity_columns(activity: DataFrame) -> DataFrame:
    """Lowercase the activity table's column names to match the sensor tables."""
    return activity.toDF(*(name.lower() for name in activity.columns))


def filter_valid_activity(activity: DataFrame) -> DataFrame:
    """Keep samples with a non-null home and timestamp and a non-negative intensity."""
    is_valid = all_not_null("home_id", "timestamp") & (F.col("raw_intensity") >= 0)
    return normalize_activity_columns(activity).filter(is_valid)


def mean_home_intensity(activity: DataFrame) -> DataFrame:
    """Compute mean ``intensity`` per home and minute, with the minute start as ``timestamp``."""
    by_minute = filter_valid_activity(activity).groupBy(
        "home_id", minute().alias("timestamp")
    )
    return by_minute.agg(F.avg("raw_intensity").alias("intensity"))


def filter_valid_temperatures(temperature_and_humidity: DataFrame) -> DataFrame:
    """Return in-range ``temperature`` readings with non-null room keys and timestamp."""
    is_valid = all_not_null(*ROOM_KEYS, "timestamp") & F.col("temperature").between(
        *PLAUSIBLE_TEMPERATURES
    )
    return temperature_and_humidity.filter(is_valid).select(
        *ROOM_KEYS, "timestamp", "temperature"
    )


def deduplicate_radar_reports(presence: DataFrame) -> DataFrame:
    """Deduplicate by room and timestamp, resolving conflicts in ``occupied`` to true."""
    valid = presence.filter(all_not_null(*ROOM_KEYS, "timestamp", "occupied"))
    return max_row_per_key(valid, [*ROOM_KEYS, "timestamp"], ["occupied"])


def deduplicate_bulb_reports(smart_bulbs: DataFrame) -> DataFrame:
    """Deduplicate by room, bulb and timestamp, resolving conflicts in ``is_on`` to true."""
    has_known_state = F.col("state").rlike(r"(?i)\A *(on|off) *\z")
    is_valid = all_not_null(*ROOM_KEYS, "device_id", "timestamp") & has_known_state
    reports = smart_bulbs.filter(is_valid).withColumn(
        "is_on", F.upper(F.trim("state")) == "ON"
    )
    return max_row_per_key(reports, [*ROOM_KEYS, "device_id", "timestamp"], ["is_on"])


def get_motion_triggers(
    motion_sensor: DataFrame, keys: tuple[str, ...] = ROOM_KEYS
) -> DataFrame:
    """Return the distinct timestamps at which motion was detected for each key."""
    triggers = motion_sensor.filter(
        all_not_null(*keys, "timestamp") & F.col("occupancy")
    )
    return triggers.select(*keys, "timestamp").distinct()


def get_open_reports(contact_sensors: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which each door or window sensor reported open."""
    keys = ["home_id", "device_id", "timestamp"]
    return (
        contact_sensors.filter(all_not_null(*keys) & ~F.col("contact"))
        .select(*keys)
        .distinct()
    )
