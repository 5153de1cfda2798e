"""Streaming tables updated by merging each batch or by recomputing its affected keys and hours."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, MICROSECOND, MINUTE, time_bucket_index
from hearthwatt.functions.numeric import is_finite
from hearthwatt.jobs import upserts
from hearthwatt.jobs.device_history import DEVICE_HISTORY, merge_device_listings
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.plans.readings import (
    get_motion_triggers,
    get_open_reports,
    final_power_aggregates,
    partial_power_aggregates,
    stack_measures,
    filter_valid_power,
)
from hearthwatt.plans.rooms import door_then_motion
from hearthwatt.sources.catalog import (
    SENSORS,
    TableKey,
    partition_by_date,
    partition_by_hash,
    partition_by_hour,
)
from hearthwatt.sources.lake import Lake
from hearthwatt.streaming.journal import refresh_by_cell
from hearthwatt.streaming.runner import process_available_batches, make_stream_reader

UNIQUE_MESSAGES = TableKey(
    SENSORS, "bronze", "electricity_unique", partition_by_hour("timestamp")
)
SLIDING_POWER = TableKey(
    SENSORS, "silver", "sliding_power", partition_by_date("window_start")
)
# Readers do not need the bucket count, and the writer gets it from Lake.bucketed.
LATEST_READINGS = TableKey(
    SENSORS, "silver", "latest_readings", partition_by_hash("device_id", 1)
)
DOOR_THEN_MOTION = TableKey(
    SENSORS, "silver", "door_then_motion", partition_by_date("open_at")
)

# Meter payload columns. Arrival time is excluded: the collector sets it, so duplicates differ in it.
MESSAGE_COLUMNS = (
    "timestamp",
    "area",
    "power",
    "energy",
    "voltage",
    "home_id",
    "device_id",
)


def land_unique_messages(lake: Lake) -> None:
    """Ingest electricity messages, dropping duplicates no matter how late they arrive."""
    table = lake.derived(UNIQUE_MESSAGES)
    messages = lake.stream("electricity").select(*MESSAGE_COLUMNS)
    process_available_batches(
        messages, table, lambda batch: upserts.insert_unseen(table, batch.rows)
    )


def track_activity(lake: Lake) -> None:
    """Merge each new wearable sync into the table of current samples."""
    table = lake.derived(upserts.CURRENT_SAMPLES)
    process_available_batches(
        lake.stream("activity"),
        table,
        lambda batch: upserts.merge_activity(lake, batch.rows),
    )


def track_device_history(lake: Lake) -> None:
    """Merge each new device listing into the stored history."""
    table = lake.derived(DEVICE_HISTORY)
    listings = lake.stream("zigbee_devices").drop("definition")
    process_available_batches(
        listings, table, lambda batch: merge_device_listings(lake, batch.rows)
    )


def track_sliding_power(
    lake: Lake, length: timedelta = 15 * MINUTE, every: timedelta = 5 * MINUTE
) -> None:
    """Maintain mean and peak power per area over windows of ``length`` that slide by ``every``."""
    durations = [
        f"{duration // MICROSECOND} microseconds" for duration in (length, every)
    ]

    def compute_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("area", F.window("timestamp", *durations))
            .agg(*partial_power_aggregates())
            .withColumn("hour", time_bucket_index("window.start", HOUR))
        )

    def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
        bounds = (
            F.col(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        deduplicated = partials.dropDuplicates(["area", "window", "batch"])
        return deduplicated.groupBy("area", *bounds).agg(*final_power_aggregates())

    table = lake.derived(SLIDING_POWER)
    readings = filter_valid_power(
        make_stream_reader(lake, table)("electricity")
    ).select("timestamp", "area", "power")
    refresh_by_cell(
        readings,
        table,
        ["area", "window_start"],
        compute_partial_aggregates,
        merge_partial_aggregates,
    )


def track_latest_readings(lake: Lake) -> None:
    """Upsert the latest value per device and measure, ignoring older readings that arrive late."""
    measurements = stack_measures(
        ["device_id", "timestamp"],
        (lake.stream("electricity"), ["power"]),
        (lake.stream("temperature_and_humidity"), ["temperature", "humidity"]),
        (lake.stream("air_quality"), ["co2", "pm25"]),
    )
    keys = ["device_id", "measure"]
    order_cols = ["measured_at", "latest_value"]
    readings = (
        measurements.filter(all_not_null("device_id", "timestamp") & is_finite("value"))
        .select(*keys, "timestamp", "value")
        .toDF(*keys, *order_cols)
    )
    table = lake.bucketed(LATEST_READINGS, "device_id")
    process_available_batches(
        readings,
        table,
        lambda batch: upserts.upsert(table, batch.rows, keys, order_cols),
    )


def track_door_then_motion(lake: Lake, within: timedelta = 2 * MINUTE) -> None:
    """Maintain a table matching each open door or window report to later motion in the same home."""

    def build_entries(batch_df: DataFrame) -> DataFrame:
        # Motion early in an hour can match a report from the previous hour, so record it in both.
        hour = time_bucket_index("timestamp", HOUR)
        hours = F.sequence(
            time_bucket_index(F.col("timestamp") - F.lit(within), HOUR), hour
        )
        triggers = get_motion_triggers(batch_df, ("home_id",)).withColumn(
            "hour", F.explode(hours)
        )
        return union_all(
            [get_open_reports(batch_df).withColumn("hour", hour), triggers]
        )

    def match_reports_to_motion(entries: DataFrame) -> DataFrame:
        open_reports = (
            entries.filter(all_not_null("device_id")).drop("batch").distinct()
        )
        triggers = (
            entries.filter(~all_not_null("device_id"))
            .select("home_id", "timestamp")
            .distinct()
        )
        return door_then_motion(open_reports, triggers, within)

    table = lake.derived(DOOR_THEN_MOTION)
    read_stream = make_stream_reader(lake, table)
    events = union_all(
        [
            read_stream("contact_sensors").select(
                "home_id", "timestamp", "device_id", "contact"
            ),
            read_stream("motion_sensor").select("home_id", "timestamp", "occupancy"),
        ]
    )
    refresh_by_cell(
        events, table, ["home_id", "open_at"], build_entries, match_reports_to_motion
    )
