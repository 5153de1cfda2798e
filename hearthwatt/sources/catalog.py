"""Table identifiers, partition specs and the catalog of externally written source tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY, HOUR, calendar_date, time_bucket_index

SENSORS = "sensors"
WEARABLES = "wearables"
# Number of power-of-two span sizes, starting at one day, needed to cover all dates.
_SPAN_LEVELS = 23


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column, which is derived on write and dropped on read."""

    column: str
    data_type: str
    value: Callable[[DataFrame], Column]


def partition_by_date(time_column: str) -> PartitionSpec:
    """Partition by the calendar date of a date or timestamp column."""
    return PartitionSpec("dt", "date", lambda df: calendar_date(df, time_column))


def partition_by_hour(time_column: str) -> PartitionSpec:
    """Partition hourly on a wall-clock timestamp column."""
    return PartitionSpec(
        "hour_number", "bigint", lambda _: time_bucket_index(time_column, HOUR)
    )


def partition_by_column(column: str) -> PartitionSpec:
    """Partition by an integer column that the writer adds solely for partitioning."""
    return PartitionSpec(column, "bigint", lambda _: F.col(column))


def partition_by_hash(key_column: str, num_buckets: int) -> PartitionSpec:
    """Hash-partition into ``num_buckets``, plus one for null keys. Each may hold many files."""

    def compute_bucket(_: DataFrame) -> Column:
        return F.when(
            F.isnotnull(key_column), F.pmod(F.xxhash64(key_column), F.lit(num_buckets))
        ).cast("int")

    return PartitionSpec("bucket", "int", compute_bucket)


def partition_by_span(start_column: str, end_column: str) -> PartitionSpec:
    """Partition intervals by the smallest aligned span of 1, 2, 4, ... days that contains each.

    All rows overlapping a date are then in the few partitions from :func:`get_span_partitions`,
    regardless of history length. Open-ended intervals go to the null partition.
    """

    def compute_span_id(_: DataFrame) -> Column:
        # Single days have odd IDs; a longer span has the even ID between its two halves.
        start_id, end_id = (
            2 * time_bucket_index(column, DAY) + 1
            for column in (start_column, end_column)
        )
        level = F.length(F.bin(start_id.bitwiseXOR(end_id))) - 1
        return F.call_function(
            "shiftleft", F.call_function("shiftright", end_id, level), level
        )

    return PartitionSpec("span", "bigint", compute_span_id)


def get_span_partitions(days: Iterable[date]) -> set[int | None]:
    """Return the :func:`partition_by_span` partitions whose rows may overlap any of ``days``."""
    leaf_ids = (2 * day.toordinal() - 1 for day in days)
    return {None} | {
        (leaf_id >> level | 1) << level
        for leaf_id in leaf_ids
        for level in range(_SPAN_LEVELS)
    }


@dataclass(frozen=True)
class TableKey:
    """Identifies a table stored at ``<domain root>/<layer>/<name>``."""

    domain: str
    layer: str
    name: str
    layout: PartitionSpec | None = None

    @property
    def identifier(self) -> str:
        """The table name as a valid Python and SQL identifier."""
        return self.name.replace("-", "_")

    @property
    def view_name(self) -> str:
        """The name of the table's temporary SQL view."""
        return f"{self.layer}_{self.identifier}"

    def __str__(self) -> str:
        return f"{self.domain}/{self.layer}/{self.name}"


# Directory names of the raw tables, as written by the message collector.
RAW_TABLE_NAMES = (
    "air-quality",
    "buttons",
    "contact-sensors",
    "electricity",
    "habitat",
    "iot_device_uptime",
    "motion-sensor",
    "multi-presence",
    "presence",
    "smart-bulbs",
    "temperature-and-humidity",
    "zigbee-devices",
)
RAW_TABLES = tuple(TableKey(SENSORS, "raw", name) for name in RAW_TABLE_NAMES)
SOURCES = {
    key.identifier: key
    for key in (*RAW_TABLES, TableKey(WEARABLES, "bronze", "activity"))
}

# Raw tables where each row is a message sent by the device it identifies.
MESSAGE_TABLES = (
    "air_quality",
    "buttons",
    "contact_sensors",
    "electricity",
    "iot_device_uptime",
    "motion_sensor",
    "presence",
    "smart_bulbs",
    "temperature_and_humidity",
)
BATTERY_TABLES = (
    "buttons",
    "contact_sensors",
    "motion_sensor",
    "temperature_and_humidity",
)
