"""Rebuild derived tables from their sources: read, transform, overwrite, check."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthwatt.jobs.checks import CheckResult, check_not_empty, enforce_checks
from hearthwatt.plans import daily, minutes
from hearthwatt.plans.readings import ROOM_KEYS
from hearthwatt.sources.catalog import SENSORS, TableKey, partition_by_date
from hearthwatt.sources.columns import ANY_TYPE, TIMESTAMP_TYPES, require_columns
from hearthwatt.sources.lake import Lake

DAILY_POWER = TableKey(
    SENSORS, "bronze", "power_by_area_and_date", partition_by_date("timestamp")
)
DAILY_CLIMATE = TableKey(
    SENSORS, "bronze", "climate_by_area_and_date", partition_by_date("timestamp")
)
MINUTES = TableKey(
    SENSORS, "silver", "power_and_activity_by_minute", partition_by_date("minute")
)
HOME_MINUTES = TableKey(
    SENSORS, "silver", "home_power_and_activity_by_minute", partition_by_date("minute")
)
ROOM_MINUTES = TableKey(
    SENSORS, "silver", "room_sensors_by_minute", partition_by_date("minute")
)

CORE_TABLES = (DAILY_POWER, MINUTES)


@dataclass(frozen=True)
class TableDefinition:
    """Definition of a derived table. Each date depends only on the source rows for that date.

    Attributes:
        transform: function that takes the source DataFrames as keyword arguments.
        inputs: source identifier -> required columns, excluding the timestamp.
    """

    transform: Callable[..., DataFrame]
    inputs: Mapping[str, tuple[str, ...]]

    def sources(self, lake: Lake) -> dict[str, DataFrame]:
        """Read the full sources by identifier, validating required columns and timestamp types."""
        source_dfs = {name: lake.source(name).read() for name in self.inputs}
        for name, df in source_dfs.items():
            require_columns(
                df,
                name,
                timestamp=TIMESTAMP_TYPES,
                **dict.fromkeys(self.inputs[name], ANY_TYPE)
            )
        return source_dfs


TABLE_DEFINITIONS = {
    DAILY_POWER: TableDefinition(
        daily.power_by_area_and_date, {"electricity": ("area", "power")}
    ),
    DAILY_CLIMATE: TableDefinition(
        daily.climate_by_area_and_date,
        {
            "temperature_and_humidity": ("area", "temperature", "humidity"),
            "air_quality": ("area", "co2", "pm25"),
            "motion_sensor": ("area", "illuminance"),
        },
    ),
    MINUTES: TableDefinition(
        minutes.power_and_activity_by_minute,
        {"electricity": ("power",), "activity": ("RAW_INTENSITY",)},
    ),
    HOME_MINUTES: TableDefinition(
        minutes.home_power_and_activity_by_minute,
        {"electricity": ("home_id", "power"), "activity": ("HOME_ID", "RAW_INTENSITY")},
    ),
    ROOM_MINUTES: TableDefinition(
        minutes.room_sensors_by_minute,
        {
            "electricity": (*ROOM_KEYS, "power"),
            "temperature_and_humidity": (*ROOM_KEYS, "temperature"),
            "air_quality": (*ROOM_KEYS, "co2"),
            "motion_sensor": (*ROOM_KEYS, "occupancy"),
        },
    ),
}


@dataclass(frozen=True)
class BuildResult(CheckResult):
    """A table's check result, plus the row count reported by the preceding write."""

    rows_written: int


def write_table(lake: Lake, key: TableKey) -> int:
    """Recompute and overwrite a table without checking it; return the number of rows written."""
    definition = TABLE_DEFINITIONS[key]
    return lake.derived(key).replace(definition.transform(**definition.sources(lake)))


def build_tables(
    lake: Lake, tables: Iterable[TableKey] = CORE_TABLES
) -> list[BuildResult]:
    """Rebuild and check each table.

    The tables are independent, so all are built before a failed check raises ``CheckFailed``.
    """
    results = []
    for key in tables:
        rows_written = write_table(lake, key)
        results.append(
            BuildResult(key, check_not_empty(lake.derived(key)).row_count, rows_written)
        )
    enforce_checks(results)
    return results


def check_tables(
    lake: Lake, tables: Iterable[TableKey] = CORE_TABLES
) -> list[CheckResult]:
    """Run the blocking checks on the stored tables without rebuilding them."""
    return enforce_checks(check_not_empty(lake.derived(key)) for key in tables)
