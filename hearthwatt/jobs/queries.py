"""Entry points that run a batch job and return its output table or report.

On a configured lake, a job overwrites the lake's tables. On a directory of Parquet exports, it
writes to scratch storage and leaves the directory unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.jobs import build, date_folders, erasure, inventory, quarantine
from hearthwatt.jobs.checks import check_not_empty
from hearthwatt.operators.relations import create_literal_df
from hearthwatt.plans.minutes import order_by_minute
from hearthwatt.sources.catalog import TableKey
from hearthwatt.sources.config import ConfigError
from hearthwatt.sources.lake import LakeSource, open_lake


def _build_and_read(spark: SparkSession, data: LakeSource, key: TableKey) -> DataFrame:
    lake = open_lake(spark, data)
    build.build_tables(lake, [key])
    return lake.derived(key).read()


def power_by_area_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build, write and validate the daily power table."""
    return _build_and_read(spark, data, build.DAILY_POWER)


def climate_by_area_and_date(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build, write and validate the daily climate table (non-power numeric sensors)."""
    return _build_and_read(spark, data, build.DAILY_CLIMATE)


def power_and_activity_by_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build, write and validate the minute table, and return it sorted by time."""
    return order_by_minute(_build_and_read(spark, data, build.MINUTES))


def home_power_and_activity_by_minute(
    spark: SparkSession, data: LakeSource
) -> DataFrame:
    """Build, write and validate the per-home minute table."""
    return _build_and_read(spark, data, build.HOME_MINUTES)


def room_sensors_by_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build, write and validate the per-room minute table."""
    return _build_and_read(spark, data, build.ROOM_MINUTES)


def build_all_tables(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Rebuild and validate the daily and minute tables, and return a run report."""
    report = (
        (
            result.table.name,
            result.table.layer,
            result.rows_written,
            result.row_count,
            result.passed,
        )
        for result in build.build_tables(open_lake(spark, data))
    )
    return create_literal_df(
        spark,
        report,
        "table_name string, layer string, rows_written bigint, row_count bigint, passed boolean",
    )


def output_row_counts(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Rebuild the daily and minute tables, and return the row count reported by each write."""
    lake = open_lake(spark, data)
    counts = ((key.name, build.write_table(lake, key)) for key in build.CORE_TABLES)
    return create_literal_df(spark, counts, "table_name string, rows_written bigint")


def _run_table_check(spark: SparkSession, data: LakeSource, key: TableKey) -> DataFrame:
    lake = open_lake(spark, data)
    if isinstance(data, str):
        # An export directory has no stored tables, so build the table before checking it.
        build.write_table(lake, key)
    check = check_not_empty(lake.derived(key))
    report = [(check.passed, check.row_count)]
    return create_literal_df(spark, report, "passed boolean, row_count bigint")


def check_daily_not_empty(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Report whether the stored daily table has rows, without raising if it is empty."""
    return _run_table_check(spark, data, build.DAILY_POWER)


def check_minute_not_empty(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Report whether the stored minute table has rows, without raising if it is empty."""
    return _run_table_check(spark, data, build.MINUTES)


def raw_catalog(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Register the raw tables as views, and return an inventory of their contents."""
    return inventory.build_raw_inventory(open_lake(spark, data))


def electricity_quarantine(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Write valid and invalid electricity rows separately, and count both by arrival date."""
    lake = open_lake(spark, data)
    quarantine.quarantine_electricity(lake)
    return quarantine.count_verdicts_by_arrival_day(lake)


def electricity_date_folders(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Write a date-partitioned copy of the electricity table, and summarise each partition."""
    lake = open_lake(spark, data)
    date_folders.write_date_partitions(lake)
    return date_folders.describe_date_partitions(lake)


def erase_home(
    spark: SparkSession, data: LakeSource, home_id: int | None = None
) -> DataFrame:
    """Erase a home from the managed copies and their downstream tables, and report row counts.

    On an export directory this is a trial run: the copies are created first, and ``home_id``
    defaults to the home with the most wearable activity data.
    """
    lake = open_lake(spark, data)
    if isinstance(data, str):
        erasure.store_managed_copies(lake)
        if home_id is None:
            home_id = erasure.find_most_active_home(lake.source("activity").read())
    elif home_id is None:
        raise ConfigError("name the home to erase, as home_id")
    report = (
        (result.table_name, home_id, result.rows_before, result.rows_after)
        for result in erasure.erase_home(lake, home_id)
    )
    schema = "table_name string, home_id bigint, rows_before bigint, rows_after bigint"
    return create_literal_df(spark, report, schema)
