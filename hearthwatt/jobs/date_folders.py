"""Maintain a copy of the electricity table partitioned by reading date, and apply retention."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, calendar_date, floor_time, to_utc_ntz
from hearthwatt.functions.numeric import finite_or_null
from hearthwatt.sources.catalog import SENSORS, TableKey, partition_by_date
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.tables import DerivedTable, StorageError

ELECTRICITY_BY_DATE = TableKey(
    SENSORS, "bronze", "electricity_by_date", partition_by_date("timestamp")
)
HOURLY_ARCHIVE = TableKey(
    SENSORS, "bronze", "electricity_hourly_archive", partition_by_date("hour_start")
)

_METER_COLUMNS = ("home_id", "device_id", "area")


def get_archived_dates(lake: Lake) -> set[date]:
    """Return the dates that retention has replaced with hourly aggregates."""
    archive = lake.derived(HOURLY_ARCHIVE)
    archive.recover()
    return archive.dates_from(date.min)


def write_date_partitions(lake: Lake) -> int:
    """Overwrite the partitioned table from the raw data, then verify and return its row count.

    Archived dates stay archived. If their raw rows have changed, e.g. due to late-arriving data,
    they are re-aggregated, so the table and the archive together cover every raw row exactly once.
    """
    raw_df = lake.source("electricity").read()
    table = lake.derived(ELECTRICITY_BY_DATE)
    archive = lake.derived(HOURLY_ARCHIVE)
    reading_date = calendar_date(raw_df, "timestamp")
    archived_dates = get_archived_dates(lake)
    is_archived = F.coalesce(
        reading_date.isin([*map(str, archived_dates)]), F.lit(False)
    )
    table.replace(raw_df.filter(~is_archived))
    archived_count = 0
    if archived_dates:
        _refresh_archive(archive, raw_df.filter(is_archived))
        archived_count = archive.read().agg(F.sum("row_count")).first()[0] or 0
    stored_count = table.read().count()
    expected_count = raw_df.count()
    if stored_count + archived_count != expected_count:
        raise StorageError(
            f"{table.key} and its archive hold {stored_count + archived_count} rows, not {expected_count}"
        )
    return stored_count


def _refresh_archive(archive: DerivedTable, readings: DataFrame) -> None:
    """Re-aggregate archived dates whose row count or checksum no longer matches ``readings``."""
    reading_date = calendar_date(readings, "timestamp")
    raw_stats = readings.groupBy(reading_date).agg(F.count("*"), _checksum(readings))
    archive_stats = (
        archive.read().groupBy(F.to_date("hour_start")).sum("row_count", "checksum")
    )
    if stale_dates := {row[0] for row in archive_stats.subtract(raw_stats).collect()}:
        changed_df = readings.filter(
            reading_date.isin([*map(str, stale_dates)])
        ).withColumn("source_file", F.lit(""))
        hourly_df = _aggregate_hourly(changed_df)
        archive.merge(stale_dates, lambda _: hourly_df, like=hourly_df)


def describe_date_partitions(lake: Lake) -> DataFrame:
    """Return statistics per date partition; rows without a timestamp are in the null partition."""
    readings = lake.derived(ELECTRICITY_BY_DATE).read()
    return (
        readings.withColumn("file", F.col("_metadata.file_name"))
        .groupBy(calendar_date(readings, "timestamp").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("power").alias("power_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def apply_retention(lake: Lake, cutoff_date: date) -> set[date]:
    """Roll up partitions before ``cutoff_date`` into the hourly archive and return their dates.

    A partition is truncated only after its aggregates are written. Each aggregate records its
    source file, and files already in the archive are skipped. An interrupted run is therefore safe
    to retry, and late-arriving rows for an archived date are appended.
    """
    table = lake.derived(ELECTRICITY_BY_DATE)
    archive = lake.derived(HOURLY_ARCHIVE)
    expired_dates = {
        day for day in table.partitions() if day is not None and day < cutoff_date
    }
    readings = table.read_partitions(expired_dates)
    hourly_df = _aggregate_hourly(
        readings.withColumn("source_file", F.col("_metadata.file_name"))
    )

    def append_new_aggregates(existing_df: DataFrame) -> DataFrame:
        file_key = [F.to_date("hour_start").alias("day"), "source_file"]
        new_df = hourly_df.select("*", file_key[0]).join(
            existing_df.select(*file_key).distinct(),
            ["day", "source_file"],
            "left_anti",
        )
        return existing_df.unionByName(new_df.drop("day"))

    archive.merge(expired_dates, append_new_aggregates, like=hourly_df)
    table.empty_partitions(expired_dates, like=readings)
    return expired_dates


def read_hourly_archive(lake: Lake) -> DataFrame:
    """Read the archive, combining source files into one row per hour, home, meter and area."""
    return (
        lake.derived(HOURLY_ARCHIVE)
        .read()
        .groupBy("hour_start", *_METER_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("power_count").alias("power_count"),
            F.min("min_power").alias("min_power"),
            F.try_divide(F.sum("total_power"), F.sum("power_count")).alias(
                "mean_power"
            ),
            F.max("max_power").alias("max_power"),
        )
    )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    power = finite_or_null("power")
    hour_start = floor_time(to_utc_ntz(readings, "timestamp"), HOUR).alias("hour_start")
    return readings.groupBy(hour_start, *_METER_COLUMNS, "source_file").agg(
        F.count("*").alias("row_count"),
        F.count(power).alias("power_count"),
        F.min(power).alias("min_power"),
        F.sum(power).alias("total_power"),
        F.max(power).alias("max_power"),
        _checksum(readings).alias("checksum"),
    )


def _checksum(readings: DataFrame) -> Column:
    row_hash = F.xxhash64(to_utc_ntz(readings, "timestamp"), *_METER_COLUMNS, "power")
    return F.sum(F.shiftright(row_hash, 40))
