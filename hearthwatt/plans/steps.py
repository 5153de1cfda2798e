"""Intermediate steps of the daily and minute tables, for debugging unexpected results."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import max_ignore_nan
from hearthwatt.plans import daily, minutes
from hearthwatt.plans.readings import normalize_activity_columns
from hearthwatt.sources.lake import LakeSource, read_sources


def scan_table(
    spark: SparkSession, data: LakeSource, table: str = "electricity"
) -> DataFrame:
    """Read a source table as stored."""
    return read_sources(spark, data, table, as_stored=True)[table]


def scan_activity(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Read the activity table as stored under its own root path."""
    return scan_table(spark, data, "activity")


def project_alias(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Select the activity columns for the minute table, lowercased to match the sensor tables."""
    return normalize_activity_columns(scan_activity(spark, data)).select(
        "timestamp", "raw_intensity"
    )


def date_bucket(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return each power reading with its date and area grouping keys."""
    return daily.select_power_with_date(scan_table(spark, data))


def minute_bucket(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return each power reading with its minute bucket."""
    readings = minutes.power_values(scan_table(spark, data))
    return readings.select(minutes.truncate_to_minute(readings), "value")


def _group_by_date_and_area(spark: SparkSession, data: LakeSource) -> GroupedData:
    return date_bucket(spark, data).groupBy(*daily.DAILY_KEYS)


def group_by_date_area(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Count input rows and non-null power values per date and area."""
    counts = F.count("*").alias("row_count"), F.count("power").alias("power_count")
    return _group_by_date_and_area(spark, data).agg(*counts)


def power_min(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the minimum power per date and area."""
    return _group_by_date_and_area(spark, data).agg(F.min("power").alias("min"))


def power_mean(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the mean power per date and area."""
    return _group_by_date_and_area(spark, data).agg(F.avg("power").alias("mean"))


def power_max(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the maximum power per date and area."""
    return _group_by_date_and_area(spark, data).agg(
        max_ignore_nan("power").alias("max")
    )


def power_quantiles(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute exact power quantiles per date and area."""
    daily_stats = daily.power_by_area_and_date(scan_table(spark, data))
    return daily_stats.select(*daily.DAILY_KEYS, *daily.DAILY_QUANTILES)


def power_by_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the mean power per minute."""
    return minutes.power_by_minute(scan_table(spark, data))


def activity_by_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Compute the mean activity intensity per minute."""
    return minutes.activity_by_minute(scan_activity(spark, data))


def full_join_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Build the unsorted per-minute power and activity table directly from the sources."""
    tables = read_sources(spark, data, "electricity", "activity", as_stored=True)
    return minutes.power_and_activity_by_minute(**tables)


def sort_by_minute(spark: SparkSession, data: LakeSource) -> DataFrame:
    """Return the result of :func:`full_join_minute` sorted by minute."""
    return minutes.order_by_minute(full_join_minute(spark, data))
