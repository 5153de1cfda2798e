"""Incrementally refresh the daily and minute tables to match a full rebuild after any source change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import calendar_date
from hearthwatt.jobs.build import CORE_TABLES, DAILY_POWER, MINUTES, check_tables
from hearthwatt.jobs.checks import CheckResult
from hearthwatt.jobs.repair import recompute_changed_dates
from hearthwatt.plans.daily import compute_daily_statistics, select_power_with_date
from hearthwatt.plans.minutes import (
    activity_values,
    aggregate_by_minute,
    power_values,
    require_same_timestamp_type,
)
from hearthwatt.sources.catalog import TableKey
from hearthwatt.sources.lake import Lake
from hearthwatt.streaming.receipts import (
    SourceReader,
    IncrementalAggregation,
    sync_from_sources,
)

POWER = "avg_power"
INTENSITY = "avg_raw_intensity"


def _value_counts(readings: DataFrame) -> DataFrame:
    """Count readings per file, day, area and power value.

    Exact quantiles cannot be updated incrementally, but they can be recomputed from value counts.
    """
    return readings.groupBy(
        "file", F.col("timestamp").alias("day"), "area", "power"
    ).count()


def _statistics_from_counts(counts: DataFrame) -> DataFrame:
    daily_counts = counts.withColumnRenamed("day", "timestamp")
    return compute_daily_statistics(
        daily_counts, "power", weight="count", distinct=True
    )


def _minute_sums(values: DataFrame) -> DataFrame:
    """Sum and count values per minute, file and measure.

    Sums are kept per file because NaN and rounding errors cannot be subtracted from a total.
    """
    sums = aggregate_by_minute(
        values, ["file", "measure"], total=F.sum("value"), values=F.count("value")
    )
    return sums.withColumns(
        {"day": calendar_date(sums, "minute"), "count": F.lit(1).cast("long")}
    )


def _minute_means(sums: DataFrame) -> DataFrame:
    def compute_mean(measure: str) -> Column:
        count = F.when(F.col("measure") == measure, F.col("count"))
        return F.try_divide(
            F.sum(count * F.col("total")), F.sum(count * F.col("values"))
        )

    # Rows with a null timestamp may not be simultaneous, so group them separately by measure.
    null_minute_key = F.when(F.isnull("minute"), F.col("measure")).alias("apart")
    means = (compute_mean(measure).alias(measure) for measure in (POWER, INTENSITY))
    return sums.groupBy("minute", null_minute_key).agg(*means).drop("apart")


def _as_measure(values: SourceReader, measure: str) -> SourceReader:
    return lambda df, file_col: values(df, file_col).withColumn(
        "measure", F.lit(measure)
    )


INCREMENTAL_AGGREGATIONS = {
    DAILY_POWER: IncrementalAggregation(
        {
            "electricity": lambda df, file_col: select_power_with_date(
                df, "UTC", file_col
            )
        },
        _value_counts,
        _statistics_from_counts,
    ),
    MINUTES: IncrementalAggregation(
        {
            "electricity": _as_measure(power_values, POWER),
            "activity": _as_measure(activity_values, INTENSITY),
        },
        _minute_sums,
        _minute_means,
    ),
}


def refresh_tables(
    lake: Lake, tables: tuple[TableKey, ...] = CORE_TABLES
) -> list[CheckResult]:
    """Sync the tables with their sources, then run their blocking checks.

    Appends, updates, deletes and compactions are detected automatically. For Parquet, only new
    files are read. For transactional formats, a file listing does not show which files are active,
    so changed dates are found with a single scan instead.
    """
    if MINUTES in tables:
        require_same_timestamp_type(
            lake.source("electricity").read(), lake.source("activity").read()
        )
    for key in tables:
        if lake.config.table_format == "parquet":
            sync_from_sources(lake, lake.derived(key), INCREMENTAL_AGGREGATIONS[key])
        else:
            recompute_changed_dates(lake, key)
    return check_tables(lake, tables)


def refresh_daily(lake: Lake) -> CheckResult:
    """Refresh and check only the daily table."""
    return refresh_tables(lake, (DAILY_POWER,))[0]


def refresh_minute(lake: Lake) -> CheckResult:
    """Refresh and check only the minute table."""
    return refresh_tables(lake, (MINUTES,))[0]
