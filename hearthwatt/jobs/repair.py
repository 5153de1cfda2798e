"""Recompute table partitions, either for a date range or where out of sync with the sources."""

import operator
from collections.abc import Collection
from datetime import UTC, date, datetime, time
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    calendar_date,
    is_timezone_aware,
    timestamp_ntz_lit,
)
from hearthwatt.jobs.build import TABLE_DEFINITIONS
from hearthwatt.jobs.checks import CheckResult, require_not_empty
from hearthwatt.jobs.date_folders import ELECTRICITY_BY_DATE, get_archived_dates
from hearthwatt.operators.relations import union_all
from hearthwatt.sources.catalog import TableKey
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.scratch import Scratch

# Beyond this many date ranges, planning overhead outweighs the savings from predicate pushdown.
MAX_PUSHED_RANGES = 64


def filter_by_dates(df: DataFrame, dates: Collection[date | None]) -> DataFrame:
    """Return rows whose ``timestamp`` falls on one of ``dates``; None matches null timestamps.

    Range predicates on the untransformed column are pushed down to the scan and skip the largest
    gaps between dates. An exact date filter then removes any extra rows.
    """
    sorted_dates = sorted({day for day in dates if day is not None})
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_dates)
        if after - before > DAY
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : MAX_PUSHED_RANGES - 1
    ]
    bounds = sorted(
        [
            *sorted_dates[:1],
            *sorted_dates[-1:],
            *(day for gap in largest_gaps for day in gap),
        ]
    )
    is_tz_aware = is_timezone_aware(df, "timestamp")
    timestamp = F.col("timestamp")

    def to_timestamp_lit(day: date, time_of_day: time) -> Column:
        naive = datetime.combine(day, time_of_day)
        return (
            F.lit(naive.replace(tzinfo=UTC))
            if is_tz_aware
            else timestamp_ntz_lit(naive)
        )

    range_predicates = (
        timestamp.between(
            to_timestamp_lit(start, time.min), to_timestamp_lit(end, time.max)
        )
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    in_range = reduce(
        operator.or_, range_predicates, timestamp.isNull() & F.lit(None in dates)
    )
    matches_date = calendar_date(df, "timestamp").isin(
        [str(day) for day in sorted_dates]
    )
    return df.filter(in_range & (matches_date | timestamp.isNull()))


def backfill(
    lake: Lake,
    key: TableKey,
    start_date: date,
    end_date: date,
    from_date_folders: bool = False,
) -> CheckResult:
    """Recompute only the partitions in the inclusive date range, then validate the table.

    Args:
        from_date_folders: read electricity from only the matching partitions of the
            date-partitioned copy. The raw table is in arrival order, so any of its files may hold
            rows in the range. It remains the fallback for dates missing from the copy, such as
            those archived by the retention policy.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    dates = [start_date + n * DAY for n in range((end_date - start_date).days + 1)]
    definition = TABLE_DEFINITIONS[key]
    table = lake.derived(key)
    sources = {
        name: filter_by_dates(df, dates)
        for name, df in definition.sources(lake).items()
    }
    if from_date_folders and "electricity" in sources:
        partitioned_table = lake.derived(ELECTRICITY_BY_DATE)
        partitioned_table.require()
        raw_df = sources["electricity"]
        copied_dates = partitioned_table.dates_from(start_date) - get_archived_dates(
            lake
        )
        copied_df = partitioned_table.read_partitions(
            copied_dates & set(dates), like=raw_df
        )
        sources["electricity"] = copied_df.unionByName(
            filter_by_dates(raw_df, set(dates) - copied_dates)
        )
    table.replace_partitions(definition.transform(**sources), dates)
    return require_not_empty(table)


def resync(lake: Lake, key: TableKey) -> set[date | None]:
    """Run :func:`recompute_changed_dates`, then check that the table is not empty."""
    dates = recompute_changed_dates(lake, key)
    require_not_empty(lake.derived(key))
    return dates


def recompute_changed_dates(lake: Lake, key: TableKey) -> set[date | None]:
    """Sync a table with any changes to its sources, and return the recomputed dates.

    Each run saves per-date fingerprints of every source and of the target table. Computing them
    takes one scan with minimal shuffle. Only dates with a fingerprint that differs from the saved
    state are recomputed. The first run has no saved state, so it builds every date.
    """
    definition = TABLE_DEFINITIONS[key]
    table = lake.derived(key)
    state_table = lake.derived(
        TableKey(key.domain, "state", f"{key.name}_fingerprints")
    )
    sources = definition.sources(lake)

    def fingerprint_source(name: str) -> DataFrame:
        df = sources[name].select("timestamp", *definition.inputs[name])
        return _compute_daily_fingerprints(name, df, calendar_date(df, "timestamp"))

    source_fingerprints, _ = Scratch(lake.spark, "resync").save(
        union_all(map(fingerprint_source, sources))
    )

    def get_current_fingerprints() -> DataFrame:
        if not table.exists():
            return source_fingerprints
        target_df = table.read()
        return source_fingerprints.union(
            _compute_daily_fingerprints(
                key.name, target_df, table.layout.value(target_df)
            )
        )

    saved_fingerprints = (
        state_table.read() if state_table.exists() else source_fingerprints.limit(0)
    )
    unmatched_df = (
        get_current_fingerprints()
        .union(saved_fingerprints)
        .groupBy(*saved_fingerprints.columns)
        .count()
        .filter("count = 1")
    )
    changed_dates = {day for (day,) in unmatched_df.select("day").collect()}
    if changed_dates:
        filtered_sources = {
            name: filter_by_dates(df, changed_dates) for name, df in sources.items()
        }
        table.replace_partitions(
            definition.transform(**filtered_sources), changed_dates
        )
        state_table.replace(get_current_fingerprints())
    return changed_dates


def _compute_daily_fingerprints(
    table_name: str, df: DataFrame, day: Column
) -> DataFrame:
    """Compute a row count and an order-independent checksum for each ``day``."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish which column is null.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.groupBy(F.lit(table_name).alias("table_name"), day.alias("day")).agg(
        F.count("*").alias("rows"),
        F.sum(F.shiftright(row_hash, 40)).alias("hash_sum"),
        F.bit_xor(row_hash).alias("hash_xor"),
    )
