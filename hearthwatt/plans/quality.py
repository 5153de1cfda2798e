"""Data quality reports on late-arriving data, coverage gaps and stuck sensors."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY, HOUR, MINUTE, SECOND, elapsed
from hearthwatt.operators.quantiles import describe
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.spans import count_within
from hearthwatt.operators.stretches import merge_intervals, points_to_intervals
from hearthwatt.plans.readings import (
    day,
    deduplicate_device_readings,
    filter_valid_activity,
    filter_valid_power,
)


def arrival_delay_by_date(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarize ingestion delay per source and arrival date, which sets the refresh lookback.

    Delays are in seconds and include negative or very large values caused by clock skew.
    ``late_rows`` counts the rows that arrived after their event date.
    """

    def compute_delays(
        source: str, df: DataFrame, event_col: str, arrival_col: str
    ) -> DataFrame:
        return df.filter(all_not_null(event_col, arrival_col)).select(
            F.lit(source).alias("source_name"),
            F.to_date(arrival_col).alias("received_day"),
            (F.to_date(event_col) < F.to_date(arrival_col)).alias("late"),
            elapsed(event_col, arrival_col, SECOND).alias("delay"),
        )

    delays = compute_delays(
        "electricity", electricity, "timestamp", "received_at"
    ).unionByName(compute_delays("activity", activity, "TIMESTAMP", "SYNCED_AT"))
    keys = ["source_name", "received_day"]
    quantiles = {"p50_s": 0.5, "p95_s": 0.95}
    counts = {"row_count": F.lit(True), "late_rows": F.col("late")}
    stats = describe(
        delays, keys, "delay", quantiles, split_by=["late"], tallies=counts
    )
    return stats.select(*keys, *counts, *quantiles, F.col("max").alias("max_s"))


def late_row_restatements(electricity: DataFrame) -> DataFrame:
    """Compare daily power statistics before and after including late-arriving rows.

    ``before`` uses only on-time finite readings, and ``after`` also includes those received after
    their event date. Days and areas with no late rows are omitted.
    """
    is_late = F.coalesce(
        F.to_date("received_at") > F.to_date("timestamp"), F.lit(False)
    )
    readings = filter_valid_power(electricity).select(
        day(), "area", "power", is_late.alias("late")
    )
    before, after = (
        F.struct(F.lit(stage).alias("stage")) for stage in ("before", "after")
    )
    stages = F.when(F.col("late"), F.array(after)).otherwise(F.array(before, after))

    def get_stat(stage: str, column: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col(column)))

    on_time_count = F.coalesce(get_stat("before", "readings"), F.lit(0))
    metrics = (
        get_stat(s, m).alias(f"{m}_{s}")
        for m in ("mean", "p95")
        for s in ("before", "after")
    )
    return (
        describe(
            readings,
            ["day", "area"],
            "power",
            {"p95": 0.95},
            split_by=["late"],
            roll_up=stages,
        )
        .groupBy("day", "area")
        .agg(
            on_time_count.alias("on_time_rows"),
            (get_stat("after", "readings") - on_time_count).alias("late_rows"),
            *metrics,
        )
        .filter(F.col("late_rows") > 0)
    )


def minute_coverage_by_date(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Count the minutes with power, activity, both or neither, per home and day.

    This detects a source that stopped reporting, which a non-empty check would miss. Each hour is
    shuffled as two 60-bit masks instead of one row per minute.
    """
    minute_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.minute("timestamp")
    )
    sources = {
        "power": filter_valid_power(electricity, "home_id"),
        "activity": filter_valid_activity(activity),
    }
    minute_masks = union_all(
        df.select("home_id", "timestamp", minute_bit.alias(name))
        for name, df in sources.items()
    )
    hourly_masks = minute_masks.groupBy("home_id", day(), F.hour("timestamp")).agg(
        *(F.coalesce(F.bit_or(name), F.lit(0)).alias(name) for name in sources)
    )
    power_minutes, activity_minutes = (F.sum(F.bit_count(name)) for name in sources)
    both_minutes = F.sum(F.bit_count(F.col("power").bitwiseAND(F.col("activity"))))
    return hourly_masks.groupBy("home_id", "day").agg(
        both_minutes.alias("both_minutes"),
        (power_minutes - both_minutes).alias("power_only_minutes"),
        (activity_minutes - both_minutes).alias("activity_only_minutes"),
        (DAY // MINUTE - power_minutes - activity_minutes + both_minutes).alias(
            "empty_minutes"
        ),
    )


def stuck_sensors(
    temperature_and_humidity: DataFrame,
    min_readings: int = 10,
    min_duration: timedelta = 6 * HOUR,
) -> DataFrame:
    """Find long runs in which a temperature sensor reported a constant value.

    Real temperatures always fluctuate slightly. Gaps between readings do not end a run.
    """
    runs = find_runs(
        deduplicate_device_readings(temperature_and_humidity, "temperature"),
        ["device_id"],
        same=["temperature"],
        measures={"readings": (F.sum, F.lit(1))},
    )
    meets_min_duration = F.col("ended_at") >= F.col("started_at") + F.lit(min_duration)
    stuck_runs = runs.filter(meets_min_duration & (F.col("readings") >= min_readings))
    return stuck_runs.select(
        "device_id", "started_at", "ended_at", "temperature", "readings"
    )


def home_outages(
    tables: Iterable[DataFrame], gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in which no messages were received from a home.

    ``buffered`` counts messages sent during the outage that arrived over a minute late. A high
    count indicates a connectivity outage; zero indicates a power outage or data loss. An ongoing
    outage has a null ``back_at`` and is measured up to the latest arrival across all homes.
    """
    messages = union_all(
        df.select("home_id", "timestamp", "received_at") for df in tables
    )
    received = messages.filter(all_not_null("home_id", "received_at"))
    online_intervals = points_to_intervals(
        received, ["home_id"], gap_threshold, time="received_at"
    )
    max_received_at = received.agg(F.max("received_at")).scalar()
    outages = (
        merge_intervals(online_intervals, ["home_id"], gap_threshold)
        .select(
            "home_id", "ended_at", "next_at", F.coalesce("next_at", max_received_at)
        )
        .toDF("home_id", "since", "back_at", "until")
        .filter(F.col("until") > F.col("since") + F.lit(gap_threshold))
    )
    delayed = received.filter(F.col("received_at") > F.col("timestamp") + F.lit(MINUTE))
    delayed_counts = delayed.groupBy("home_id", "timestamp").count()
    return count_within(outages, delayed_counts, ["home_id"]).select(
        "home_id",
        F.col("since").alias("last_heard_at"),
        "back_at",
        elapsed("since", "until", SECOND).alias("offline_s"),
        F.col("points").alias("buffered"),
    )


def area_spellings(electricity: DataFrame) -> DataFrame:
    """Find area names that differ only by case, surrounding spaces or Unicode normalization.

    The daily table treats these as distinct areas. Each variant is listed with its ``readings``
    count and ``usual_area``, the most frequent spelling, so rooms can be renamed at the source.
    """
    area_window = Window.partitionBy(F.collate(F.trim("area"), "UNICODE_CI"))
    most_frequent = F.min(F.struct(-F.col("readings"), "area")).over(area_window)
    return (
        electricity.filter(all_not_null("area"))
        .groupBy("area")
        .agg(F.count("*").alias("readings"))
        .withColumns(
            {
                "usual_area": most_frequent["area"],
                "spellings": F.count("*").over(area_window),
            }
        )
        .filter(F.col("spellings") > 1)
    )
