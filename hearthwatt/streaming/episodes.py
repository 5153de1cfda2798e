"""Streaming tables of episodes, which can span days and be split or merged by late data.

Late rows correct episodes of any age, but per-batch I/O does not grow with the length of history.
Episodes are partitioned by nested date ranges, and each batch reads only the ranges that cover its
own dates.
"""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    is_valid_timestamp,
    elapsed,
    time_bucket_index,
)
from hearthwatt.operators.relations import (
    cached,
    collect_dates,
    null_safe_join,
    all_not_null,
    union_all,
)
from hearthwatt.operators.stretches import merge_intervals, points_to_intervals
from hearthwatt.plans.overloads import (
    OverloadRule,
    episodes_to_alerts,
    build_hourly_episodes,
    merge_episodes_by_period,
)
from hearthwatt.plans.readings import ROOM_KEYS, get_motion_triggers, filter_valid_power
from hearthwatt.sources.catalog import (
    SENSORS,
    TableKey,
    partition_by_date,
    partition_by_column,
    partition_by_span,
    get_span_partitions,
)
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.sources.tables import DerivedTable
from hearthwatt.streaming.journal import recorded
from hearthwatt.streaming.runner import (
    MicroBatch,
    process_available_batches,
    make_stream_reader,
    overwrite_partitions,
    merge_into_partitions,
)

OVERLOAD_ALERTS = TableKey(
    SENSORS, "silver", "overload_alerts", partition_by_column("period")
)
METER_GAPS = TableKey(
    SENSORS, "silver", "meter_gaps", partition_by_span("gap_start", "gap_end")
)
MOTION_SESSIONS = TableKey(
    SENSORS, "silver", "motion_sessions", partition_by_span("started_at", "ended_at")
)

_HOURLY_EPISODES = TableKey(
    SENSORS, "state", "overload_hours", partition_by_date("started_at")
)
_BOUNDARY_EPISODES = TableKey(
    SENSORS, "state", "overload_edges", partition_by_column("period")
)
# Period length in days at each level of the episode rollup; the last level covers all dates.
_PERIOD_DAYS = (1, 16, 256, 2**22)


def track_overload_alerts(lake: Lake, rule: OverloadRule | None = None) -> None:
    """Maintain one alert per overload, from when a meter's power is high until it clearly drops.

    A late low reading can split an alert, so readings are stored in a journal and the meter-hours
    affected by a batch are recomputed. Their episodes are then rolled up through progressively
    longer periods, each of which stores just two unresolved boundary episodes per meter.
    """
    table = lake.derived(OVERLOAD_ALERTS)

    def process_batch(batch: MicroBatch) -> None:
        hourly_table = ParquetTable(_HOURLY_EPISODES, batch.state / "hours")
        with recorded(batch, batch.rows, ["device_id"]) as affected:
            episodes = build_hourly_episodes(affected.entries, rule or OverloadRule())
            affected.replace_in(batch, hourly_table, episodes, "started_at")
        _roll_up_periods(
            batch,
            table,
            hourly_table.read_partitions(affected.days, like=episodes),
            affected.days,
        )

    valid_readings = filter_valid_power(
        make_stream_reader(lake, table)("electricity"), "device_id"
    )
    hour = time_bucket_index("timestamp", HOUR).alias("hour")
    process_available_batches(
        valid_readings.select("device_id", "timestamp", "power", hour),
        table,
        process_batch,
    )


def _period_id(day_number: int | Column, period_days: int) -> int | Column:
    """Return a unique ID for the ``period_days``-day period containing a day: twice its midpoint."""
    return 2 * (day_number - day_number % period_days) + period_days


def _roll_up_periods(
    batch: MicroBatch,
    alerts_table: DerivedTable,
    episodes: DataFrame,
    days: Collection[date],
) -> None:
    """Roll up hourly ``episodes`` into boundary episodes and alerts for periods covering ``days``."""
    boundary_table = ParquetTable(_BOUNDARY_EPISODES, batch.state / "edges")
    day_numbers = [d.toordinal() - 1 for d in days]
    affected_ids = {
        _period_id(day_number, length)
        for day_number in day_numbers
        for length in _PERIOD_DAYS
    }
    unaffected_ids = set(map(int, boundary_table.listed_partitions())) - affected_ids
    with ExitStack() as cache_stack:
        levels = []
        for child_length, length in pairwise((None, *_PERIOD_DAYS)):
            if child_length:
                child_ids = (
                    period
                    for period in unaffected_ids
                    if _period_id(period // 2, child_length) == period
                )
                sibling_ids = [
                    period
                    for period in child_ids
                    if _period_id(period // 2, length) in affected_ids
                ]
                updated_boundaries = levels[-1].filter(~F.col("settled")).drop("period")
                episodes = updated_boundaries.unionByName(
                    boundary_table.read_partitions(sibling_ids, like=episodes)
                )
            with_period = episodes.withColumn(
                "period", _period_id(time_bucket_index("started_at", DAY), length)
            )
            levels.append(
                cache_stack.enter_context(
                    cached(merge_episodes_by_period(with_period, "period"))
                )
            )
        all_episodes = union_all(levels)
        is_final = F.col("settled") | (F.col("period") == _PERIOD_DAYS[-1])
        overwrite_partitions(
            batch,
            alerts_table,
            episodes_to_alerts(all_episodes.filter(is_final), "period"),
            affected_ids,
        )
        overwrite_partitions(
            batch, boundary_table, all_episodes.filter(~is_final), affected_ids
        )


def track_meter_gaps(lake: Lake, longer_than: timedelta = 30 * MINUTE) -> None:
    """Maintain each meter's reporting gaps; buffered readings that arrive late can retract them.

    The output table doubles as the state, so no readings are stored. It includes the unbounded gaps
    before each meter's first message and after its last, so a new message can only shrink, split or
    remove an existing gap.
    """
    table = lake.derived(METER_GAPS)

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            points_to_intervals(batch.rows, ["device_id"], longer_than).drop("points")
        ) as active_intervals:
            partitions = get_span_partitions(
                collect_dates(active_intervals, "started_at", "ended_at")
            )
            template_df = _find_gaps(active_intervals, longer_than)
            merge_into_partitions(
                batch,
                table,
                partitions,
                lambda gaps: _trim_gaps(gaps, active_intervals, longer_than),
                like=template_df,
            )

    messages = make_stream_reader(lake, table)("electricity").filter(
        all_not_null("device_id") & is_valid_timestamp()
    )
    process_available_batches(
        messages.select("device_id", "timestamp"), table, process_batch
    )


def meter_gaps(lake: Lake) -> DataFrame:
    """Return the stored gaps between consecutive meter messages, excluding unbounded gaps."""
    return lake.derived(METER_GAPS).read().filter(all_not_null("gap_start", "gap_end"))


def _trim_gaps(
    gaps: DataFrame, active_intervals: DataFrame, longer_than: timedelta
) -> DataFrame:
    """Subtract ``active_intervals`` from ``gaps``.

    Time between existing gaps is treated as active, since no new gap can appear there.
    """
    meters = active_intervals.select("device_id").distinct()
    next_gap_start = F.lead("gap_start").over(
        Window.partitionBy("device_id").orderBy("gap_start")
    )
    between_gaps = (
        null_safe_join(gaps, meters, ["device_id"], "left_semi")
        .select(
            "device_id",
            F.col("gap_end").alias("started_at"),
            next_gap_start.alias("ended_at"),
        )
        .filter(all_not_null("started_at"))
    )
    unchanged = null_safe_join(gaps, meters, ["device_id"], "left_anti")
    return unchanged.unionByName(
        _find_gaps(between_gaps.unionByName(active_intervals), longer_than)
    )


def _find_gaps(active_intervals: DataFrame, longer_than: timedelta) -> DataFrame:
    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("gap_start"), end.alias("gap_end"))

    previous_end = F.lag("ended_at").over(
        Window.partitionBy("device_id").orderBy("started_at")
    )
    gap_before = make_gap(F.col("previous"), F.col("started_at"))
    gap_after = make_gap(F.col("ended_at"), F.col("next_at"))
    adjacent_gaps = F.when(all_not_null("previous"), F.array(gap_after)).otherwise(
        F.array(gap_before, gap_after)
    )
    return (
        merge_intervals(active_intervals, ["device_id"], longer_than)
        .withColumn("previous", previous_end)
        .select("device_id", F.inline(adjacent_gaps))
        .withColumn("gap_s", elapsed("gap_start", "gap_end", SECOND))
    )


def track_motion_sessions(lake: Lake, max_gap: timedelta = 10 * MINUTE) -> None:
    """Sessionize each room's motion triggers, grouping consecutive triggers within ``max_gap``.

    Triggers are deduplicated against a journal, and new ones are merged into the stored sessions.
    """
    table = lake.derived(MOTION_SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        triggers = get_motion_triggers(batch.rows).withColumn(
            "hour", time_bucket_index("timestamp", HOUR)
        )
        with recorded(batch, triggers, ROOM_KEYS) as affected:
            first_seen = affected.entries.groupBy(*ROOM_KEYS, "timestamp").agg(
                F.min("batch").alias("first")
            )
            new_sessions = (
                points_to_intervals(
                    first_seen.filter(F.col("first") == batch.number),
                    ROOM_KEYS,
                    max_gap,
                )
                .withColumnRenamed("points", "triggers")
                .withColumn("changed_by", F.lit(None).cast("long"))
            )
            rooms = affected.cells.select(*ROOM_KEYS).distinct()

            def merge_new_sessions(existing: DataFrame) -> DataFrame:
                sessions = null_safe_join(
                    existing, rooms, ROOM_KEYS, "left_semi"
                ).unionByName(new_sessions)
                unchanged = null_safe_join(existing, rooms, ROOM_KEYS, "left_anti")
                return unchanged.unionByName(
                    _merge_sessions(sessions, max_gap, batch.number)
                )

            time_bounds = (
                F.col("timestamp") + F.lit(sign * max_gap) for sign in (-1, 1)
            )
            merge_into_partitions(
                batch,
                table,
                get_span_partitions(collect_dates(triggers, *time_bounds)),
                merge_new_sessions,
                like=new_sessions,
            )

    process_available_batches(
        make_stream_reader(lake, table)("motion_sensor").select(
            *ROOM_KEYS, "timestamp", "occupancy"
        ),
        table,
        process_batch,
    )


def read_motion_sessions(lake: Lake) -> DataFrame:
    """Return the stored sessions with their first and last trigger times and trigger counts."""
    return lake.derived(MOTION_SESSIONS).read().drop("changed_by")


def _merge_sessions(
    sessions: DataFrame, max_gap: timedelta, batch_id: int
) -> DataFrame:
    """Merge stored sessions with new ones, which are identified by a null ``changed_by``.

    Each session records the last batch that added to it, so a replayed batch is not counted twice.
    """
    is_new = F.isnull("changed_by")
    triggers = F.col("triggers")
    aggregations = {
        "had": (F.sum, F.when(is_new, 0).otherwise(triggers)),
        "new": (F.sum, F.when(is_new, triggers).otherwise(0)),
        "changed_by": (F.max, F.col("changed_by")),
    }
    has_new_triggers = (F.col("new") > 0) & ~F.col("changed_by").eqNullSafe(batch_id)
    return merge_intervals(sessions, ROOM_KEYS, max_gap, aggregations).select(
        *ROOM_KEYS,
        "started_at",
        "ended_at",
        (F.col("had") + F.when(has_new_triggers, F.col("new")).otherwise(0)).alias(
            "triggers"
        ),
        F.when(has_new_triggers, batch_id)
        .otherwise(F.col("changed_by"))
        .alias("changed_by"),
    )
