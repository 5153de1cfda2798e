"""Operators on time spans: rows representing the half-open interval [``since``, ``until``).

Unlike a plain range join, these operators never pair a span with every row of its key.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    time_bucket_index,
    time_bucket_start,
)
from hearthwatt.operators.relations import (
    Measures,
    measure_aggregates,
    measure_values,
    union_all,
)
from hearthwatt.operators.sequences import (
    BLOCK,
    time_block,
    with_next,
    with_running_aggregates,
)

# Cell (time bucket) sizes for aggregate_within. Each divides the next, with a ratio of at most
# 1000, except for the last size, which exceeds any date range.
CELL_SIZES = (
    MICROSECOND,
    SECOND / 1000,
    SECOND / 4,
    MINUTE,
    4 * HOUR,
    30 * DAY,
    6_000_000 * DAY,
)


def _micros(time_col: str) -> Column:
    return time_bucket_index(time_col, MICROSECOND)


def reports_to_spans(
    reports: DataFrame, keys: Sequence[str], max_duration: timedelta
) -> DataFrame:
    """Convert each report to a span ending at its key's next report, capped at ``max_duration``.

    ``timestamp`` must be unique within a key and is renamed to ``since``.
    """
    until = F.least("next_timestamp", F.col("timestamp") + F.lit(max_duration))
    spans = with_next(reports, keys, within=max_duration).withColumn("until", until)
    return spans.drop("next_timestamp").withColumnRenamed("timestamp", "since")


def split(spans: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Split non-empty spans at time bucket boundaries, such as midnight for daily buckets."""
    last_instant = F.col("until") - F.lit(MICROSECOND)
    buckets = F.sequence(
        time_bucket_index("since", bucket_size),
        time_bucket_index(last_instant, bucket_size),
    )
    bounds = {
        "since": F.greatest("since", time_bucket_start("_step", bucket_size)),
        "until": F.least("until", time_bucket_start(F.col("_step") + 1, bucket_size)),
    }
    return (
        spans.withColumn("_step", F.explode(buckets)).withColumns(bounds).drop("_step")
    )


def flatten(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping spans that cover the same time per key as ``spans``."""
    preceding_window = (
        Window.partitionBy(*keys, time_block("since"))
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        split(spans.select(*keys, "since", "until"), BLOCK)
        .withColumn("since", F.greatest("since", F.max("until").over(preceding_window)))
        .filter(F.col("since") < F.col("until"))
    )


def compute_state_durations(
    spans: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    states: Mapping[str, Column],
) -> DataFrame:
    """Split distinct ``spans`` by block and add each segment's microseconds in each state.

    One time-ordered pass accumulates each state's duration, which is differenced between segment
    endpoints. Durations are integers, so a state that does not overlap a segment gets exactly 0.

    Args:
        timeline: spans that do not overlap within a key.
        states: output column name -> condition on ``timeline`` rows.
    """
    segments = split(spans, BLOCK).withColumn("_piece_block", time_block("since"))
    combined_df = union_all([segments, _split_state_periods(timeline, keys, states)])
    return _accumulate_state_durations(combined_df, spans.columns, keys, list(states))


def reports_to_state_durations(
    reports: DataFrame,
    sender_keys: Sequence[str],
    max_duration: timedelta,
    timeline: DataFrame,
    keys: Sequence[str],
    states: Mapping[str, Column],
) -> DataFrame:
    """Combine per-sender :func:`reports_to_spans` and :func:`compute_state_durations`.

    Needs only one shuffle: each report is replicated to every block it could overlap and clipped
    to that block's bounds. ``sender_keys`` must include ``keys``.
    """
    time_col = F.col("timestamp")
    block = F.col("_piece_block")
    expires_at = time_col + F.lit(max_duration)
    blocks = F.sequence(
        time_block(time_col), time_block(expires_at - F.lit(MICROSECOND))
    )
    replicated_reports = reports.withColumn("_piece_block", F.explode(blocks))
    next_time = F.lead(time_col).over(
        Window.partitionBy(block, *sender_keys).orderBy(time_col)
    )
    bounds = {
        "since": F.greatest(time_col, time_bucket_start(block, BLOCK)),
        "until": F.least(next_time, expires_at, time_bucket_start(block + 1, BLOCK)),
    }
    combined_df = (
        union_all([replicated_reports, _split_state_periods(timeline, keys, states)])
        .repartition(block, *keys)
        .withColumns(bounds)
        .filter(F.col("since") < F.col("until"))
    )
    segment_cols = [*reports.drop("timestamp").columns, *bounds]
    return _accumulate_state_durations(combined_df, segment_cols, keys, list(states))


def _split_state_periods(
    timeline: DataFrame, keys: Sequence[str], states: Mapping[str, Column]
) -> DataFrame:
    return split(timeline, BLOCK).select(
        *keys,
        time_block("since").alias("_piece_block"),
        _micros("since").alias("_begins"),
        *(
            F.when(condition, _micros("until")).alias(f"_end_{name}")
            for name, condition in states.items()
        ),
    )


def _accumulate_state_durations(
    combined_df: DataFrame,
    segment_cols: Sequence[str],
    keys: Sequence[str],
    states: Sequence[str],
) -> DataFrame:
    """Compute state durations for segments unioned with :func:`_split_state_periods` output."""

    def make_event(time_us: Column, sign: int | None) -> Column:
        return F.struct(time_us.alias("_at"), F.lit(sign).cast("int").alias("_sign"))

    endpoints = F.array(
        make_event(_micros("since"), -1), make_event(_micros("until"), 1)
    )
    events = F.when(F.isnull("_begins"), endpoints).otherwise(
        F.array(make_event(F.col("_begins"), None))
    )
    running_window = (
        Window.partitionBy("_piece_block", *keys)
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def cumulative_duration(end: Column) -> Column:
        started_duration = F.coalesce(
            F.sum(end - F.col("_at")).over(running_window), F.lit(0)
        )
        remaining_duration = F.greatest(
            F.max(end).over(running_window) - F.col("_at"), F.lit(0)
        )
        return started_duration - remaining_duration

    return (
        combined_df.select("*", F.inline(events))
        .withColumns(
            {name: cumulative_duration(F.col(f"_end_{name}")) for name in states}
        )
        .filter(F.col("_sign").isNotNull())
        .groupBy(*segment_cols, "_piece_block")
        .agg(*(F.sum(F.col("_sign") * F.col(name)).alias(name) for name in states))
        .drop("_piece_block")
    )


def count_within(spans: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the key's ``points`` in each distinct span, and add the earliest time as ``first_at``.

    Differences a reverse cumulative count between the span's endpoints, which is cheaper than
    :func:`aggregate_within`. Each row of ``points`` has a ``timestamp`` and is weighted by its
    ``count`` column.
    """
    time_col = F.col("timestamp")
    sign = F.col("_sign")
    endpoints = F.array(
        F.struct(F.col("since").alias("timestamp"), F.lit(1).alias("_sign")),
        F.struct(F.col("until").alias("timestamp"), F.lit(-1).alias("_sign")),
    )
    reverse_measures = {
        "_to_come": (F.sum, F.coalesce("count", F.lit(0))),
        "_next": (F.min, F.when(sign.isNull(), time_col)),
    }
    combined_df = union_all(
        [
            spans.select("*", F.inline(endpoints)),
            points.select(*keys, time_col, "count"),
        ]
    )
    reversed_df = combined_df.withColumn("_backwards", -_micros("timestamp"))
    return (
        with_running_aggregates(
            reversed_df,
            keys,
            reverse_measures,
            order="_backwards",
            block=-time_block(time_col),
        )
        .filter(sign.isNotNull())
        .groupBy(*spans.columns)
        .agg(
            F.sum(sign * F.col("_to_come")).alias("points"),
            F.min(F.when(F.col("_next") < F.col("until"), F.col("_next"))).alias(
                "first_at"
            ),
        )
    )


def aggregate_within(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    *,
    by: Sequence[str] = (),
    grain: timedelta = MICROSECOND,
    longest: timedelta = timedelta.max,
) -> DataFrame:
    """For each distinct span, aggregate its key's points whose ``timestamp`` falls within it.

    Points are pre-aggregated into hierarchical time buckets (cells), and each span is decomposed
    into the largest cells that fit. A span therefore joins a bounded number of rows, regardless of
    its length or overlap with other spans. Spans without points are kept with null measures.

    Args:
        by: additional grouping columns from ``points``.
        grain: granularity that all span bounds are aligned to; smaller cells are skipped.
        longest: upper bound on span duration; larger cells are skipped.
    """
    levels = [
        (size // MICROSECOND, parent_size // MICROSECOND)
        for size, parent_size in pairwise(CELL_SIZES)
        if grain % parent_size and size <= longest
    ]

    def floor_to(time_us: Column, size: int) -> Column:
        return time_us - F.pmod(time_us, F.lit(size))

    def cell_join_keys(time_us: Column, size: int, parent_size: int) -> list[Column]:
        return [
            floor_to(time_us, parent_size).alias("_outer"),
            F.lit(size).cast("long").alias("_size"),
        ]

    time_us = F.col("_at")
    point_cells = [
        F.struct(*cell_join_keys(time_us, s, p), floor_to(time_us, s).alias("_cell"))
        for s, p in levels
    ]
    finest_cell = floor_to(_micros("timestamp"), levels[0][0]).alias("_at")
    cells = (
        points.select(*keys, *by, *measure_values(measures), finest_cell)
        .groupBy(*keys, *by, "_at")
        .agg(*measure_aggregates(measures))
        .select("*", F.inline(F.array(*point_cells)))
        .groupBy(*keys, *by, "_outer", "_size", "_cell")
        .agg(*measure_aggregates(measures))
    )

    def is_covered(start: Column, size: Column | int) -> Column:
        return (F.col("_from") <= start) & (start + size <= F.col("_to"))

    # Use a cell if the span covers it but not its parent, which must then contain an endpoint.
    boundary_keys = [
        F.when(
            ~is_covered(floor_to(endpoint, parent_size), parent_size),
            F.struct(*cell_join_keys(endpoint, size, parent_size)),
        )
        for size, parent_size in levels
        for endpoint in (F.col("_from"), F.col("_to") - 1)
    ]
    lookups = spans.withColumns(
        {"_from": _micros("since"), "_to": _micros("until")}
    ).select("*", F.inline(F.array_distinct(F.array_compact(F.array(*boundary_keys)))))

    right_keys = {key: f"_cell_{key}" for key in ("_outer", "_size", *keys)}
    join_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    join_conditions.append(is_covered(F.col("_cell"), F.col("_size")))
    return (
        lookups.join(cells.withColumnsRenamed(right_keys), join_conditions, "left")
        .groupBy(*spans.columns, *by)
        .agg(*measure_aggregates(measures))
    )
