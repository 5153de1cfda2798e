"""Test the time-bucketed operators against plain Python loops over each key's full history."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    micros_between,
)
from hearthwatt.operators.asof import asof_join
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.sequences import (
    with_next,
    with_previous,
    with_running_aggregates,
)
from hearthwatt.operators.smoothing import with_smoothed
from hearthwatt.operators.spans import (
    aggregate_within,
    count_within,
    flatten,
    reports_to_spans,
    split,
    compute_state_durations,
)
from hearthwatt.operators.stretches import merge_intervals, points_to_intervals
from tests.compare import assert_rows, collect_rows
from tests.small_tables import JAN_2, JAN_3, at, create_df

POINTS_SCHEMA = "k int, timestamp timestamp_ntz, v int"
SPANS_SCHEMA = "k int, since timestamp_ntz, until timestamp_ntz"
STEPS = [
    MICROSECOND,
    10 * SECOND - MICROSECOND,
    *[5 * MINUTE] * 6,
    HOUR,
    7 * HOUR,
    40 * DAY,
]


def generate_time_series(seed: int, length: int = 150) -> dict[int | None, list[tuple]]:
    """Generate time-ordered rows per key, with gaps from one microsecond to many time buckets."""
    rng = random.Random(seed)
    series = defaultdict(list)
    for key in (1, 2, None):
        ts = datetime(2024, 3, 30, 23)
        for _ in range(length):
            series[key].append((key, ts, rng.choice([0, 0, 0, 1, 7, None])))
            ts += rng.choice(STEPS)
    return series


def create_shuffled_df(spark, series: dict, schema: str = POINTS_SCHEMA):
    rows = [row for history in series.values() for row in history]
    random.Random(0).shuffle(rows)
    return create_df(spark, schema, rows)


@pytest.mark.parametrize("within", [None, 5 * MINUTE, 7 * HOUR])
def test_lag_and_lead_cross_bucket_boundaries(spark, within):
    def append_neighbour(row: tuple, neighbour: tuple | None) -> tuple:
        in_range = neighbour and (
            within is None or abs(row[1] - neighbour[1]) <= within
        )
        return *row, *(neighbour[1:] if in_range else (None, None))

    series = generate_time_series(1)
    expected_lag = [
        append_neighbour(b, a)
        for history in series.values()
        for a, b in pairwise([None, *history])
    ]
    expected_lead = [
        append_neighbour(a, b)
        for history in series.values()
        for a, b in pairwise([*history, None])
    ]
    assert_rows(
        with_previous(create_shuffled_df(spark, series), ["k"], ["v"], within=within),
        expected_lag,
    )
    assert_rows(
        with_next(create_shuffled_df(spark, series), ["k"], ["v"], within=within),
        expected_lead,
    )


def test_running_aggregates_include_tied_timestamps(spark):
    series = {
        key: history + history[::7] for key, history in generate_time_series(2).items()
    }
    expected = []
    for history in series.values():
        for row in history:
            values = [v for _, ts, v in history if ts <= row[1] and v is not None]
            expected.append(
                (*row, sum(values) if values else None, max(values, default=None))
            )
    measures = {"total": (F.sum, F.col("v")), "record": (F.max, F.col("v"))}
    assert_rows(
        with_running_aggregates(create_shuffled_df(spark, series), ["k"], measures),
        expected,
    )


@pytest.mark.parametrize(
    ("same", "max_gap"), [(["v"], None), ([], 5 * MINUTE), (["v"], 7 * HOUR)]
)
def test_runs_split_on_value_change_or_gap(spark, same, max_gap):
    series, expected = generate_time_series(3), []
    for key, history in series.items():
        runs = [[history[0]]]
        for a, b in pairwise(history):
            if (same and a[2] != b[2]) or (max_gap and b[1] - a[1] > max_gap):
                runs.append([])
            runs[-1].append(b)
        for run, next_run in pairwise([*runs, [(None, None)]]):
            value = [run[0][2]] if same else []
            expected.append(
                (key, *value, run[0][1], run[-1][1], next_run[0][1], len(run))
            )
    measures = {"n": (F.sum, F.lit(1))}
    runs_df = find_runs(
        create_shuffled_df(spark, series),
        ["k"],
        same=same,
        max_gap=max_gap,
        measures=measures,
    )
    assert_rows(runs_df, expected)


@pytest.mark.parametrize("max_gap", [10 * SECOND, 5 * MINUTE, 7 * HOUR])
def test_incremental_interval_merge_matches_runs_over_full_history(spark, max_gap):
    series = generate_time_series(12)
    measures = {"points": (F.sum, F.col("points"))}
    initial_df, late_df = (
        points_to_intervals(
            create_shuffled_df(spark, {k: rows[n::2] for k, rows in series.items()}),
            ["k"],
            max_gap,
        )
        for n in (0, 1)
    )
    existing_df = merge_intervals(initial_df, ["k"], max_gap, measures).drop("next_at")
    runs_df = find_runs(
        create_shuffled_df(spark, series),
        ["k"],
        max_gap=max_gap,
        measures={"points": (F.sum, F.lit(1))},
    )
    merged_df = merge_intervals(
        existing_df.unionByName(late_df), ["k"], max_gap, measures
    )
    assert_rows(merged_df.select(*runs_df.columns), collect_rows(runs_df))


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("tolerance", [None, timedelta(0), 5 * MINUTE, 7 * HOUR])
def test_asof_join(spark, tolerance, forward):
    left = generate_time_series(4)
    left[1] += [(1, None, 0), left[1][5]]
    right = {key: rows[2:140:3] + [(key, rows[2][1], 9)] for key, rows in left.items()}
    expected = []
    for key, rows in left.items():
        for _, left_ts, _ in rows:
            candidates = [
                (-distance, v is not None, v, right_ts)
                for _, right_ts, v in (right[key] if key and left_ts else [])
                if (distance := right_ts - left_ts if forward else left_ts - right_ts)
                >= timedelta(0)
                and (tolerance is None or distance <= tolerance)
            ]
            *_, value, matched_at = max(candidates, default=(None, None))
            expected.append((key, left_ts, matched_at, value))
    join_inputs = create_shuffled_df(spark, left).drop("v"), create_shuffled_df(
        spark, right
    )
    assert_rows(
        asof_join(*join_inputs, ["k"], tolerance=tolerance, forward=forward), expected
    )


def test_spans_end_at_next_report_or_max_duration(spark):
    reports_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(1, at("10:55"), 1), (1, at("11:05"), 2), (1, at("12:00"), 3)],
    )
    assert_rows(
        reports_to_spans(reports_df, ["k"], 15 * MINUTE).select("v", "until"),
        [(1, at("11:05")), (2, at("11:20")), (3, at("12:15"))],
    )


def test_split_produces_no_empty_spans(spark):
    boundaries = [at("23:00"), at("00:00", JAN_2), at("00:00", JAN_3)]
    segments_df = split(
        create_df(spark, SPANS_SCHEMA, [(1, boundaries[0], boundaries[-1])]), DAY
    )
    assert_rows(segments_df, [(1, *segment) for segment in pairwise(boundaries)])


def generate_overlapping_spans(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    starts = [at("00:00") + n * MINUTE for n in rng.sample(range(3000), count)]
    return [
        (1, start, start + rng.choice([1, 10, 60, 200]) * MINUTE) for start in starts
    ]


def get_covered_minutes(spans: list[tuple]) -> set[datetime]:
    return {
        start + n * MINUTE
        for _, start, end in spans
        for n in range((end - start) // MINUTE)
    }


def test_flatten_does_not_double_count_overlaps(spark):
    spans = generate_overlapping_spans(5, 40)
    flattened_df = flatten(create_df(spark, SPANS_SCHEMA, spans * 2), ["k"])
    expected = len(get_covered_minutes(spans)) * MINUTE // MICROSECOND
    assert_rows(
        flattened_df.agg(F.sum(micros_between("since", "until"))), [(expected,)]
    )


def test_computes_state_durations_per_span(spark):
    spans = generate_overlapping_spans(6, 60)
    change_times = sorted(start for _, start, _ in generate_overlapping_spans(7, 90))
    timeline = [
        (1, a, b, n % 3 == 1)
        for n, (a, b) in enumerate(pairwise(change_times))
        if n % 3
    ]
    state_minutes = [
        get_covered_minutes([row[:3] for row in timeline if row[3] is on])
        for on in (True, False)
    ]
    durations_df = compute_state_durations(
        create_df(spark, SPANS_SCHEMA, spans).withColumn("id", F.col("since")),
        create_df(spark, f"{SPANS_SCHEMA}, lit boolean", timeline),
        ["k"],
        {"on": F.col("lit"), "off": ~F.col("lit")},
    )
    expected = [
        (
            span[1],
            *(
                len(get_covered_minutes([span]) & minutes) * MINUTE // MICROSECOND
                for minutes in state_minutes
            ),
        )
        for span in spans
    ]
    assert_rows(durations_df.groupBy("id").sum("on", "off"), expected)


@pytest.mark.parametrize("longest", [timedelta.max, 20 * MINUTE])
def test_aggregates_within_spans_of_any_length(spark, longest):
    series = generate_time_series(8)
    rng = random.Random(9)
    spans = {(3, at("00:00"), at("00:01"))}
    for key in (1, 2):
        timestamps = [
            ts + rng.choice([0, 0, 1]) * MICROSECOND for _, ts, _ in series[key]
        ]
        for i, start in enumerate(timestamps):
            end = timestamps[min(i + rng.choice([0, 1, 2, 5, 60]), len(timestamps) - 1)]
            if start <= end and end - start <= longest:
                spans.add((key, start, end))
    expected = []
    for key, start, end in spans:
        matches = [ts for _, ts, _ in series[key] if start <= ts < end]
        expected.append(
            (key, start, end, len(matches) or None, min(matches, default=None))
        )
    measures = {"n": (F.sum, F.lit(1)), "first": (F.min, F.col("timestamp"))}
    spans_df = create_df(spark, SPANS_SCHEMA, spans)
    points_df = create_shuffled_df(spark, series)
    assert_rows(
        aggregate_within(spans_df, points_df, ["k"], measures, longest=longest),
        expected,
    )
    expected_weighted = [
        (*span, 2 * (count or 0), first_ts) for *span, count, first_ts in expected
    ]
    assert_rows(
        count_within(spans_df, points_df.withColumn("count", F.lit(2)), ["k"]),
        expected_weighted,
    )


@pytest.mark.parametrize("half_life", [20 * SECOND, 30 * MINUTE, 30 * DAY])
def test_smoothing_matches_ewma_recurrence(spark, half_life):
    rng, series, expected = random.Random(10), {}, []
    for key in (1, 2):
        # The extreme initial value still affects the average after hundreds of half-lives.
        values = [
            1e250 if key == 2 else 5.0,
            *(rng.uniform(1, 3000) for _ in range(149)),
        ]
        timestamps = [ts for _, ts, _ in generate_time_series(11)[key]]
        series[key] = [(key, *pair) for pair in zip(timestamps, values, strict=True)]
        level, previous_ts = values[0], timestamps[0]
        for _, ts, value in series[key]:
            decay = 0.5 ** ((ts - previous_ts) / half_life)
            level = decay * level + (1 - decay) * value
            previous_ts = ts
            expected.append((key, ts, value, level))
    df = create_shuffled_df(spark, series, "k int, timestamp timestamp_ntz, v double")
    assert_rows(with_smoothed(df, ["k"], "v", half_life, "level"), expected)
