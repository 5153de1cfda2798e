"""Property-based tests for the daily and per-minute tables."""

import math
from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hearthwatt.plans.daily import power_by_area_and_date
from hearthwatt.plans.minutes import power_and_activity_by_minute
from tests.compare import collect_rows
from tests.small_tables import reading, source

# Each example runs a Spark job, so use a few large examples and disable shrinking.
property_test_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
timestamps = st.none() | st.datetimes(
    datetime(2024, 3, 30, 23, 50), datetime(2024, 3, 31, 2, 10)
)
areas = st.sampled_from([None, "hall", "Hall"])
power_values = st.none() | st.floats(-1e9, 1e9) | st.floats(229.99, 230.01)
readings = st.lists(
    st.builds(reading, timestamps, areas, power_values), min_size=40, max_size=120
)
activity_samples = st.lists(
    st.fixed_dictionaries(
        {"TIMESTAMP": timestamps, "RAW_INTENSITY": st.none() | st.integers(-1, 255)}
    ),
    min_size=10,
)


@property_test_settings
@given(rows=readings, partitions=st.integers(1, 5))
def test_daily_quantiles_are_ordered_observed_values(spark, rows, partitions):
    groups = defaultdict(list)
    for row in rows:
        groups[row["timestamp"] and row["timestamp"].date(), row["area"]].append(
            row["power"]
        )
    daily_df = power_by_area_and_date(
        source(spark, "electricity", rows).repartition(partitions)
    )
    for day, area, minimum, mean, maximum, p95, p50, p05 in collect_rows(daily_df):
        if values := sorted(
            power for power in groups.pop((day, area)) if power is not None
        ):
            assert values[0] == minimum <= p05 <= p50 <= p95 <= maximum == values[-1]
            assert {p05, p95} <= set(values) and p50 == values[len(values) // 2]
            assert mean == pytest.approx(math.fsum(values) / len(values), abs=1e-5)
        else:
            assert {minimum, mean, maximum, p95, p50, p05} == {None}
    assert not groups


@property_test_settings
@given(electricity=readings, activity=activity_samples)
def test_output_minutes_are_union_of_input_minutes(spark, electricity, activity):
    input_times = [
        [row["timestamp"] for row in electricity],
        [row["TIMESTAMP"] for row in activity],
    ]
    expected_minutes = {
        time.replace(second=0, microsecond=0)
        for times in input_times
        for time in times
        if time
    }
    minutes_df = power_and_activity_by_minute(
        source(spark, "electricity", electricity), source(spark, "activity", activity)
    )
    actual_minutes = [minute for minute, *_ in collect_rows(minutes_df)]
    assert sorted(filter(None, actual_minutes)) == sorted(expected_minutes)
    assert actual_minutes.count(None) == sum(None in times for times in input_times)
