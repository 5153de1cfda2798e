"""Test the daily and minute tables against manually computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR
from hearthwatt.plans.daily import power_by_area_and_date
from hearthwatt.plans.minutes import order_by_minute, power_and_activity_by_minute
from hearthwatt.sources.columns import ColumnError
from tests.compare import assert_rows, collect_rows
from tests.small_tables import (
    ACTIVITY_ROWS,
    EXPECTED_DAILY_ROWS,
    ELECTRICITY_ROWS,
    JAN_1,
    EXPECTED_MINUTE_ROWS,
    at,
    create_df,
    reading,
    source,
)


@pytest.fixture
def electricity(spark):
    return source(spark, "electricity", ELECTRICITY_ROWS)


@pytest.fixture
def activity(spark):
    return source(spark, "activity", ACTIVITY_ROWS)


def with_utc_timestamp(df):
    return df.withColumn(
        "timestamp", F.concat("timestamp", F.lit("Z")).cast("timestamp")
    )


def test_daily_table(electricity):
    daily_df = power_by_area_and_date(electricity)
    assert daily_df.columns == [
        "timestamp",
        "area",
        "min",
        "mean",
        "max",
        "p95",
        "p50",
        "p05",
    ]
    assert_rows(daily_df, EXPECTED_DAILY_ROWS)


def test_minute_table_is_sorted_and_does_not_join_null_minutes(electricity, activity):
    minutes_df = order_by_minute(power_and_activity_by_minute(electricity, activity))
    assert_rows(minutes_df, EXPECTED_MINUTE_ROWS)
    assert [row[0] for row in collect_rows(minutes_df)] == [
        row[0] for row in EXPECTED_MINUTE_ROWS
    ]


def test_tz_aware_timestamps_are_bucketed_in_utc_and_stay_tz_aware(
    electricity, activity
):
    assert_rows(
        power_by_area_and_date(with_utc_timestamp(electricity)), EXPECTED_DAILY_ROWS
    )
    expected = [
        (minute and minute.replace(tzinfo=UTC), *means)
        for minute, *means in EXPECTED_MINUTE_ROWS
    ]
    assert_rows(
        power_and_activity_by_minute(
            with_utc_timestamp(electricity), with_utc_timestamp(activity)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("day", "hours"), [(date(2024, 3, 10), 23), (date(2024, 11, 3), 25)]
)
def test_local_days_follow_daylight_saving(spark, day, hours):
    midnight = datetime.combine(day, datetime.min.time())
    hourly_rows = [reading(midnight + n * HOUR, "hall", n) for n in range(-24, 48)]
    daily_df = power_by_area_and_date(
        source(spark, "electricity", hourly_rows), "America/New_York"
    )
    transition_row = daily_df.filter(F.col("timestamp") == day).first()
    assert transition_row["max"] - transition_row["min"] + 1 == hours


@pytest.mark.parametrize(("kind", "number"), [("int", int), ("decimal(8,2)", Decimal)])
def test_min_and_max_preserve_input_type(spark, kind, number):
    rows = [(at("10:00"), "hall", number(n)) for n in (1, 2)]
    readings_df = create_df(
        spark, f"timestamp timestamp_ntz, area string, power {kind}", rows
    )
    expected = (JAN_1, "hall", number(1), 1.5, number(2), 2.0, 2.0, 1.0)
    assert_rows(power_by_area_and_date(readings_df), [expected])


def test_invalid_columns_raise_descriptive_errors(electricity, activity):
    with pytest.raises(ColumnError, match="electricity has no column area"):
        power_by_area_and_date(electricity.drop("area"))
    with pytest.raises(ColumnError, match="electricity.power is string"):
        power_by_area_and_date(electricity.withColumn("power", F.lit("5")))
    with pytest.raises(ColumnError, match="activity.TIMESTAMP is int"):
        power_and_activity_by_minute(
            electricity, activity.withColumn("TIMESTAMP", F.lit(17))
        )
    with pytest.raises(ColumnError, match="only one"):
        power_and_activity_by_minute(with_utc_timestamp(electricity), activity)
