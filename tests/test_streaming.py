"""Test that streaming jobs apply late-arriving rows and replay batches idempotently.

Each job call starts a new streaming query, so the tests also cover stopping and resuming.
"""

from dataclasses import replace

import pytest

from hearthwatt import Lake
from hearthwatt.functions.clock import DAY, HOUR
from hearthwatt.jobs import repair, upserts
from hearthwatt.jobs.build import DAILY_POWER, MINUTES
from hearthwatt.jobs.checks import CheckFailed
from hearthwatt.jobs.device_history import DEVICE_HISTORY
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.streaming import episodes, live
from hearthwatt.streaming.refresh import refresh_daily, refresh_minute
from hearthwatt.streaming.runner import start_over
from tests.compare import assert_rows
from tests.crashes import crashing
from tests.small_tables import (
    ACTIVITY_ROWS,
    EXPECTED_DAILY_ROWS,
    ELECTRICITY_ROWS,
    JAN_1,
    JAN_2,
    JAN_3,
    EXPECTED_MINUTE_ROWS,
    at,
    data_files,
    write_source_file,
    reading,
)


def run_with_batch_replay(job, lake: Lake, crash_after: str) -> None:
    """Crash ``job`` after a batch is written but before it commits, then rerun to replay it."""
    with crashing(ParquetTable, crash_after, after=True):
        job(lake)
    job(lake)


def write_power_readings(lake: Lake, *readings: tuple) -> None:
    write_source_file(
        lake, "electricity", [reading(ts, "hall", power) for ts, power in readings]
    )


def write_motion_events(lake: Lake, *timestamps) -> None:
    event = {"home_id": 1, "area": "hall", "occupancy": True}
    write_source_file(
        lake, "motion_sensor", [event | {"timestamp": ts} for ts in timestamps]
    )


def test_late_rows_update_only_affected_daily_partitions(lake):
    table = lake.derived(DAILY_POWER)
    write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    assert refresh_daily(lake).row_count == len(EXPECTED_DAILY_ROWS)
    jan_2_files = {
        path for path in data_files(table.location.uri) if str(JAN_2) in str(path)
    }

    late_rows = [reading(at("10:00:10"), "kitchen", 100), reading(None, "kitchen", 9)]
    write_source_file(lake, "electricity", late_rows)
    run_with_batch_replay(refresh_daily, lake, "replace_partitions")
    corrected_rows = [
        (JAN_1, "kitchen", 10.0, 40.0, 100.0, 100.0, 30.0, 10.0),
        (None, "kitchen", 7.0, 8.0, 9.0, 9.0, 9.0, 7.0),
    ]
    assert_rows(table.read(), [*corrected_rows, *EXPECTED_DAILY_ROWS[1:-1]])

    files_before = data_files(table.location.uri)
    refresh_daily(lake)
    assert jan_2_files < files_before == data_files(table.location.uri)


def test_minute_table_refreshes_when_either_source_changes(lake):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS[::2])
    write_source_file(lake, "activity", ACTIVITY_ROWS[::2])
    refresh_minute(lake)
    write_source_file(lake, "activity", ACTIVITY_ROWS[1::2])
    refresh_minute(lake)
    write_source_file(lake, "electricity", ELECTRICITY_ROWS[1::2])
    run_with_batch_replay(refresh_minute, lake, "replace_partitions")
    assert_rows(lake.derived(MINUTES).read(), EXPECTED_MINUTE_ROWS)


def test_refresh_from_empty_source_fails_quality_check(lake):
    write_source_file(lake, "electricity", [])
    with pytest.raises(CheckFailed):
        refresh_daily(lake)


def test_refresh_does_not_restore_rows_removed_by_resync(lake):
    write_source_file(
        lake, "electricity", [reading(at("08:00"), "wrong", 1)], file="first"
    )
    refresh_daily(lake)
    write_source_file(
        lake, "electricity", [reading(at("08:00"), "hall", 1)], file="first"
    )
    repair.resync(lake, DAILY_POWER)
    write_power_readings(lake, (at("09:00"), 3))
    refresh_daily(lake)
    assert_rows(
        lake.derived(DAILY_POWER).read().select("area", "mean"), [("hall", 2.0)]
    )


def test_deduplicates_redelivered_messages(spark, lake):
    lake = Lake(spark, replace(lake.config, files_per_batch=1))
    write_source_file(
        lake,
        "electricity",
        [reading(at("08:00"), "hall", 1), reading(None, None, None)],
    )
    live.land_unique_messages(lake)
    write_source_file(
        lake,
        "electricity",
        [reading(at("08:00"), "hall", 1, received_at=at("09:00", JAN_3))],
    )
    write_source_file(
        lake,
        "electricity",
        [reading(at("08:00"), "Hall", 1), reading(None, None, None)],
    )
    run_with_batch_replay(live.land_unique_messages, lake, "append")
    messages_df = lake.derived(live.UNIQUE_MESSAGES).read()
    assert_rows(messages_df.select("area"), [("hall",), ("Hall",), (None,)])


def test_sliding_windows_span_midnight(lake):
    write_power_readings(lake, (at("00:00", JAN_2), 10))
    live.track_sliding_power(lake)
    write_power_readings(lake, (at("23:59:59"), 30), (at("23:59:59"), float("nan")))
    run_with_batch_replay(live.track_sliding_power, lake, "replace_partitions")
    assert_rows(
        lake.derived(live.SLIDING_POWER).read().drop("area", "window_end"),
        [
            (at("23:45"), 1, 30.0, 30.0),
            (at("23:50"), 2, 20.0, 30.0),
            (at("23:55"), 2, 20.0, 30.0),
            (at("00:00", JAN_2), 1, 10.0, 10.0),
        ],
    )


def test_older_or_null_reading_does_not_overwrite_latest(lake):
    write_power_readings(lake, (at("09:00"), 5))
    write_source_file(
        lake, "air_quality", [{"device_id": 2, "timestamp": at("09:00"), "co2": 500}]
    )
    write_source_file(lake, "temperature_and_humidity", [])
    live.track_latest_readings(lake)
    write_power_readings(lake, (at("08:00"), 99), (at("10:00"), None))
    write_source_file(
        lake, "air_quality", [{"device_id": 2, "timestamp": at("09:30"), "co2": 450}]
    )
    run_with_batch_replay(live.track_latest_readings, lake, "merge")
    expected = [(1, "power", at("09:00"), 5.0), (2, "co2", at("09:30"), 450.0)]
    assert_rows(lake.derived(live.LATEST_READINGS).read(), expected)


def test_late_motion_event_joins_to_previous_day_door_event(lake):
    door_event = {
        "home_id": 1,
        "device_id": 7,
        "timestamp": at("23:59"),
        "contact": False,
    }
    write_source_file(lake, "contact_sensors", [door_event])
    write_motion_events(lake, at("23:58:59"))
    live.track_door_then_motion(lake)
    table = lake.derived(live.DOOR_THEN_MOTION)
    assert_rows(table.read(), [(1, 7, at("23:59"), None, 0)])

    write_motion_events(lake, *[at("00:01", JAN_2)] * 2, at("00:01:00.000001", JAN_2))
    run_with_batch_replay(live.track_door_then_motion, lake, "replace_partitions")
    assert_rows(table.read(), [(1, 7, at("23:59"), at("00:01", JAN_2), 1)])


def test_late_readings_split_and_merge_multi_day_alert(lake):
    raised_at = at("22:00")
    dip_at = at("12:00", JAN_2)
    reraised_at = at("01:00", JAN_3)
    table = lake.derived(episodes.OVERLOAD_ALERTS)
    write_power_readings(
        lake,
        (at("21:00"), 1700),
        (raised_at, 2000),
        (at("13:00", JAN_2), 1500),
        (reraised_at, 2500),
    )
    episodes.track_overload_alerts(lake)
    assert_rows(table.read(), [(1, raised_at, None, 3, 2500.0)])

    write_power_readings(lake, (dip_at, 1499))
    run_with_batch_replay(episodes.track_overload_alerts, lake, "replace_partitions")
    assert_rows(
        table.read(),
        [(1, raised_at, dip_at, 1, 2000.0), (1, reraised_at, None, 1, 2500.0)],
    )

    write_power_readings(lake, (dip_at, 1600), (at("02:00", JAN_3), 0))
    episodes.track_overload_alerts(lake)
    assert_rows(table.read(), [(1, raised_at, at("02:00", JAN_3), 4, 2500.0)])


def test_late_readings_shorten_split_and_remove_gaps(lake):
    def read_gaps():
        return episodes.meter_gaps(lake).select("gap_start", "gap_end")

    jan_1_ts = at("23:40")
    jan_2_ts = at("00:40", JAN_2)
    jan_3_ts = at("06:00", JAN_3)
    write_power_readings(lake, (jan_1_ts, 1), (jan_2_ts, None), (jan_3_ts, 1))
    episodes.track_meter_gaps(lake)
    assert_rows(read_gaps(), [(jan_1_ts, jan_2_ts), (jan_2_ts, jan_3_ts)])

    write_power_readings(
        lake, (at("00:10", JAN_2), 1), (jan_3_ts - HOUR, 1), (at("08:00"), 1)
    )
    run_with_batch_replay(episodes.track_meter_gaps, lake, "merge")
    assert_rows(
        read_gaps(),
        [
            (at("08:00"), jan_1_ts),
            (jan_2_ts, jan_3_ts - HOUR),
            (jan_3_ts - HOUR, jan_3_ts),
        ],
    )


def test_late_motion_event_merges_sessions_without_double_counting(lake):
    write_motion_events(lake, at("23:48"), at("00:08", JAN_2), at("12:00", JAN_2))
    episodes.track_motion_sessions(lake)
    assert episodes.read_motion_sessions(lake).count() == 3

    write_motion_events(lake, at("23:58"), at("23:58"), at("23:48"))
    run_with_batch_replay(episodes.track_motion_sessions, lake, "merge")
    assert_rows(
        episodes.read_motion_sessions(lake).drop("home_id", "area"),
        [
            (at("23:48"), at("00:08", JAN_2), 3),
            (at("12:00", JAN_2), at("12:00", JAN_2), 1),
        ],
    )


def test_late_event_updates_multi_day_session(lake):
    start = at("06:00")
    write_motion_events(lake, *(start + n * 6 * HOUR for n in range(21)))
    episodes.track_motion_sessions(lake, max_gap=6 * HOUR)
    write_motion_events(lake, start + DAY + HOUR)
    episodes.track_motion_sessions(lake, max_gap=6 * HOUR)
    assert_rows(
        episodes.read_motion_sessions(lake), [(1, "hall", start, start + 5 * DAY, 22)]
    )

    start_over(lake.derived(episodes.MOTION_SESSIONS))
    episodes.track_motion_sessions(lake, max_gap=HOUR)
    assert episodes.read_motion_sessions(lake).count() == 21


def test_streaming_upserts_deduplicate_activity_and_device_snapshots(lake):
    write_source_file(
        lake, "activity", [{"DEVICE_ID": 1, "TIMESTAMP": at("08:00")}] * 2
    )
    write_source_file(
        lake, "zigbee_devices", [{"device_id": 1, "timestamp": at("08:00")}] * 2
    )
    live.track_activity(lake)
    live.track_device_history(lake)
    assert lake.derived(upserts.CURRENT_SAMPLES).read().count() == 1
    assert lake.derived(DEVICE_HISTORY).read().count() == 1
