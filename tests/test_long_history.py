"""Test that small incremental batches stay exact and cost about the same as history grows."""

import random
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthwatt import Lake
from hearthwatt.functions.clock import MIN_VALID_TIMESTAMP, DAY, HOUR, MINUTE
from hearthwatt.jobs.device_history import DEVICE_HISTORY
from hearthwatt.sources import parquet
from hearthwatt.sources.catalog import partition_by_span, get_span_partitions
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.streaming import episodes, live
from hearthwatt.streaming.runner import start_over, state_folder
from tests.compare import assert_rows, collect_rows
from tests.crashes import crashing
from tests.small_tables import at, data_files, write_source_file, create_df, reading

DAYS, DEVICES = 60, 20
START = at("00:00")


def make_message(device: int, time, power: float) -> dict:
    return reading(time, f"{power} room", power, device_id=device)


def gaps(times, _):
    return [
        (a, b, (b - a).total_seconds())
        for a, b in pairwise(times)
        if a >= MIN_VALID_TIMESTAMP
    ]


def versions(times, powers):
    start_indices = [
        n for n, power in enumerate(powers) if n == 0 or power != powers[n - 1]
    ]
    end_times = [*(times[n] for n in start_indices[1:]), None]
    periods = zip(start_indices, end_times, strict=True)
    return [(times[n], end, f"{powers[n]} room", None, None) for n, end in periods]


def alerts(times, powers):
    alert_rows = []
    for time, power in zip(times, powers, strict=True):
        is_open = alert_rows and alert_rows[-1][1] is None
        if is_open and power < 1500:
            alert_rows[-1][1] = time
        elif is_open:
            alert_rows[-1][2:] = alert_rows[-1][2] + 1, max(alert_rows[-1][3], power)
        elif power >= 2000:
            alert_rows.append([time, None, 1, power])
    return alert_rows


JOBS = {
    "gaps": ("electricity", episodes.track_meter_gaps, episodes.meter_gaps, gaps),
    "history": (
        "zigbee_devices",
        live.track_device_history,
        lambda lake: lake.derived(DEVICE_HISTORY).read(),
        versions,
    ),
    "alerts": (
        "electricity",
        episodes.track_overload_alerts,
        lambda lake: lake.derived(episodes.OVERLOAD_ALERTS).read(),
        alerts,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_late_row_and_invalid_timestamp_touch_few_partitions(lake, monkeypatch, name):
    source_name, job, read_result, compute_expected = JOBS[name]
    rng = random.Random(1)
    # Devices with lower IDs report low readings less often, so their episodes are longer.
    history = [
        make_message(
            device,
            START + day * DAY,
            rng.choices([0.0, 1700.0, 2500.0], [device, 9, 3])[0],
        )
        for device in range(DEVICES)
        for day in range(DAYS)
    ]
    write_source_file(lake, source_name, history)
    job(lake)

    files_before = data_files(lake.config.sensor_root)
    scanned_partitions = set()
    original_read_partitions = ParquetTable.read_partitions

    def spy_read_partitions(table, *args, **kwargs):
        df = original_read_partitions(table, *args, **kwargs)
        scanned_partitions.update(Path(path).parent for path in df.inputFiles())
        return df

    monkeypatch.setattr(ParquetTable, "read_partitions", spy_read_partitions)
    late_rows = [
        make_message(0, START + 20 * DAY + HOUR, 5.0),
        make_message(1, START.replace(year=2000), 2500.0),
    ]
    write_source_file(lake, source_name, late_rows)
    job(lake)
    # Each of the two late rows scans about log2(DAYS) + 1 partitions in each of up to two tables.
    max_partitions = 2 * 2 * (DAYS.bit_length() + 1)
    assert (
        len(scanned_partitions)
        <= max_partitions
        < len({path.parent for path in files_before}) / 2
    )
    assert len(files_before - data_files(lake.config.sensor_root)) <= len(
        scanned_partitions
    )

    expected, history = [], history + late_rows
    for device in range(DEVICES):
        device_readings = sorted(
            (m["timestamp"], m["power"]) for m in history if m["device_id"] == device
        )
        expected += [
            (device, *row)
            for row in compute_expected(*zip(*device_readings, strict=True))
        ]
    assert_rows(read_result(lake), expected)


def test_span_partition_is_found_for_every_date_in_span(spark):
    rng = random.Random(2)
    starts = [START + rng.randrange(-9000, 9000) * 7 * HOUR for _ in range(200)]
    spans = [(start, start + 2 ** rng.randrange(12) * HOUR) for start in starts]
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", spans)
    for span_start, span_end, partition in collect_rows(
        df.select("*", partition_by_span("a", "b").value(df))
    ):
        days = [
            span_start.date() + n * DAY
            for n in range((span_end.date() - span_start.date()).days + 1)
        ]
        assert all(partition in get_span_partitions([day]) for day in days)


def test_journal_file_count_stays_bounded_across_batches_on_one_date(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_WRITES", 2)
    lake = Lake(spark, replace(lake.config, files_per_batch=1))
    table = lake.derived(live.SLIDING_POWER)
    for power in range(5):
        write_source_file(
            lake,
            "electricity",
            [reading(at("08:00") + power % 2 * HOUR, "hall", power)],
        )
    live.track_sliding_power(lake, 5 * MINUTE)
    expected = [(3, 2.0), (2, 2.0)]
    assert_rows(table.read().select("readings", "mean_power"), expected)
    assert len(data_files(state_folder(table).uri)) <= 2

    start_over(table)
    with crashing(ParquetTable, "replace", after=True):
        live.track_sliding_power(lake, 5 * MINUTE)
    assert_rows(table.read().select("readings", "mean_power"), expected)


def test_existing_table_keeps_bucket_count_when_config_changes(spark, lake):
    write_source_file(lake, "air_quality", [])
    write_source_file(lake, "temperature_and_humidity", [])
    for num_buckets, num_devices in ((2, 9), (5, 4)):
        write_source_file(
            lake,
            "electricity",
            [make_message(n, START, float(num_buckets)) for n in range(num_devices)],
        )
        live.track_latest_readings(
            Lake(spark, replace(lake.config, buckets=num_buckets))
        )
    latest_df = lake.derived(live.LATEST_READINGS).read()
    assert_rows(
        latest_df.groupBy("latest_value").agg(F.count("*")), [(2.0, 5), (5.0, 4)]
    )
