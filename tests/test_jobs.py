"""Test batch job output, idempotency and crash recovery."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY
from hearthwatt.jobs import date_folders, quarantine, queries, repair, upserts
from hearthwatt.jobs.build import (
    DAILY_POWER,
    MINUTES,
    TABLE_DEFINITIONS,
    build_tables,
    check_tables,
)
from hearthwatt.jobs.checks import CheckFailed
from hearthwatt.jobs.device_history import DEVICE_HISTORY, merge_device_listings
from hearthwatt.jobs.inventory import build_raw_inventory
from hearthwatt.sources.columns import ColumnError
from hearthwatt.sources.lake import open_lake
from hearthwatt.sources.parquet import ParquetTable
from tests.compare import assert_rows, collect_rows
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
    create_df,
    reading,
    source,
)


@pytest.fixture
def lake(lake):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS, file="first")
    write_source_file(lake, "activity", ACTIVITY_ROWS, file="first")
    return lake


def make_single_reading_daily_row(day, area: str, power: float) -> tuple:
    return day, area, *[power] * 6


def test_build_tables_is_idempotent(lake):
    for _ in range(2):
        report = [
            (r.table, r.rows_written, r.row_count, r.passed) for r in build_tables(lake)
        ]
        assert report == [(DAILY_POWER, 6, 6, True), (MINUTES, 10, 10, True)]
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS)
    assert_rows(lake.derived(MINUTES).read(), EXPECTED_MINUTE_ROWS)


def test_empty_result_is_written_then_fails_check(lake):
    build_tables(lake)
    write_source_file(lake, "electricity", [], file="first")
    for job in (build_tables, check_tables):
        with pytest.raises(
            CheckFailed, match="bronze/power_by_area_and_date"
        ) as exc_info:
            job(lake)
        assert [result.row_count for result in exc_info.value.results] == [0, 5]
    assert lake.derived(DAILY_POWER).read().columns[:3] == ["timestamp", "area", "min"]


def test_missing_table_fails_check(lake):
    with pytest.raises(CheckFailed, match="silver/power_and_activity_by_minute"):
        check_tables(lake, [MINUTES])


@pytest.mark.parametrize(
    "job", [build_tables, lambda lake: repair.resync(lake, DAILY_POWER)]
)
def test_missing_source_column_leaves_table_unchanged(spark, lake, job):
    build_tables(lake, [DAILY_POWER])
    without_power_df = source(spark, "electricity", ELECTRICITY_ROWS).drop("power")
    without_power_df.write.parquet(
        lake.source("electricity").location.uri, mode="overwrite"
    )
    with pytest.raises(ColumnError, match="no column power"):
        job(lake)
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS)


@pytest.mark.parametrize("key", TABLE_DEFINITIONS, ids=lambda key: key.name)
def test_table_definitions_declare_all_input_columns(spark, empty, key):
    definition = TABLE_DEFINITIONS[key]
    full_dfs = definition.sources(open_lake(spark, empty))
    pruned_dfs = {
        name: df.select("timestamp", *definition.inputs[name])
        for name, df in full_dfs.items()
    }
    assert (
        definition.transform(**pruned_dfs).schema
        == definition.transform(**full_dfs).schema
    )


@pytest.mark.parametrize("from_date_folders", [False, True])
def test_backfill_overwrites_only_requested_date_range(lake, from_date_folders):
    write_source_file(
        lake, "electricity", [reading(at("08:00", JAN_3), "gone", 1)], file="second"
    )
    build_tables(lake, [DAILY_POWER])
    late_rows = [
        reading(at("23:59:59.999999", day), "late", 8) for day in (JAN_1, JAN_2)
    ]
    write_source_file(lake, "electricity", late_rows, file="second")
    if from_date_folders:
        date_folders.write_date_partitions(lake)
    for _ in range(2):
        assert (
            repair.backfill(
                lake, DAILY_POWER, JAN_2, JAN_3, from_date_folders
            ).row_count
            == 7
        )
    assert_rows(
        lake.derived(DAILY_POWER).read(),
        [*EXPECTED_DAILY_ROWS, make_single_reading_daily_row(JAN_2, "late", 8.0)],
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
@pytest.mark.parametrize("ranges", [2, repair.MAX_PUSHED_RANGES + 1])
def test_filter_by_dates_returns_matching_rows(spark, kind, ranges):
    start = datetime(2024, 1, 1, 23, 30, tzinfo=UTC if kind == "timestamp" else None)
    times = [None, *(start + n * DAY for n in range(2 * ranges))]
    df = create_df(spark, f"timestamp {kind}", [(time,) for time in times])
    expected_times = times[::2]
    filtered_df = repair.filter_by_dates(
        df, [time and time.date() for time in expected_times]
    )
    assert_rows(filtered_df, [(time,) for time in expected_times])
    assert_rows(repair.filter_by_dates(df, [None]), [(None,)])
    assert_rows(repair.filter_by_dates(df, []), [])


def test_filter_by_dates_pushes_down_many_non_contiguous_dates(spark, sample, capsys):
    start = datetime(2024, 1, 1).date()
    dates = [start + 2 * n * DAY for n in range(2 * repair.MAX_PUSHED_RANGES)]
    repair.filter_by_dates(
        spark.read.parquet(f"{sample}/electricity.parquet"), dates
    ).explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters: ")[2].partition("\n")[0]
    )
    assert (
        pushed_filters.count("GreaterThanOrEqual(timestamp") == repair.MAX_PUSHED_RANGES
    )


@pytest.mark.parametrize("key", [DAILY_POWER, MINUTES], ids=lambda key: key.name)
def test_resync_recomputes_only_changed_dates(lake, key):
    assert repair.resync(lake, key) == {JAN_1, JAN_2, None}

    jan_1_rows = [
        row
        for row in ELECTRICITY_ROWS
        if row["timestamp"] and row["timestamp"].date() == JAN_1
    ]
    write_source_file(
        lake,
        "electricity",
        [*reversed(jan_1_rows), reading(None, "kitchen", None)],
        file="first",
    )
    assert repair.resync(lake, key) == {JAN_2, None}
    rebuilt_df = TABLE_DEFINITIONS[key].transform(
        **TABLE_DEFINITIONS[key].sources(lake)
    )
    assert_rows(lake.derived(key).read(), collect_rows(rebuilt_df))
    assert repair.resync(lake, key) == set()


def test_resync_restores_truncated_partition(lake):
    table = lake.derived(DAILY_POWER)
    repair.resync(lake, DAILY_POWER)
    table.empty_partitions([JAN_1], like=table.read_partitions([]))
    assert repair.resync(lake, DAILY_POWER) == {JAN_1}
    assert_rows(table.read(), EXPECTED_DAILY_ROWS)


def test_inventory_ignores_views_registered_by_another_lake(
    spark, lake, awkward, monkeypatch
):
    original_register = lake.register_raw_views

    def register_then_overwrite_views():
        views = original_register()
        open_lake(spark, awkward).register_raw_views()
        return views

    monkeypatch.setattr(lake, "register_raw_views", register_then_overwrite_views)
    inventory_df = (
        build_raw_inventory(lake).filter("available").select("source_name", "row_count")
    )
    assert_rows(inventory_df, [("electricity", len(ELECTRICITY_ROWS))])


def test_quarantine_keeps_every_row_unchanged(spark, awkward):
    lake = open_lake(spark, awkward)
    assert quarantine.quarantine_electricity(lake) == quarantine.quarantine_electricity(
        lake
    )
    quarantined_df = lake.derived(quarantine.QUARANTINE).read().drop("verdict")
    combined_df = lake.derived(quarantine.ACCEPTED).read().union(quarantined_df)
    assert_rows(combined_df, collect_rows(lake.source("electricity").read()))


def test_date_partitions_are_complete_and_individually_readable(spark, lake):
    for _ in range(2):
        assert date_folders.write_date_partitions(lake) == len(ELECTRICITY_ROWS)
    table = lake.derived(date_folders.ELECTRICITY_BY_DATE)
    assert_rows(table.read(), collect_rows(lake.source("electricity").read()))
    assert_rows(
        spark.read.parquet(f"{table.location.uri}/dt={JAN_2}").select("power"),
        [(50.0,)],
    )
    assert_rows(
        date_folders.describe_date_partitions(lake),
        [
            (JAN_1, 11, 9, at("10:00"), at("23:59:59.999999"), 1),
            (JAN_2, 1, 1, at("00:00", JAN_2), at("00:00", JAN_2), 1),
            (None, 1, 1, None, None, 1),
        ],
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before archiving", "before removing"]
)
def test_retention_recovers_from_crash_without_data_loss_or_duplicates(lake, after):
    date_folders.write_date_partitions(lake)
    raw_files = data_files(lake.source("electricity").location.uri)
    with crashing(ParquetTable, "merge", after=after):
        date_folders.apply_retention(lake, JAN_2)
    assert date_folders.apply_retention(lake, JAN_2) == {JAN_1}
    assert date_folders.apply_retention(lake, JAN_2) == set()

    archive_df = date_folders.read_hourly_archive(lake).drop("home_id", "device_id")
    assert_rows(
        archive_df,
        [
            (at("10:00"), "kitchen", 3, 3, 10.0, 20.0, 30.0),
            (at("23:00"), "kitchen", 1, 1, 40.0, 40.0, 40.0),
            (at("10:00"), "office", 3, 2, -10.0, 40.0, 90.0),
            (at("10:00"), "garage", 1, 0, None, None, None),
            (at("10:00"), None, 3, 3, 5.0, 10.0, 20.0),
        ],
    )
    remaining_df = lake.derived(date_folders.ELECTRICITY_BY_DATE).read()
    assert_rows(remaining_df.select("power"), [(50.0,), (7.0,)])
    assert data_files(lake.source("electricity").location.uri) == raw_files


def test_write_date_partitions_adds_new_dates_and_skips_archived_dates(lake):
    date_folders.write_date_partitions(lake)
    date_folders.apply_retention(lake, JAN_2)
    write_source_file(lake, "electricity", [reading(at("08:00", JAN_3), "hall", 1)])
    assert date_folders.write_date_partitions(lake) == 3

    assert date_folders.apply_retention(lake, JAN_3) == {JAN_2}
    assert_rows(date_folders.read_hourly_archive(lake).agg(F.sum("row_count")), [(12,)])
    assert lake.derived(date_folders.ELECTRICITY_BY_DATE).partitions() == {JAN_3, None}


def test_late_row_for_archived_date_is_added_to_archive(lake):
    date_folders.write_date_partitions(lake)
    date_folders.apply_retention(lake, JAN_2)
    write_source_file(lake, "electricity", [reading(at("23:10"), "kitchen", 60)])
    assert date_folders.write_date_partitions(lake) == 2
    date_folders.apply_retention(lake, JAN_2)

    archive_df = date_folders.read_hourly_archive(lake)
    assert_rows(archive_df.agg(F.sum("row_count")), [(len(ELECTRICITY_ROWS) + 1 - 2,)])
    assert_rows(
        archive_df.filter("hour(hour_start) = 23").select("mean_power"), [(50.0,)]
    )


def test_backfill_preserves_rows_for_archived_date(lake):
    build_tables(lake, [DAILY_POWER])
    date_folders.write_date_partitions(lake)
    date_folders.apply_retention(lake, JAN_2)
    repair.backfill(lake, DAILY_POWER, JAN_1, JAN_2, from_date_folders=True)
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS)


def test_source_without_data_files_is_unavailable(lake):
    partition_dir = Path(lake.source("habitat").location.uri, "dt=2024-01-01")
    partition_dir.mkdir(parents=True)
    (partition_dir / "_SUCCESS").touch()
    assert_rows(
        build_raw_inventory(lake).filter("available").select("source_name"),
        [("electricity",)],
    )


def test_check_reports_missing_table_without_building_it(spark, lake):
    assert_rows(queries.check_daily_not_empty(spark, lake.config), [(False, 0)])
    assert not lake.derived(DAILY_POWER).exists()


def test_failed_quarantine_preserves_existing_rows(lake, monkeypatch):
    accepted_count, _ = quarantine.quarantine_electricity(lake)
    # Inject an artificial failure.
    monkeypatch.setattr(
        quarantine, "verdict", lambda: (1 / (F.col("power") - 10)).cast("string")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        quarantine.quarantine_electricity(lake)
    assert lake.derived(quarantine.ACCEPTED).read().count() == accepted_count > 0


def test_upsert_keeps_entire_latest_synced_row_regardless_of_batch_order(spark, lake):
    def make_sample(time, synced_at, steps, device=1):
        return {
            "DEVICE_ID": device,
            "TIMESTAMP": time,
            "SYNCED_AT": synced_at,
            "STEPS": steps,
        }

    newer_batch = [
        make_sample(at("08:00"), at("12:00"), None),
        make_sample(None, at("12:00"), 4),
    ]
    older_batch = [
        make_sample(at("08:00"), at("09:00"), 7),
        make_sample(at("08:00", JAN_2), None, 1),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        upserts.merge_activity(lake, source(spark, "activity", batch))
    current_df = (
        lake.derived(upserts.CURRENT_SAMPLES).read().select("timestamp", "steps")
    )
    assert_rows(current_df, [(at("08:00"), None), (at("08:00", JAN_2), 1)])
    assert_rows(lake.derived(upserts.KEYLESS_SAMPLES).read().select("steps"), [(4,)])


def test_late_listing_corrects_adjacent_scd2_versions(spark, lake):
    def merge_and_read(*listings):
        rows = [
            {
                "device_id": 1,
                "timestamp": at(time),
                "area": area,
                "received_at": at(received_at),
            }
            for time, area, received_at in listings
        ]
        merge_device_listings(lake, source(spark, "zigbee_devices", rows))
        return (
            lake.derived(DEVICE_HISTORY).read().select("valid_from", "valid_to", "area")
        )

    single_version = [(at("01:00"), None, "hall")]
    assert_rows(
        merge_and_read(("01:00", "hall", "01:00"), ("03:00", "hall", "03:00")),
        single_version,
    )
    closed_versions = [
        (at("01:00"), at("02:00"), "hall"),
        (at("02:00"), at("03:00"), None),
    ]
    for _ in range(2):
        assert_rows(
            merge_and_read(("02:00", None, "04:00")),
            [*closed_versions, (at("03:00"), None, "hall")],
        )
    assert_rows(merge_and_read(("02:00", "hall", "05:00")), single_version)


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_insert_unseen_skips_duplicates(spark, lake, monkeypatch, limit):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_HASHES", limit)
    table = lake.derived(upserts.KEYLESS_SAMPLES)
    nan = float("nan")
    schema = "synced_at timestamp_ntz, a double, b double"
    initial_rows = [(None, nan, None), (at("08:00"), 0.0, 1.0)]
    # The new row's hash collides with the first row's, because hashing skips nulls.
    new_row = (None, None, nan)
    assert upserts.insert_unseen(table, create_df(spark, schema, initial_rows * 2)) == 2
    assert (
        upserts.insert_unseen(table, create_df(spark, schema, [*initial_rows, new_row]))
        == 1
    )
    assert (
        upserts.insert_unseen(
            table, create_df(spark, schema, [(at("08:00"), -0.0, 1.0)])
        )
        == 0
    )
    assert_rows(table.read(), [*initial_rows, new_row])
