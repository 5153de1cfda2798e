"""Test that an incremental refresh of both core tables matches a rebuild after source changes."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from hearthwatt import Lake
from hearthwatt.jobs import repair
from hearthwatt.jobs.build import (
    CORE_TABLES,
    DAILY_POWER,
    TABLE_DEFINITIONS,
    build_tables,
)
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.streaming import receipts
from hearthwatt.streaming.refresh import refresh_daily, refresh_tables
from hearthwatt.streaming.runner import state_folder
from tests.compare import assert_rows, collect_rows
from tests.crashes import crashing
from tests.small_tables import (
    ACTIVITY_ROWS,
    EXPECTED_DAILY_ROWS,
    ELECTRICITY_ROWS,
    JAN_2,
    JAN_3,
    at,
    data_files,
    write_source_file,
    reading,
)

LATE_READINGS = [
    reading(at("10:00:10"), "kitchen", 100),
    reading(at("08:00", JAN_3), "hall", float("nan")),
]


def assert_matches_full_rebuild(lake: Lake, table_keys=CORE_TABLES) -> None:
    for key in table_keys:
        rebuilt_df = TABLE_DEFINITIONS[key].transform(
            **TABLE_DEFINITIONS[key].sources(lake)
        )
        assert_rows(lake.derived(key).read(), collect_rows(rebuilt_df))


def corrupt_file(path: Path) -> None:
    """Corrupt a Parquet file so reads fail, preserving the size and mtime shown in listings."""
    original_stat = path.stat()
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("resync_first", [False, True])
def test_compacted_rows_are_not_double_counted(lake, resync_first):
    sources = {"electricity": ELECTRICITY_ROWS, "activity": ACTIVITY_ROWS}
    small_files = [
        write_source_file(lake, name, rows[n::2])
        for name, rows in sources.items()
        for n in (0, 1)
    ]
    refresh_tables(lake)
    for name, rows in sources.items():
        write_source_file(lake, name, rows)
    for path in small_files:
        path.unlink()
    for key in CORE_TABLES if resync_first else ():
        repair.resync(lake, key)
    write_source_file(lake, "electricity", LATE_READINGS)
    refresh_tables(lake)
    assert_matches_full_rebuild(lake)


def test_full_build_between_refreshes_does_not_affect_later_results(lake):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS[1:], file="first")
    write_source_file(lake, "activity", ACTIVITY_ROWS)
    deleted_file = write_source_file(lake, "electricity", LATE_READINGS)
    refresh_tables(lake)

    deleted_file.unlink()
    build_only_file = write_source_file(
        lake, "electricity", [reading(at("08:00").replace(day=9), "gone", 1)]
    )
    build_tables(lake)
    build_only_file.unlink()
    write_source_file(lake, "electricity", ELECTRICITY_ROWS[:1])
    refresh_tables(lake)
    assert_matches_full_rebuild(lake)


def test_correction_reads_only_changed_file_and_retains_two_versions_of_totals(lake):
    unchanged_file = write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    for power in range(3):
        write_source_file(
            lake,
            "electricity",
            [reading(at("09:00"), "hall", power)] * 9**power,
            file="fix",
        )
        refresh_daily(lake)
        corrupt_file(unchanged_file)
    table = lake.derived(DAILY_POWER)
    assert_rows(
        table.read(), [*EXPECTED_DAILY_ROWS, (at("09:00").date(), "hall", *[2.0] * 6)]
    )
    assert len(data_files(f"{state_folder(table).uri}/totals/day=2024-01-01")) == 2


def test_interrupted_refresh_leaves_table_consistent(spark, lake):
    lake = Lake(spark, replace(lake.config, files_per_batch=1))
    files = [
        write_source_file(lake, "electricity", ELECTRICITY_ROWS[n::3]) for n in range(3)
    ]
    build_tables(lake, [DAILY_POWER])
    with crashing(receipts._SyncRun, "_file", after=True):
        refresh_daily(lake)
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS)

    # Delete the failed batch's source file before the batch is replayed.
    files[0].unlink()
    with crashing(ParquetTable, "replace_partitions", after=True):
        refresh_daily(lake)
    files[1].unlink()
    refresh_daily(lake)
    assert_matches_full_rebuild(lake, [DAILY_POWER])


def test_compaction_does_not_rewrite_daily_table_or_totals(lake):
    small_files = [
        write_source_file(lake, "electricity", (ELECTRICITY_ROWS + LATE_READINGS)[n::2])
        for n in (0, 1)
    ]
    refresh_daily(lake)
    table = lake.derived(DAILY_POWER)
    output_dirs = (table.location.uri, f"{state_folder(table).uri}/totals")
    files_before = list(map(data_files, output_dirs))

    compacted_file = write_source_file(
        lake, "electricity", ELECTRICITY_ROWS + LATE_READINGS
    )
    for path in small_files:
        path.unlink()
    refresh_daily(lake)
    assert list(map(data_files, output_dirs)) == files_before

    # Swap the readings of two areas, leaving the row count and values unchanged.
    area_swap = {"kitchen": "office", "office": "kitchen"}
    swapped_rows = [
        row | {"area": area_swap.get(row["area"], row["area"])}
        for row in ELECTRICITY_ROWS + LATE_READINGS
    ]
    write_source_file(lake, "electricity", swapped_rows)
    compacted_file.unlink()
    refresh_daily(lake)
    assert_matches_full_rebuild(lake, [DAILY_POWER])


def test_dates_with_all_files_replaced_are_recomputed_without_reading_old_state(lake):
    replaced_file = write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    refresh_daily(lake)
    table = lake.derived(DAILY_POWER)
    for subdir in ("receipts", "totals"):
        for path in Path(state_folder(table).uri, subdir).rglob("*.parquet"):
            corrupt_file(path)

    replaced_file.unlink()
    write_source_file(lake, "electricity", [reading(at("09:00", JAN_2), "hall", 2)])
    refresh_daily(lake)
    assert_rows(table.read(), [(JAN_2, "hall", *[2.0] * 6)])


def test_ignores_state_in_incompatible_format(lake):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    table = lake.derived(DAILY_POWER)
    # Fake state metadata whose file ledger and totals cannot be read.
    (state_folder(table) / "note-1").write_note(
        '{"run": 1, "sides": {"2024-01-01": 0}}'
    )
    refresh_daily(lake)
    assert_rows(table.read(), EXPECTED_DAILY_ROWS)
