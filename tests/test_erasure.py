"""Erasure deletes all of a home's data, preserves other data, and is safe to interrupt."""

from dataclasses import replace

import pytest

from hearthwatt import Lake
from hearthwatt.jobs import erasure
from hearthwatt.jobs.build import DAILY_POWER, MINUTES
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.sources.tables import StorageError
from tests.awkward import write_table
from tests.compare import assert_rows
from tests.crashes import crashing
from tests.small_tables import at, data_files, write_source_file, reading


@pytest.fixture
def lake(lake):
    readings = [
        (1, 10, 1),
        (None, 10, 2),
        (None, 11, 3),
        (2, 10, 4),
        (None, None, 5),
        (None, 30, 6),
    ]
    rows = [
        reading(at("08:00"), "hall", power, home_id=home, device_id=device)
        for home, device, power in readings
    ]
    write_source_file(lake, "electricity", rows)
    write_source_file(
        lake, "buttons", [{"home_id": 1, "device_id": 11}, {"home_id": 1}]
    )
    activity_ids = [(1, 20, 30), (None, 20, None), (None, None, 30), (None, 10, 11)]
    write_source_file(
        lake,
        "activity",
        [{"HOME_ID": h, "USER_ID": u, "DEVICE_ID": d} for h, u, d in activity_ids],
    )
    # Managed copies must keep their original bucket count even if the config changes later.
    erasure.store_managed_copies(Lake(lake.spark, replace(lake.config, buckets=1)))
    return lake


def test_interrupted_erasure_completes_on_retry(lake):
    raw_files = data_files(lake.source("electricity").location.uri)
    with crashing(ParquetTable, "merge", after=True):
        erasure.erase_home(lake, 1)
    remaining_counts = {
        result.table_name: result.rows_after for result in erasure.erase_home(lake, 1)
    }
    derived_counts = {DAILY_POWER.name: 1, MINUTES.name: 2}
    assert remaining_counts == {
        "electricity": 3,
        "buttons": 0,
        "activity": 1,
        **derived_counts,
    }

    managed_lake = erasure.get_managed_lake(lake)
    assert_rows(
        managed_lake.derived(DAILY_POWER).read().select("min", "mean", "max"),
        [(4.0, 5.0, 6.0)],
    )
    assert_rows(managed_lake.source("buttons").read().select("gesture"), [])
    assert data_files(lake.source("electricity").location.uri) == raw_files


def test_orphaned_merge_staging_files_fail_verification(lake, tmp_path):
    staging_path = (
        tmp_path / "sensors/managed/raw/buttons/_staging/merge-killed/part.parquet"
    )
    write_table(staging_path, "buttons", [{"home_id": 3}])
    with pytest.raises(StorageError, match="merge-killed"):
        erasure.erase_home(lake, 3)
