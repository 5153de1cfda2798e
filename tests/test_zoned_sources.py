"""Test that timezone-aware sources match their naive UTC equivalents in any session time zone."""

from dataclasses import replace

import pytest

from hearthwatt import Lake
from hearthwatt.functions.clock import convert_timestamps_to_utc_ntz
from hearthwatt.jobs.build import MINUTES
from hearthwatt.streaming import live
from hearthwatt.streaming.refresh import refresh_minute
from tests.awkward import ZONED_TIME, write_folder, write_table
from tests.compare import assert_rows
from tests.small_tables import ACTIVITY_ROWS, ELECTRICITY_ROWS, EXPECTED_MINUTE_ROWS, at


@pytest.fixture(scope="module")
def zoned(tmp_path_factory, awkward_rows) -> str:
    return write_folder(tmp_path_factory.mktemp("zoned"), awkward_rows, ZONED_TIME)


def test_streaming_handles_timezone_aware_sources(spark, lake, tmp_path):
    tables = {"electricity": ELECTRICITY_ROWS, "activity": ACTIVITY_ROWS}
    for name, rows in tables.items():
        write_table(tmp_path / name / "first.parquet", name, rows, ZONED_TIME)
    locations = {name: str(tmp_path / name) for name in tables}
    lake = Lake(spark, replace(lake.config, locations=locations))

    refresh_minute(lake)
    assert lake.derived(MINUTES).read().dtypes[0] == ("minute", "timestamp")
    assert_rows(
        convert_timestamps_to_utc_ntz(lake.derived(MINUTES).read()),
        EXPECTED_MINUTE_ROWS,
    )

    live.track_sliding_power(lake)
    office_df = lake.derived(live.SLIDING_POWER).read().filter("area = 'office'")
    assert_rows(
        office_df.select("window_start"),
        [(at(t),) for t in ("09:50", "09:55", "10:00")],
    )
