"""The jobs on Delta tables. These run only where the session has the Delta Lake connector."""

from dataclasses import replace

import pytest

from hearthwatt import Lake
from hearthwatt.jobs.build import DAILY_POWER, MINUTES
from hearthwatt.streaming import live
from hearthwatt.streaming.refresh import refresh_tables
from tests.compare import assert_rows
from tests.small_tables import (
    ACTIVITY_ROWS,
    EXPECTED_DAILY_ROWS,
    ELECTRICITY_ROWS,
    EXPECTED_MINUTE_ROWS,
    source,
)


def write(lake: Lake, table_name: str, rows: list[dict], mode: str = "append") -> None:
    source(lake.spark, table_name, rows).write.save(
        lake.source(table_name).location.uri, "delta", mode
    )


@pytest.fixture
def lake(spark, lake):
    if "DeltaSparkSessionExtension" not in (
        spark.conf.get("spark.sql.extensions", None) or ""
    ):
        pytest.skip("the session has no Delta Lake connector")
    lake = Lake(spark, replace(lake.config, table_format="delta"))
    write(lake, "electricity", ELECTRICITY_ROWS)
    write(lake, "activity", ACTIVITY_ROWS)
    return lake


def test_refresh_propagates_delete_and_clears_affected_date(lake):
    refresh_tables(lake)
    assert_rows(lake.derived(MINUTES).read(), EXPECTED_MINUTE_ROWS)
    write(lake, "electricity", ELECTRICITY_ROWS[:-1], "overwrite")
    refresh_tables(lake)
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS[:-1])


def test_stream_resumes_after_append(lake):
    live.land_unique_messages(lake)
    write(lake, "electricity", ELECTRICITY_ROWS)
    live.land_unique_messages(lake)
    assert (
        lake.derived(live.UNIQUE_MESSAGES).read().count() == len(ELECTRICITY_ROWS) - 1
    )
