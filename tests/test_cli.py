"""End-to-end CLI tests covering config loading, output tables and exit codes."""

import pytest

from hearthwatt.cli import main
from hearthwatt.jobs.build import DAILY_POWER, MINUTES
from hearthwatt.registry import QUERIES
from tests.compare import assert_rows
from tests.small_tables import (
    ACTIVITY_ROWS,
    EXPECTED_DAILY_ROWS,
    ELECTRICITY_ROWS,
    JAN_2,
    EXPECTED_MINUTE_ROWS,
    write_source_file,
)


@pytest.fixture
def run(lake, tmp_path):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    write_source_file(lake, "activity", ACTIVITY_ROWS)
    config_path = tmp_path / "lake.toml"
    config = lake.config
    config_path.write_text(
        f'sensor_root = "{config.sensor_root}"\nwearable_root = "{config.wearable_root}"\n'
    )
    return lambda *args: main(["--config", str(config_path), *args])


def test_check_passes_for_built_table_and_fails_for_unbuilt_table(lake, run, caplog):
    assert run("build", DAILY_POWER.name) == 0
    assert_rows(lake.derived(DAILY_POWER).read(), EXPECTED_DAILY_ROWS)
    assert run("check", DAILY_POWER.name) == 0
    assert run("check") == 1
    assert f"no rows in {MINUTES}" in caplog.text


@pytest.mark.parametrize("command", ["refresh", "resync"])
def test_refresh_and_resync_build_missing_table(lake, run, command):
    assert run(command, MINUTES.name) == 0
    assert_rows(lake.derived(MINUTES).read(), EXPECTED_MINUTE_ROWS)


def test_backfill_validates_and_applies_date_range(lake, run):
    assert (
        run("backfill", MINUTES.name, "--first", "2024-01-02", "--last", "2024-01-01")
        == 1
    )
    assert run("backfill", MINUTES.name, "--first", "2024-01-02") == 0
    assert_rows(lake.derived(MINUTES).read(), EXPECTED_MINUTE_ROWS[-1:])


def test_query_validates_parameters_and_writes_output(spark, run, tmp_path):
    query_args = ("query", "power_by_area_and_local_date")
    output_path = str(tmp_path / "result")
    assert run(*query_args, "--set", "colour=red") == 1
    assert run("query", "silent_devices", "--set", "as_of=soon") == 1
    assert (
        run(*query_args, "--set", "zone=Pacific/Kiritimati", "--output", output_path)
        == 0
    )
    assert_rows(
        spark.read.parquet(output_path).select("timestamp").distinct(),
        [(JAN_2,), (None,)],
    )


def test_sql_can_query_source_and_derived_tables(run, capsys):
    run("build", MINUTES.name)
    views = (
        "raw_electricity",
        "bronze_activity",
        "silver_power_and_activity_by_minute",
    )
    counts_expr = " || '/' || ".join(f"(SELECT count(*) FROM {view})" for view in views)
    assert run("sql", f"SELECT {counts_expr} AS counts") == 0
    assert "13/6/10" in capsys.readouterr().out


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(QUERIES)


def test_commands_preserve_active_session_config(spark, run):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    run("check")
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone != "UTC"


def test_missing_config_fails_without_traceback(tmp_path):
    assert main(["--config", str(tmp_path / "none.toml"), "build"]) == 1
