"""Test lake configuration, source table reads and derived table writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthwatt import Lake, LakeConfig
from hearthwatt.sources.catalog import SENSORS, SOURCES, TableKey, partition_by_date
from hearthwatt.sources.config import ENDPOINT_VARIABLE, ConfigError
from hearthwatt.sources.scratch import Scratch, get_checkpoint_dir
from hearthwatt.sources.tables import DerivedTable, StorageError
from tests.compare import assert_rows
from tests.crashes import crashing
from tests.small_tables import (
    ACTIVITY_ROWS,
    ELECTRICITY_ROWS,
    JAN_1,
    JAN_2,
    JAN_3,
    data_files,
    write_source_file,
    create_df,
)

DATE_PARTITIONED_KEY = TableKey(SENSORS, "bronze", "dated", partition_by_date("day"))
SCHEMA = "day date, v int"
ROWS = [(JAN_1, 1), (JAN_2, 2), (None, 3)]


@pytest.fixture
def table(spark, lake) -> DerivedTable:
    partitioned_table = lake.derived(DATE_PARTITIONED_KEY)
    assert partitioned_table.replace(create_df(spark, SCHEMA, ROWS)) == len(ROWS)
    return partitioned_table


def test_config_loads_from_toml_and_environment(tmp_path, monkeypatch):
    # The bucket and endpoint are placeholders.
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        'sensor_root = "s3a://example/home/"\n'
        'wearable_root = "s3a://example/bands"\n'
        'table_format = "delta"\n'
        'locations.buttons = "s3a://example/elsewhere"\n'
    )
    monkeypatch.setenv(ENDPOINT_VARIABLE, "https://store.example")
    config = LakeConfig.from_toml(config_path)
    assert (config.table_format, config.endpoint) == ("delta", "https://store.example")
    assert config.path(SOURCES["air_quality"]) == "s3a://example/home/raw/air-quality"
    assert config.path(SOURCES["activity"]) == "s3a://example/bands/bronze/activity"
    assert config.path(SOURCES["buttons"]) == "s3a://example/elsewhere"


@pytest.mark.parametrize(
    "wrong",
    [
        {"sensor_root": ""},
        {"table_format": "csv"},
        {"files_per_batch": 0},
        {"locations": {"weather": "/w"}},
    ],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ConfigError):
        LakeConfig(**{"sensor_root": "/a", "wearable_root": "/b", **wrong})


def test_sources_are_read_from_configured_roots(lake, tmp_path):
    write_source_file(lake, "electricity", ELECTRICITY_ROWS)
    assert write_source_file(lake, "activity", ACTIVITY_ROWS).is_relative_to(
        tmp_path / "wearables" / "bronze"
    )
    assert lake.source("electricity").read().count() == len(ELECTRICITY_ROWS)
    assert lake.source("activity").read().count() == len(ACTIVITY_ROWS)
    with pytest.raises(StorageError, match="raw/habitat has no data"):
        lake.source("habitat").read()


def test_registers_views_for_hyphenated_table_names(spark, lake):
    write_source_file(lake, "air_quality", [{"co2": 640}])
    assert [key.name for key in lake.register_raw_views()] == ["air-quality"]
    assert_rows(spark.sql("SELECT co2 FROM raw_air_quality"), [(640,)])


def test_rejects_reading_delta_table_as_parquet(lake):
    (
        write_source_file(lake, "electricity", ELECTRICITY_ROWS).parent / "_delta_log"
    ).mkdir()
    with pytest.raises(StorageError, match="set table_format to delta"):
        lake.source("electricity").read()


@pytest.mark.parametrize("source", ["bronze", "bronze/dated", "bronze/dated/inside"])
def test_rejects_derived_path_overlapping_source(spark, lake, source):
    locations = {"buttons": f"{lake.config.sensor_root}/{source}"}
    with pytest.raises(StorageError, match="would change the source"):
        Lake(spark, replace(lake.config, locations=locations)).derived(
            DATE_PARTITIONED_KEY
        )


def test_replace_with_empty_df_clears_rows_and_preserves_schema(spark, table):
    assert table.replace(create_df(spark, SCHEMA, [])) == 0
    assert table.read().dtypes == [("day", "date"), ("v", "int")]
    assert_rows(table.read(), [])


def test_replace_overwrites_rows_and_schema(spark, table):
    assert (
        table.replace(create_df(spark, "day date, name string", [(JAN_3, "new")])) == 1
    )
    assert_rows(table.read(), [(JAN_3, "new")])


def test_failed_replace_preserves_existing_rows(spark, table):
    # Divide by zero to force a write failure.
    failing_df = spark.range(2).select(
        F.lit(JAN_1).alias("day"), (1 / F.col("id")).alias("v")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert_rows(table.read(), ROWS)


def test_replaces_only_specified_partitions(spark, table):
    untouched_files = {
        path for path in data_files(table.location.uri) if str(JAN_1) in str(path)
    }
    table.replace_partitions(
        create_df(spark, SCHEMA, [(JAN_3, 9)]), [JAN_2, JAN_3, None]
    )
    assert_rows(table.read(), [(JAN_1, 1), (JAN_3, 9)])
    assert untouched_files < data_files(table.location.uri)
    assert table.partitions() == {JAN_1, JAN_3}
    assert table.dates_from(JAN_2) == {JAN_3}


@pytest.mark.parametrize("day", [date.min, date(1582, 10, 10), date.max])
def test_replace_partitions_handles_edge_case_dates(spark, table, day):
    table.replace_partitions(create_df(spark, SCHEMA, [(day, 9)]), [day])
    assert_rows(table.read_partitions([day]), [(day, 9)])


def test_interrupted_merge_recovers_without_data_loss(spark, table):
    template_df = create_df(spark, SCHEMA, [])

    def move_to_jan_3(existing_df):
        return existing_df.withColumn("day", F.lit(JAN_3))

    with crashing(DerivedTable, "replace_partitions"):
        table.merge([JAN_2, None], move_to_jan_3, template_df)
    # Simulate the worst case: a crash after deleting an old partition but before adding new ones.
    table.empty_partitions([JAN_2], template_df)

    table.merge([], move_to_jan_3, template_df)
    assert_rows(table.read(), [(JAN_1, 1), (JAN_3, 2), (JAN_3, 3)])


def test_completed_merge_cleans_up_staging_files(spark, table):
    table.merge([JAN_1], lambda df: df, like=create_df(spark, SCHEMA, []))
    assert_rows(table.read(), ROWS)
    assert not data_files(Path(table.location.uri, "_staging"))


def test_transactional_format_selects_partitions_by_predicate(spark, lake):
    # Use Parquet in place of Delta, which differs only in how it clears a partition.
    table = DerivedTable(
        DATE_PARTITIONED_KEY, lake.derived(DATE_PARTITIONED_KEY).location, "parquet"
    )
    source_df = create_df(spark, SCHEMA, ROWS)
    table.merge([JAN_1, JAN_2, None], lambda df: df.union(source_df), like=source_df)
    table.merge(
        [JAN_2, None], lambda df: df.withColumn("v", -F.col("v")), like=source_df
    )
    assert_rows(table.read(), [(JAN_1, 1), (JAN_2, -2), (None, -3)])
    assert_rows(table.read_partitions([]), [])


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    scratch = Scratch(spark, "test")
    saved_df, odd_count = scratch.save(spark.range(5), counting=F.col("id") % 2 == 1)
    assert (saved_df.count(), odd_count) == (5, 2)
    assert scratch.folder.uri.startswith(get_checkpoint_dir(spark).rstrip("/"))


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
