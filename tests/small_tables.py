"""Test rows, manually computed expected results, and helpers for writing rows to a lake."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hearthwatt import Lake
from tests.awkward import SCHEMAS, write_table

JAN_1, JAN_2, JAN_3 = (date(2024, 1, n) for n in (1, 2, 3))


def at(time_of_day: str, day: date = JAN_1) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def reading(
    time: datetime | None, area: str | None, power: float | None, **more
) -> dict:
    return {
        "timestamp": time,
        "area": area,
        "power": power,
        "home_id": 1,
        "device_id": 1,
        **more,
    }


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return _from_records(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def source(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of source table ``table_name``."""
    return _from_records(spark, list(rows), SCHEMAS[table_name])


def _from_records(
    spark: SparkSession, records: list[dict], schema: pa.Schema
) -> DataFrame:
    # By default, Spark would interpret naive timestamps in the session time zone.
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), spark_schema)


def write_source_file(
    lake: Lake, table_name: str, rows: Iterable[dict], file: str | None = None
) -> Path:
    """Add a file to a source table, simulating the collector. Reusing ``file`` overwrites it."""
    path = Path(
        lake.source(table_name).location.uri, f"{file or uuid.uuid4().hex}.parquet"
    )
    write_table(path, table_name, rows)
    return path


def data_files(folder: str) -> set[Path]:
    """Return the Parquet files under ``folder``. Names are unique, so rewrites are detectable."""
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}


ELECTRICITY_ROWS = [
    reading(at("10:00:00"), "kitchen", 10),
    reading(at("10:00:59.999999"), "kitchen", 20),
    reading(at("10:01:00"), "kitchen", 30),
    reading(at("23:59:59.999999"), "kitchen", 40),
    reading(at("00:00:00", JAN_2), "kitchen", 50),
    reading(at("10:00:30"), "office", 90),
    reading(at("10:01:30"), "office", -10),
    reading(at("10:01:45"), "office", None),
    reading(at("10:02:00"), "garage", None),
    reading(at("10:03:00"), None, 5),
    reading(at("10:03:00"), None, 5),
    reading(at("10:03:10"), None, 20),
    reading(None, "kitchen", 7),
]
ACTIVITY_ROWS = [
    {"TIMESTAMP": at("10:00:00"), "RAW_INTENSITY": 10},
    {"TIMESTAMP": at("10:00:40"), "RAW_INTENSITY": 15},
    {"TIMESTAMP": at("10:02:00"), "RAW_INTENSITY": 30},
    {"TIMESTAMP": at("10:04:00"), "RAW_INTENSITY": 0},
    {"TIMESTAMP": at("10:05:00"), "RAW_INTENSITY": None},
    {"TIMESTAMP": None, "RAW_INTENSITY": 99},
]
EXPECTED_DAILY_ROWS = [
    (JAN_1, "kitchen", 10.0, 25.0, 40.0, 40.0, 30.0, 10.0),
    (JAN_1, "office", -10.0, 40.0, 90.0, 90.0, 90.0, -10.0),
    (JAN_1, "garage", None, None, None, None, None, None),
    (JAN_1, None, 5.0, 10.0, 20.0, 20.0, 5.0, 5.0),
    (JAN_2, "kitchen", 50.0, 50.0, 50.0, 50.0, 50.0, 50.0),
    (None, "kitchen", 7.0, 7.0, 7.0, 7.0, 7.0, 7.0),
]
EXPECTED_MINUTE_ROWS = [
    (None, 7.0, None),
    (None, None, 99.0),
    (at("10:00"), 40.0, 12.5),
    (at("10:01"), 10.0, None),
    (at("10:02"), None, 30.0),
    (at("10:03"), 10.0, None),
    (at("10:04"), None, 0.0),
    (at("10:05"), None, None),
    (at("23:59"), 40.0, None),
    (at("00:00", JAN_2), 50.0, None),
]
