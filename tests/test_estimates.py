"""Sketch-based estimates match the exact results within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions.clock import timestamp_ntz_lit
from hearthwatt.plans import estimates
from hearthwatt.registry import QUERIES
from hearthwatt.sources.catalog import MESSAGE_TABLES
from tests.awkward import SCHEMAS
from tests.compare import query_duckdb, connect
from tests.small_tables import at

MESSAGES_SQL = " UNION ALL ".join(
    f'SELECT "timestamp"::DATE AS d, device_id, home_id FROM {name}'
    for name in MESSAGE_TABLES
)


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_rank_error_within(row, sorted_values: list[float], max_error: float) -> None:
    last_index = len(sorted_values) - 1
    assert row.p05 <= row.p50 <= row.p95
    for value, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
        low = math.floor(last_index * (q - max_error))
        high = math.ceil(last_index * (q + max_error))
        assert sorted_values[low] <= value <= sorted_values[high]


def roughly(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_quantiles(spark, folder):
    sql = """SELECT "timestamp"::DATE, area, list(power ORDER BY power)
             FROM electricity WHERE isfinite(power) GROUP BY 1, 2"""
    exact = {(day, area): values for day, area, values in query_duckdb(folder, sql)}
    for row in QUERIES["approx_power_by_area_and_date"](spark, folder).collect():
        values = exact.pop((row.timestamp, row.area))
        assert (row.readings, row.min, row.max) == (len(values), values[0], values[-1])
        assert row.mean == pytest.approx(sum(values) / len(values))
        assert_rank_error_within(row, values, 0.01)
    assert not exact


def test_active_devices(spark, folder):
    sql = f"""WITH sent AS ({MESSAGES_SQL})
              SELECT d, count(*), count(DISTINCT device_id), count(DISTINCT home_id),
                     (SELECT count(DISTINCT device_id) FROM sent w
                      WHERE w.d BETWEEN s.d - 6 AND s.d)
              FROM sent s WHERE d IS NOT NULL GROUP BY d ORDER BY d"""
    expected = [
        (day, n_rows, *map(roughly, counts))
        for day, n_rows, *counts in query_duckdb(folder, sql)
    ]
    assert (
        sorted(map(tuple, QUERIES["approx_active_devices"](spark, folder).collect()))
        == expected
    )


def test_chatty_devices_reports_heavy_hitters(spark, folder):
    sql = f"SELECT device_id, count(*) FROM ({MESSAGES_SQL}) WHERE device_id IS NOT NULL GROUP BY 1"
    exact = Counter(dict(query_duckdb(folder, sql)))
    total = exact.total()
    heavy_hitters = QUERIES["approx_chatty_devices"](spark, folder).collect()
    assert {row.device_id for row in heavy_hitters} >= {
        d for d in exact if exact[d] >= 0.002 * total
    }
    for device, messages, total_messages in heavy_hitters:
        assert exact[device] >= 0.001 * total
        assert (messages, total_messages) == (
            pytest.approx(exact[device], abs=total / 1000),
            total,
        )


def test_column_profile(spark, folder):
    profile = QUERIES["raw_column_profile"](spark, folder).collect()
    assert len(profile) == sum(map(len, SCHEMAS.values()))
    with connect(folder) as connection:
        for table, column, *actual in profile:
            sql = f"""SELECT count(*), count(*) - count(v), count(*) FILTER (v::VARCHAR LIKE '%nan'
                             AND typeof(v) = 'DOUBLE'), count(DISTINCT v)
                      FROM (SELECT "{column}" AS v FROM {table})"""
            [(*counts, n_distinct)] = connection.execute(sql).fetchall()
            assert actual == [*counts, roughly(n_distinct)], (table, column)


@pytest.fixture
def many_devices(spark):
    """High-cardinality data far beyond sketch capacity; device 0 has a third of the rows."""
    row_id = F.col("id")
    return spark.range(600_000, numPartitions=6).select(
        timestamp_ntz_lit(at("12:00")).alias("timestamp"),
        F.lit("hall").alias("area"),
        row_id.cast("double").alias("power"),
        F.when(row_id % 3 == 0, 0)
        .when(row_id % 300 == 1, 1)
        .otherwise(row_id)
        .alias("device_id"),
        F.lit(None).cast("long").alias("home_id"),
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(many_devices):
    [sketch_row] = estimates.daily_power_sketches(many_devices).collect()
    assert len(sketch_row.sketch) < 60_000

    [daily_row] = estimates.active_devices([many_devices]).collect()
    assert (daily_row.devices, daily_row.homes) == (roughly(398_002), 0)

    heavy_hitters = {
        row[0]: row[1] for row in estimates.chatty_devices([many_devices]).collect()
    }
    assert heavy_hitters == pytest.approx({0: 200_000, 1: 2000}, abs=600)
