import math
import sys
from datetime import datetime

import pytest

from hearthwatt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    time_bucket_index,
)
from hearthwatt.functions.numeric import array_quantile, is_finite, pearson, log_bucket
from hearthwatt.functions.strict_json import parse_strict_json, get_string_field
from tests.compare import assert_rows, collect_rows
from tests.small_tables import create_df


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 31, 2, 30, 45),
        datetime(2024, 10, 27, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 30),
        datetime.min,
        datetime.max,
    ],
)
def test_floor_time_preserves_wall_clock_time(spark, moment):
    floored_df = create_df(spark, "t timestamp_ntz", [(moment,)]).select(
        floor_time("t", MINUTE)
    )
    assert floored_df.dtypes[0][1] == "timestamp_ntz"
    assert_rows(floored_df, [(moment.replace(second=0, microsecond=0),)])


@pytest.mark.parametrize(
    "step", [7 * SECOND, MINUTE, 7 * MINUTE, 90 * MINUTE, HOUR, DAY, 7 * DAY]
)
def test_time_bucket_index_uses_same_origin_for_any_step(spark, step):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 30),
        datetime(2024, 3, 31, 2, 30, 45),
    ]
    df = create_df(
        spark, "t timestamp_ntz", [(ts,) for ts in [*timestamps, datetime.max]]
    )
    expected = [(ts, (ts - datetime.min) // step) for ts in [*timestamps, datetime.max]]
    assert_rows(df.select("t", time_bucket_index("t", step)), expected)


def test_elapsed_ignores_dst_transition(spark):
    rows = [(datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 4, 30))]
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", rows)
    assert_rows(df.select(elapsed("a", "b", HOUR)), [(3.5,)])


def test_is_finite_rejects_nan_infinity_and_null(spark):
    values = [(v,) for v in (math.nan, math.inf, -math.inf, None, 0.0, -1e308)]
    assert_rows(
        create_df(spark, "v double", values).filter(is_finite("v")), [(0.0,), (-1e308,)]
    )


def test_log_bucket_preserves_sort_order(spark):
    magnitudes = [5e-324, 1e-300, 0.01, 1.0, 1.01, 6553.5, sys.float_info.max, math.inf]
    sorted_values = [
        None,
        *(-value for value in reversed(magnitudes)),
        0.0,
        *magnitudes,
        math.nan,
    ]
    df = create_df(spark, "place int, v double", enumerate(sorted_values))
    buckets = [
        bucket
        for (bucket,) in collect_rows(df.orderBy("place").select(log_bucket("v")))
    ]
    assert buckets == sorted(set(buckets))


def test_array_quantile_rounds_half_up(spark):
    df = create_df(spark, "a array<int>", [([40, 10, 30, 20],), ([],), (None,)])
    assert_rows(df.select(array_quantile("a", 0.5)), [(30,), (None,), (None,)])


def test_pearson_is_null_for_constant_column(spark):
    rows = [("flat", 0.1, float(n)) for n in range(3)] + [
        ("line", -2.0 * n, n) for n in range(3)
    ]
    result = (
        create_df(spark, "k string, x double, y double", rows)
        .groupBy("k")
        .agg(pearson("x", "y"))
    )
    assert_rows(result, [("flat", None), ("line", -1.0)])


def test_strict_json_rejects_malformed_input_and_non_string_fields(spark):
    # Synthetic inputs; all but the first two are deliberately malformed or of the wrong type.
    expected = [
        ('{"a": "\\u00e9"}', "é"),
        (' {"a": "1"}\n', "1"),
        ('{"a": 1}', None),
        ('{"a": "x"} tail', None),
        ('{"a": "x"}}', None),
        ('{"a": "x"}, "b": 1', None),
        ('{"a": "x"}, 1', None),
        ('{"a": "x"}]', None),
        ('{"a": "x', None),
        ("", None),
        (None, None),
    ]
    df = create_df(spark, "t string", [(text,) for text, _ in expected])
    assert_rows(df.select("t", get_string_field(parse_strict_json("t"), "a")), expected)
