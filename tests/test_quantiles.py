import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearthwatt.operators.quantiles import DENSE_BAND_THRESHOLD, describe
from tests.compare import assert_rows
from tests.small_tables import create_df

QUANTILES = {"p0": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p100": 1.0}


@pytest.fixture(
    params=[DENSE_BAND_THRESHOLD, 2, 0],
    ids=["no band narrowed", "some narrowed", "all narrowed"],
)
def crowd(request) -> int:
    return request.param


def compute_exact_summary(values: list[float]) -> tuple:
    ordered = sorted(values)
    quantile_values = (
        ordered[math.floor((len(ordered) - 1) * q + 0.5)] for q in QUANTILES.values()
    )
    return (
        len(ordered),
        ordered[0],
        math.fsum(ordered) / len(ordered),
        ordered[-1],
        *quantile_values,
    )


def test_quantile_ranks_round_half_up(spark):
    expected = [(1, 1, 1, 1), (2, 1, 2, 2), (4, 1, 3, 4), (6, 1, 4, 6), (11, 2, 6, 11)]
    expected += [(20, 2, 11, 19), (31, 3, 16, 30), (100, 6, 51, 95)]
    df = create_df(
        spark, "n int, v int", [(n, v + 1) for n, *_ in expected for v in range(n)]
    )
    assert_rows(
        describe(df, ["n"], "v", QUANTILES).select("n", "p05", "p50", "p95"), expected
    )


def test_handles_null_nan_and_infinity(spark, crowd):
    nan, inf = math.nan, math.inf
    groups = {
        "mixed": [1, nan, 3, None],
        "nan": [nan],
        None: [None],
        "inf": [-inf, 2, inf],
    }
    df = create_df(
        spark, "k string, v double", [(k, v) for k in groups for v in groups[k]]
    )
    assert_rows(
        describe(df, ["k"], "v", QUANTILES, crowd=crowd),
        [
            ("mixed", 3, 1.0, nan, 3.0, 1.0, 1.0, 3.0, nan, nan),
            ("nan", 1, *[nan] * 8),
            (None, 0, *[None] * 8),
            ("inf", 3, -inf, nan, inf, -inf, -inf, 2.0, inf, inf),
        ],
    )


def test_matches_full_sort_across_distributions(spark, crowd):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 6) for _ in range(3000)],
        "narrow": [230 + rng.random() / 1e6 for _ in range(3000)],
        "few values": [float(rng.randrange(-2, 3)) for _ in range(3000)],
    }
    df = create_df(
        spark, "k string, v double", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [(key, *compute_exact_summary(values)) for key, values in groups.items()]
    assert_rows(
        describe(df.repartition(5), ["k"], "v", QUANTILES, crowd=crowd), expected
    )


def test_supports_weights_conditional_counts_and_overlapping_groups(spark, crowd):
    rng = random.Random(4)
    rows = [
        ("k", rng.randrange(5), rng.randrange(40) / 4, rng.randint(1, 5))
        for _ in range(500)
    ]
    values = defaultdict(list)
    odd_counts = defaultdict(int)
    for _, part, value, weight in rows:
        for window in (part, part + 1):
            values[window] += [value] * weight
            odd_counts[window] += weight * (part % 2)

    result_df = describe(
        create_df(spark, "k string, part int, v double, w long", rows),
        ["k"],
        "v",
        QUANTILES,
        weight="w",
        split_by=["part"],
        roll_up=F.array(
            *(F.struct((F.col("part") + n).alias("window")) for n in (0, 1))
        ),
        tallies={"odd": F.col("part") % 2 == 1},
        crowd=crowd,
    ).select("window", "odd", "readings", "min", "mean", "max", *QUANTILES)
    assert_rows(
        result_df,
        [
            (window, odd_counts[window], *compute_exact_summary(values[window]))
            for window in values
        ],
    )


@pytest.mark.parametrize("quantiles", [{}, {"p": 1.5}])
def test_rejects_invalid_quantiles(spark, quantiles):
    with pytest.raises(ValueError, match="quantile"):
        describe(spark.range(1), ["id"], "id", quantiles)
