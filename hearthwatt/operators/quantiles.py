"""Exact grouped quantiles that never sort or buffer a whole group in one task.

Rows are counted per distinct value, then aggregated into logarithmic buckets (bands). Cumulative
counts over a group's bands locate the quantile positions, and only the bands containing them are
sorted. A high-cardinality band is first narrowed in the same way to a finer bucket (a slice).

A double has a 52-bit mantissa. A band fixes about 4 bits and a slice 24 more, so a band has at
most about 2 ** 24 slices and a slice as many values. This bounds every sort, regardless of row
count or skew. The input is scanned once: all steps reuse the same shuffled counts, and Spark skips
the slicing step when no band needs it.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import quantile_position, log_bucket
from hearthwatt.operators.relations import null_safe_join, union_all

BANDS_PER_DOUBLING = 2**4
SLICES_PER_DOUBLING = 2**28
DENSE_BAND_THRESHOLD = 500_000


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    distinct: bool = False,
    split_by: Sequence[str] = (),
    roll_up: Column | None = None,
    tallies: Mapping[str, Column] | None = None,
    crowd: int = DENSE_BAND_THRESHOLD,
) -> DataFrame:
    """Compute ``readings``, ``min``, ``mean``, ``max`` and exact quantiles of ``value_col``.

    Returns one row per group, including null keys. Null values are ignored, but an all-null group
    is kept with null statistics. ``min`` and ``max`` ignore NaN unless all values are NaN,
    ``mean`` is NaN if any value is, and quantiles sort NaN last.

    Args:
        quantiles: output column name -> fraction from 0 to 1.
        weight: column holding each row's frequency, for pre-aggregated input.
        distinct: whether ``rows`` is stored with one row per value and group. If so, it is scanned
            directly, once per use, instead of being re-aggregated in a shuffle.
        split_by: extra columns available to ``roll_up`` and ``tallies``; not in the result.
        roll_up: array of structs identifying each group a row belongs to, for overlapping groups
            such as trailing weeks. The struct's fields are added to ``keys``. Only band counts
            are replicated per group, not input rows.
        tallies: output column name -> condition to count rows by, including null-valued rows.
        crowd: maximum distinct values in a band sorted without slicing. Affects only performance.
    """
    if not quantiles or not all(0 <= fraction <= 1 for fraction in quantiles.values()):
        raise ValueError(
            f"need at least one quantile, each from 0 to 1; got {dict(quantiles)}"
        )
    tallies = tallies or {}
    band_keys = ["_band", *keys, *split_by]

    value_keys = [*keys, *split_by, F.col(value_col).alias("_value")]
    if distinct:
        counts = rows.select(
            *value_keys, (F.col(weight) if weight else F.lit(1)).alias("_rows")
        )
    else:
        row_count = F.sum(weight) if weight else F.count("*")
        counts = rows.groupBy(*value_keys).agg(row_count.alias("_rows"))
    counts = counts.withColumn("_band", log_bucket("_value", BANDS_PER_DOUBLING))
    bands = counts.groupBy(*band_keys).agg(
        F.count("*").alias("_values"),
        F.sum("_rows").alias("_band_rows"),
        F.sum(F.col("_value").cast("double") * F.col("_rows")).alias("_sum"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    group_keys = list(keys)
    if roll_up is not None:
        group_keys += bands.select(F.inline(roll_up)).columns
        bands = bands.select("*", F.inline(roll_up))

    stat_cols = ["readings", *tallies, "min", "mean", "max"]
    positions = {
        name: quantile_position("readings", q) for name, q in quantiles.items()
    }
    target_bands = _filter_ranges_by_position(
        _with_group_totals(bands, group_keys, tallies), positions.values()
    )
    dense_bands, sparse_bands = (
        target_bands.filter(size_filter).select(
            *group_keys, *split_by, *stat_cols, "_band", "_below"
        )
        for size_filter in (F.col("_values") > crowd, F.col("_values") <= crowd)
    )
    slices = _split_into_slices(
        null_safe_join(counts, dense_bands, band_keys), dense_bands.columns, group_keys
    )
    target_ranges = union_all(
        [sparse_bands, _filter_ranges_by_position(slices, positions.values())]
    )

    value_window = Window.partitionBy("_band", "_slice", *group_keys).orderBy("_value")
    return (
        null_safe_join(counts, target_ranges, band_keys)
        .filter(F.col("_slice").isNull() | (F.col("_slice") == _slice_id()))
        .repartition(*group_keys)
        .withColumn("_through", F.col("_below") + F.sum("_rows").over(value_window))
        .groupBy(*group_keys)
        .agg(
            *(F.max(name).alias(name) for name in stat_cols),
            *(
                F.min(F.when(F.col("_through") > position, F.col("_value"))).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _with_group_totals(
    bands: DataFrame, group_keys: Sequence[str], tallies: Mapping[str, Column]
) -> DataFrame:
    """Add group statistics and the position range [_below, _through) to each band."""
    band_window = Window.partitionBy(*group_keys).orderBy("_band")
    preceding_window = band_window.rangeBetween(Window.unboundedPreceding, -1)
    peer_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_band_rows")).otherwise(0))

    non_null_count = count_rows_where(F.col("_low").isNotNull())
    max_non_nan = F.max(F.when(~F.isnan("_high"), F.col("_high")))
    return bands.withColumns(
        {
            "_below": F.coalesce(non_null_count.over(preceding_window), F.lit(0)),
            "_through": non_null_count.over(band_window),
            "_values": F.sum("_values").over(peer_window),
            "readings": non_null_count.over(group_window),
            "min": F.min("_low").over(group_window),
            "mean": F.try_divide(
                F.sum("_sum").over(group_window), non_null_count.over(group_window)
            ),
            "max": F.coalesce(
                max_non_nan.over(group_window), F.max("_high").over(group_window)
            ),
            **{
                name: count_rows_where(condition).over(group_window)
                for name, condition in tallies.items()
            },
        }
    )


def _slice_id() -> Column:
    return log_bucket("_value", SLICES_PER_DOUBLING)


def _split_into_slices(
    counts: DataFrame, band_cols: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Split bands into slices, each with its position range [_below, _through)."""
    slice_window = Window.partitionBy("_band", *group_keys).orderBy("_slice")
    preceding_window = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    positions = {
        "_below": F.col("_below")
        + F.coalesce(F.sum("_slice_rows").over(preceding_window), F.lit(0)),
        "_through": F.col("_below") + F.sum("_slice_rows").over(slice_window),
    }
    by_slice = counts.groupBy(*band_cols, _slice_id().alias("_slice"))
    return by_slice.agg(F.sum("_rows").alias("_slice_rows")).withColumns(positions)


def _filter_ranges_by_position(
    ranges: DataFrame, positions: Iterable[Column]
) -> DataFrame:
    """Keep bands or slices containing any of ``positions``, plus the null one of all-null groups."""
    conditions = [
        (F.col("_below") <= pos) & (pos < F.col("_through")) for pos in positions
    ]
    return ranges.filter(reduce(operator.or_, conditions, F.col("readings") == 0))
