"""``lag``, ``lead`` and running aggregates for skewed keys too large for one task.

A plain window sends all rows of a key to one task. Here each key's rows are split into blocks,
hourly by default. A pre-aggregated summary with one row per key and block supplies the context
each block needs from the others, as one extra row. The window is then partitioned by key and
block. The largest unit of work is one block of a key, or a key's block summaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR, time_bucket_index
from hearthwatt.operators.relations import (
    Measures,
    measure_aggregates,
    measure_values,
    union_all,
)
from hearthwatt.operators.sizing import repartition_by_size

BLOCK = HOUR


def time_block(time_col: Column | str) -> Column:
    """Return the index of the block containing ``time_col``."""
    return time_bucket_index(time_col, BLOCK)


def with_time_block(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add a ``_block`` column if it is not already present.

    Operators normally add and drop this column themselves. They preserve it if the caller added
    it, so a chain of operators over the same keys and time column needs only one shuffle.
    """
    return (
        df if "_block" in df.columns else df.withColumn("_block", time_block(time_col))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    order: Sequence[str] = ("timestamp",),
    within: timedelta | None = None,
) -> DataFrame:
    """Add ``previous_<name>`` for the ``order`` columns and ``columns``; null on a key's first row.

    Args:
        order: sort columns, unique together within a key. The first must be a non-null timestamp.
        within: maximum lookback, inclusive. A short lookback needs no block summary: rows near
            the end of a block are replicated into the next block instead.
    """
    return _with_neighbour(df, keys, columns, order, within, ahead=False)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    order: Sequence[str] = ("timestamp",),
    within: timedelta | None = None,
) -> DataFrame:
    """Add ``next_<name>`` columns; the ``lead`` counterpart of :func:`with_previous`."""
    return _with_neighbour(df, keys, columns, order, within, ahead=True)


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    within: timedelta | None,
    ahead: bool,
) -> DataFrame:
    prefix, direction = ("next", F.desc) if ahead else ("previous", F.asc)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*map(direction, order))
    neighbour_cols = {
        f"{prefix}_{name}": F.lag(name).over(block_window)
        for name in [*order, *columns]
    }

    time_col = F.col(order[0])
    blocked_df = with_time_block(df, order[0]).withColumn("_own_block", F.col("_block"))
    if within is None:
        padded_df = union_all(
            [blocked_df, _shift_boundary_rows(blocked_df, keys, columns, order, ahead)]
        )
    else:
        target_blocks = F.sequence(
            "_block", time_block(time_col + F.lit(-within if ahead else within))
        )
        padded_df = repartition_by_size(
            blocked_df.withColumn("_block", F.explode(target_blocks)), *keys, "_block"
        )
        neighbour_time = F.lag(time_col).over(block_window)
        in_range = (
            neighbour_time <= time_col + F.lit(within)
            if ahead
            else time_col <= neighbour_time + F.lit(within)
        )
        neighbour_cols = {
            name: F.when(in_range, value) for name, value in neighbour_cols.items()
        }
    result_df = padded_df.withColumns(neighbour_cols).filter(
        F.col("_own_block") == F.col("_block")
    )
    return result_df.select(*df.columns, *neighbour_cols)


def _shift_boundary_rows(
    blocked_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    ahead: bool,
) -> DataFrame:
    """Shift each block's last row to the key's next block (first row to previous if ``ahead``)."""
    direction, boundary_agg, boundary_agg_by = (
        (F.desc, F.min, F.min_by) if ahead else (F.asc, F.max, F.max_by)
    )
    time_col, *tiebreakers = order
    sort_key = F.struct(*order) if tiebreakers else F.col(time_col)
    target_block = F.lead("_block").over(
        Window.partitionBy(*keys).orderBy(direction("_block"))
    )
    return (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            boundary_agg(time_col).alias(time_col),
            *(
                boundary_agg_by(name, sort_key).alias(name)
                for name in [*tiebreakers, *columns]
            ),
        )
        .withColumn("_block", target_block)
        .filter(F.col("_block").isNotNull())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    order: str = "timestamp",
    block: Column | None = None,
) -> DataFrame:
    """Add each measure as a running aggregate per key, sorted by ``order`` and including ties.

    Args:
        block: a non-decreasing bucketing expression over ``order``. Required only if
            ``order`` is not a timestamp; see :func:`hearthwatt.functions.numeric.log_bucket`.
    """
    blocked_df = (
        with_time_block(df, order) if block is None else df.withColumn("_block", block)
    )
    values_df = blocked_df.select(
        "*", F.lit(True).alias("_own"), *measure_values(measures)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        values_df.groupBy(*keys, "_block")
        .agg(*measure_aggregates(measures))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, (agg_func, _) in measures.items()
            }
        )
    )

    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(order)
    )
    running_cols = {
        name: agg_func(name).over(running_window)
        for name, (agg_func, _) in measures.items()
    }
    combined_df = union_all([values_df, prefix_aggregates]).withColumns(running_cols)
    return combined_df.filter("_own").select(*df.columns, *measures)
