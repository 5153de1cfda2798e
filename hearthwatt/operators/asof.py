"""As-of join: match each row to the nearest preceding or following row of another table.

Both sides are unioned and scanned in time order per key and time block, which avoids generating row
pairs and spreads a hot key over many tasks. Each block is seeded with the last match before it.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import MICROSECOND, time_bucket_index
from hearthwatt.functions.numeric import floor_divide
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.operators.sequences import BLOCK


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    time_col: str = "timestamp",
    tolerance: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row at or before its timestamp.

    All left rows are kept, with nulls in the added columns if unmatched. ``matched_at`` is the
    matched row's timestamp. Null keys and timestamps never match. Ties between right rows are
    broken by the greatest values. Pre-aggregate either side if it may have very many rows with the
    same key and timestamp.

    Args:
        tolerance: maximum time difference for a match, inclusive.
        forward: match the earliest right row at or after each left row instead.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    position = time_bucket_index(time_col, MICROSECOND) * (-1 if forward else 1)
    position_cols = {
        "_at": position,
        "_block": floor_divide(position, BLOCK // MICROSECOND),
    }

    left_rows = left.withColumns({**position_cols, "_asks": F.lit(True)})
    payload = F.struct("_at", F.col(time_col).alias("matched_at"), *value_cols).alias(
        "_offer"
    )
    right_rows = (
        right.filter(all_not_null(*keys, time_col))
        .withColumns(position_cols)
        .select(*keys, *position_cols, payload)
    )
    last_per_block = right_rows.groupBy(*keys, "_block").agg(
        F.max("_offer").alias("_offer")
    )
    if tolerance is None:
        block_seeds = _forward_fill_blocks(last_per_block, left_rows, keys)
    else:
        num_blocks = max(1, math.ceil(tolerance / BLOCK))
        later_blocks = F.sequence(F.col("_block") + 1, F.col("_block") + num_blocks)
        block_seeds = last_per_block.withColumn("_block", F.explode(later_blocks))

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_at"), F.asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = union_all([left_rows, right_rows, block_seeds])
    matched = combined.withColumn(
        "_offer", F.max("_offer").over(running_window)
    ).filter("_asks")
    if tolerance is not None:
        within_tolerance = (
            F.col("_at") - F.col("_offer._at") <= tolerance // MICROSECOND
        )
        matched = matched.withColumn(
            "_offer", F.when(within_tolerance, F.col("_offer"))
        )
    return matched.select(
        *left.columns, *(f"_offer.{name}" for name in ["matched_at", *value_cols])
    )


def _forward_fill_blocks(
    last_per_block: DataFrame, left_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each block with left rows, return the last right row across all earlier blocks."""
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = block_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        union_all(
            [left_rows.select(*keys, "_block", "_asks").distinct(), last_per_block]
        )
        .withColumn("_offer", F.max("_offer").over(preceding_window))
        .filter(F.col("_asks") & F.col("_offer").isNotNull())
        .drop("_asks")
    )
