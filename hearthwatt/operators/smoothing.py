"""Exponential smoothing of irregular readings, without walking a key's history row by row.

The recurrence ``s = w * previous s + (1 - w) * value`` unrolls into a sum in which each reading
adds ``(1 - w) * value`` and then fades by half every half-life. Faded to a common instant, such
terms add up in a running sum: first within each time block, then across a key's blocks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import elapsed, time_bucket_index, time_bucket_start
from hearthwatt.functions.numeric import floor_divide

HALF_LIVES_PER_BLOCK = 2
# An era is short enough that fading by one is still a normal double (2 ** -540), and long enough
# that fading by two is exactly 0. Looking two eras back therefore takes in the whole history.
BLOCKS_PER_SUPERBLOCK = 270


def with_smoothed(
    rows: DataFrame, keys: Sequence[str], value: str, half_life: timedelta, output: str
) -> DataFrame:
    """Add ``output``: ``value`` smoothed over the key's whole history, starting from its first.

    Keys and ``timestamp`` must be present and distinct together, and ``value`` finite.
    """
    block = HALF_LIVES_PER_BLOCK * half_life

    def fade(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, elapsed(start, end, half_life))

    block_end = time_bucket_start(F.col("_block") + 1, block)
    in_block = Window.partitionBy(*keys, "_block").orderBy("timestamp")
    gain = 1 - fade(F.lag("timestamp").over(in_block), "timestamp")
    # Known not to be null, the number draws no filter that would keep the two uses of ``terms``
    # from sharing one shuffle.
    number = F.coalesce(time_bucket_index("timestamp", block), F.lit(0))
    # A block's first reading gets no term here: its gain depends on the block before.
    terms = (
        rows.withColumn("_block", number)
        .withColumn("_fade", fade("timestamp", block_end))
        .withColumn(
            "_term", F.coalesce(gain * F.col(value) * F.col("_fade"), F.lit(0.0))
        )
    )

    blocks = terms.groupBy(*keys, "_block").agg(
        F.min("timestamp").alias("_first_at"),
        F.max("timestamp").alias("_last_at"),
        F.min_by(F.col(value) * F.col("_fade"), "timestamp").alias("_first"),
        F.sum("_term").alias("_rest"),
    )
    previous_at = F.lag("_last_at").over(Window.partitionBy(*keys).orderBy("_block"))
    first_gain = F.coalesce(1 - fade(previous_at, "_first_at"), F.lit(1.0))
    openings = _compute_initial_sums(
        blocks.withColumn("_first", first_gain * F.col("_first")), keys
    )

    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        terms.withColumn("_sum", F.sum("_term").over(so_far))
        .join(openings, [*keys, "_block"])
        .withColumn(output, (F.col("_opening") + F.col("_sum")) / F.col("_fade"))
        .select(*rows.columns, output)
    )


def _compute_initial_sums(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per block, its first term plus all terms of earlier blocks, faded to the block's end."""
    era_fade = 0.5 ** (HALF_LIVES_PER_BLOCK * BLOCKS_PER_SUPERBLOCK)
    blocks_left = (
        BLOCKS_PER_SUPERBLOCK - 1 - F.pmod("_block", F.lit(BLOCKS_PER_SUPERBLOCK))
    )
    to_era_end = F.pow(0.5, HALF_LIVES_PER_BLOCK * blocks_left)
    total = (F.col("_first") + F.col("_rest")) * to_era_end

    this_era = Window.partitionBy(*keys, "_era").orderBy("_block")
    eras = Window.partitionBy(*keys).orderBy("_era")
    same, one_back, two_back = (
        F.coalesce(F.sum(total).over(frame), F.lit(0.0)) / to_era_end
        for frame in (
            this_era.rowsBetween(Window.unboundedPreceding, -1),
            eras.rangeBetween(-1, -1),
            eras.rangeBetween(-2, -2),
        )
    )
    opening = F.col("_first") + same + era_fade * (one_back + era_fade * two_back)
    with_era = blocks.withColumn(
        "_era", floor_divide(F.col("_block"), BLOCKS_PER_SUPERBLOCK)
    )
    return with_era.select(*keys, "_block", opening.alias("_opening"))
