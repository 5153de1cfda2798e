"""Group each key's rows into runs (gaps and islands): sessions, or periods with a constant value.

Rows are first merged within each time block. Only a block's first and last segments can belong to
a longer run, so only those two are merged across the key's blocks in a second pass.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.operators.relations import Measures, measure_aggregates, measure_values
from hearthwatt.operators.sequences import with_time_block


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    *,
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
    measures: Measures | None = None,
    start: str = "timestamp",
    end: str | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows satisfying ``same``/``max_gap``.

    The result has the ``keys`` and ``same`` columns, ``started_at``, ``ended_at``, ``next_at``
    (the start of the key's next run, null for the last) and the measures.

    Args:
        same: columns that must be constant within a run, using null-safe equality.
        max_gap: maximum time allowed between one row's end and the next row's start.
        start: start time column; must be non-null and unique within a key.
        end: end time column, for rows that represent intervals. Intervals must not overlap.
    """
    measures = measures or {}

    def merge_segments(segments: DataFrame) -> DataFrame:
        segment_window = Window.partitionBy(*keys, "_lane").orderBy("started_at")
        previous_end = F.lag("ended_at").over(segment_window)
        continues_run = F.col("_leads_lane") & previous_end.isNotNull()
        for name in same:
            continues_run &= F.col(name).eqNullSafe(F.lag(name).over(segment_window))
        if max_gap is not None:
            continues_run &= F.col("started_at") <= previous_end + F.lit(max_gap)
        flagged_segments = segments.withColumns(
            {
                "_starts_run": ~continues_run,
                "_leads_lane": previous_end.isNull(),
                "next_at": F.coalesce(
                    "next_at", F.lead("started_at").over(segment_window)
                ),
            }
        )
        running_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged_segments.withColumn(
                "_run", F.count_if("_starts_run").over(running_window)
            )
            .groupBy(*keys, "_lane", "_run", *same)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.max_by("next_at", "started_at").alias("next_at"),
                F.max("_leads_lane").alias("_leads_lane"),
                *measure_aggregates(measures),
            )
        )

    # A segment can merge with its predecessor only if it was first in its window partition
    # (``_lane``) in the previous pass. Initially, each row counts as its own partition.
    initial_segments = with_time_block(df, start).select(
        *keys,
        F.col("_block").alias("_lane"),
        *same,
        F.col(start).alias("started_at"),
        F.col(end or start).alias("ended_at"),
        F.lit(None).cast("timestamp_ntz").alias("next_at"),
        F.lit(True).alias("_leads_lane"),
        *measure_values(measures),
    )
    is_interior = ~F.col("_leads_lane") & F.col("next_at").isNotNull()
    runs = merge_segments(
        merge_segments(initial_segments).withColumn(
            "_lane", F.when(is_interior, F.col("_lane"))
        )
    )
    return runs.select(*keys, *same, "started_at", "ended_at", "next_at", *measures)
