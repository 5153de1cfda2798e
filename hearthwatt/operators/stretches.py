"""Incremental sessionization using closed intervals [``started_at``, ``ended_at``].

Existing sessions can be merged with new events without reprocessing the old events. Both are
reduced to at most one interval per key and ``max_gap``-sized time bucket, so the number of a key's
rows in one task is bounded by the time range, regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import time_bucket_index
from hearthwatt.operators.relations import Measures


def points_to_intervals(
    points: DataFrame, keys: Sequence[str], max_gap: timedelta, time: str = "timestamp"
) -> DataFrame:
    """Return one interval per key and ``max_gap``-sized time bucket, with its ``points`` count.

    No gap within a bucket can exceed ``max_gap``.
    """
    by_bucket = points.groupBy(*keys, time_bucket_index(time, max_gap).alias("_step"))
    return by_bucket.agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        F.count("*").alias("points"),
    ).drop("_step")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    The result has the ``keys``, ``started_at``, ``ended_at``, the measures, and ``next_at``: the
    start of the key's next interval, null for the last.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_after_gap", F.col("started_at") > max_previous_end + F.lit(max_gap)
        )
        .withColumn("_gaps", F.count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_gaps")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in (measures or {}).items()
            ),
        )
        .withColumn("next_at", F.lead("started_at").over(key_window))
        .drop("_gaps")
    )
