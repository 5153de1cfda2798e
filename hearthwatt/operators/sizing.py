"""Scale the number of shuffle partitions with the input size.

A high-cardinality aggregate holds nearly all of a task's input in a hash table, at many times its
shuffled size. Spark sizes tasks by shuffle bytes and never exceeds the session's shuffle partition
count, so these steps repartition explicitly.
"""

import math

from pyspark.sql import DataFrame

# On-disk input bytes per task: about a quarter of a million sensor messages in Parquet.
TASK_BYTES = 4 << 20
# A shuffle has one block per map/reduce task pair, so only the session config may exceed this cap.
MAX_TASKS = 4096


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate a partition count from the source tables' size statistics, without a scan.

    Returns None if the default parallelism is sufficient or the size is unknown.
    """
    spark = rows.sparkSession
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    num_partitions = math.ceil(
        sum(size for size in sizes if size != unknown_size) / TASK_BYTES
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return min(
        num_partitions,
        max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for an aggregate or window. Small inputs are returned unchanged."""
    num_partitions = estimate_num_partitions(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows
