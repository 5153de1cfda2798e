"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, long chains converge in few iterations, and the neighbours of a high-degree node are
only ever aggregated with ``min``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.relations import null_safe_join
from hearthwatt.sources.scratch import Scratch


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``component``, its smallest connected node.

    Each key defines a separate graph. The smallest node of each component has no output row.
    """
    scratch = Scratch(edges.sparkSession, "components")
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        *keys, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("target")
    )
    stars, changed_count = scratch.save(directed_edges.distinct())
    while changed_count:
        stars, changed_count = scratch.save(
            _small_star(_large_star(stars, keys), keys), counting=F.col("moved")
        )
    return stars.select(*keys, "node", F.col("target").alias("component"))


def _min_target_per_node(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("target").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if smaller than the target."""
    next_hops = _min_target_per_node(edges, keys).withColumnRenamed("node", "target")
    return null_safe_join(edges, next_hops, [*keys, "target"], "left").select(
        *keys,
        "node",
        F.coalesce("lowest", "target").alias("target"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each node's edge to its smallest target, and connect its other targets to that one."""
    is_non_min_target = F.col("target") != F.col("lowest")
    return (
        null_safe_join(edges, _min_target_per_node(edges, keys), [*keys, "node"])
        .select(
            *keys,
            F.when(is_non_min_target, F.col("target"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("target"),
            (F.col("moved") | is_non_min_target).alias("moved"),
        )
        .groupBy(*keys, "node", "target")
        .agg(F.max("moved").alias("moved"))
    )
