"""Operators on parent-pointer graphs, which may have arbitrary depth and contain cycles.

All algorithms use pointer doubling, so a path of n edges takes about log2(n) iterations and the
state stays at one row per node: ancestor lists are never materialized. Each iteration is
checkpointed to scratch storage to truncate the lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.relations import null_safe_join
from hearthwatt.sources.scratch import Scratch


def trace_routes(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` until reaching one with ``is_root`` set.

    ``status`` is ``routed``, ``broken`` (a null or unknown parent) or ``loop``. Routed nodes also
    get ``root``, ``hops`` and ``weakest``, the path's minimum ``strength`` excluding the root.
    """
    scratch = Scratch(nodes.sparkSession, "routes")
    is_root = F.col("is_root")
    is_pending = F.col("status").isNull()
    first_hop = nodes.select(
        "node",
        F.when(is_root, "routed")
        .when(F.col("parent").isNull(), "broken")
        .alias("status"),
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("pointer"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("hops"),
        F.when(~is_root, F.col("strength")).alias("weakest"),
    )
    routes, num_pending = scratch.save(first_hop, counting=is_pending)

    # If an iteration resolves no nodes, all remaining nodes lead into a cycle.
    prev_num_pending = None
    while num_pending not in (0, prev_num_pending):
        advanced = _join_pointer_state(routes.filter(is_pending), routes).select(
            "node",
            F.when(F.col("ahead").isNull(), "broken").otherwise(F.col("ahead.status")),
            "ahead.pointer",
            F.col("hops") + F.col("ahead.hops"),
            F.least("weakest", "ahead.weakest"),
        )
        prev_num_pending = num_pending
        routes, num_pending = scratch.save(
            routes.filter(~is_pending).union(advanced), counting=is_pending
        )

    is_routed = F.col("status") == "routed"
    return routes.select(
        "node",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(is_routed, F.col("pointer")).alias("root"),
        F.when(is_routed, F.col("hops")).alias("hops"),
        F.when(is_routed, F.col("weakest")).alias("weakest"),
    )


def count_descendants(nodes: DataFrame) -> DataFrame:
    """For each ``node``, count the other nodes that reach it through ``parent`` pointers.

    Returns ``children``, ``descendants`` and ``depth``, the maximum hops from any descendant.
    """
    scratch = Scratch(nodes.sparkSession, "descendants")
    parent = F.nullif("parent", "node").alias("parent")
    subtrees, num_cycle_nodes = _compute_subtree_stats(
        nodes.select("node", parent), scratch
    )
    node_stats = subtrees.filter(~F.col("growing")).select("node", "size", "depth")
    if num_cycle_nodes:
        node_stats = node_stats.unionByName(_compute_cycle_stats(subtrees, scratch))

    child_counts = subtrees.groupBy(F.col("parent").alias("node")).count()
    return node_stats.join(child_counts, "node", "left").select(
        "node",
        F.coalesce("count", F.lit(0)).alias("children"),
        (F.col("size") - 1).alias("descendants"),
        "depth",
    )


def _join_pointer_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``ahead``: the state of the node referenced by ``pointer``, or null if unmatched."""
    pointer_state = state.select(
        F.col("node").alias("pointer"), F.struct(*state.columns).alias("ahead")
    )
    return df.join(pointer_state, "pointer", "left")


def _compute_subtree_stats(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return each node's subtree size and depth, and the number of nodes on cycles.

    Each node aggregates the nodes fewer than ``stride`` edges below it and points to the ancestor
    ``stride`` edges above. Propagating its aggregates to that ancestor doubles the stride. Only
    nodes on a cycle stay ``growing`` indefinitely; their statistics are not valid.
    """
    initial_cols = {
        "pointer": F.col("parent"),
        "size": F.lit(1).cast("long"),
        "depth": F.lit(0).cast("long"),
        "growing": F.lit(True),
    }
    state, num_growing = scratch.save(
        edges.withColumns(initial_cols), counting=F.col("growing")
    )

    stride, prev_num_growing = 1, None
    while num_growing not in (0, prev_num_growing):
        descendant_stats = state.groupBy(F.col("pointer").alias("node")).agg(
            F.sum("size").alias("added"), (F.max("depth") + stride).alias("deeper")
        )
        next_state = (
            _join_pointer_state(state, state.select("node", "pointer"))
            .join(descendant_stats, "node", "left")
            .select(
                "node",
                "parent",
                "ahead.pointer",
                (F.col("size") + F.coalesce("added", F.lit(0))).alias("size"),
                F.greatest("depth", "deeper").alias("depth"),
                F.col("added").isNotNull().alias("growing"),
            )
        )
        stride, prev_num_growing = 2 * stride, num_growing
        state, num_growing = scratch.save(next_state, counting=F.col("growing"))
    return state, num_growing


def _compute_cycle_stats(subtrees: DataFrame, scratch: Scratch) -> DataFrame:
    """Return size and depth for cycle nodes, each reachable from its whole connected component.

    A tree attached ``j`` edges ahead of a node is ``length - j`` edges around the cycle from
    reaching it. The node's depth is therefore the cycle length plus its ``lead``: the maximum
    ``tree depth - j``. Each cycle is labelled with its minimum node ID.
    """
    attached_trees = (
        subtrees.filter(~F.col("growing"))
        .groupBy("parent")
        .agg(F.sum("size").alias("tree_size"), (F.max("depth") + 1).alias("tree_depth"))
    )
    cycle_nodes = subtrees.filter("growing").join(attached_trees, "parent", "left")
    state = cycle_nodes.select(
        "node",
        F.col("parent").alias("pointer"),
        F.col("parent").alias("loop"),
        (F.coalesce("tree_size", F.lit(0)) + 1).alias("size"),
        (F.coalesce("tree_depth", F.lit(0)) - 1).alias("lead"),
    )

    stride, num_relabelled = 1, None
    while num_relabelled != 0:
        next_state = _join_pointer_state(state, state).select(
            "node",
            "ahead.pointer",
            F.least("loop", "ahead.loop").alias("loop"),
            "size",
            F.greatest("lead", F.col("ahead.lead") - stride).alias("lead"),
            (F.col("ahead.loop") < F.col("loop")).alias("renamed"),
        )
        state, num_relabelled = scratch.save(next_state, counting=F.col("renamed"))
        stride *= 2

    cycle_totals = state.groupBy("loop").agg(
        F.count("*").alias("length"), F.sum("size").alias("total")
    )
    return null_safe_join(state, cycle_totals, ["loop"]).select(
        "node",
        F.col("total").alias("size"),
        (F.col("length") + F.col("lead")).alias("depth"),
    )
