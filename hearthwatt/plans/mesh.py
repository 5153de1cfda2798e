"""Zigbee mesh topology, derived from each device's latest listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.parents import count_descendants, trace_routes
from hearthwatt.operators.relations import max_row_per_key, all_not_null

HUB_TYPE = "Coordinator"


def _get_latest_links(zigbee_devices: DataFrame) -> DataFrame:
    latest_df = max_row_per_key(
        zigbee_devices.filter(all_not_null("device_id")),
        ["device_id"],
        ["timestamp", "parent_id", "link_quality", "device_type"],
    )
    is_hub = F.col("device_type").eqNullSafe(HUB_TYPE)
    return latest_df.select(
        F.col("device_id").alias("node"),
        F.when(~is_hub, F.col("parent_id")).alias("parent"),
        is_hub.alias("is_root"),
        F.col("link_quality").alias("strength"),
    )


def mesh_routes(zigbee_devices: DataFrame) -> DataFrame:
    """Trace each device's route to its hub, returning the status, hop count and weakest link.

    The status is ``broken`` if the route reaches a null or unlisted parent, and ``loop`` if it
    contains a cycle. ``weakest_link`` is the lowest non-null link quality along the route.
    """
    return trace_routes(_get_latest_links(zigbee_devices)).select(
        F.col("node").alias("device_id"),
        "status",
        F.col("root").alias("root_id"),
        F.col("hops").cast("int"),
        F.col("weakest").alias("weakest_link"),
    )


def mesh_router_load(zigbee_devices: DataFrame) -> DataFrame:
    """For each relaying device, count the devices that would lose their route if it failed.

    ``children`` counts direct children, ``dependants`` counts all descendants, and ``max_depth`` is
    the hop count to the deepest one. A device is never its own descendant, even in a cycle.
    """
    routers_df = count_descendants(_get_latest_links(zigbee_devices)).filter(
        F.col("descendants") > 0
    )
    return routers_df.select(
        F.col("node").alias("device_id"),
        "children",
        F.col("descendants").alias("dependants"),
        F.col("depth").cast("int").alias("max_depth"),
    )
