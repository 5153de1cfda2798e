"""SCD Type 2 history of each device's room, name and firmware, built from out-of-order listings.

A late-arriving listing can split a version, and only the next listing shows when the old values
resumed. The listings are therefore stored too, each valid until the device's next one. A listing
can change the history only at its own timestamp and the next listing's, and both tables are
partitioned by time span, so a batch reads only a few partitions regardless of history length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import ORIGIN, timestamp_ntz_lit
from hearthwatt.operators.relations import (
    collect_dates,
    max_row_per_key,
    null_safe_join,
    all_not_null,
    union_all,
)
from hearthwatt.operators.runs import find_runs
from hearthwatt.operators.sequences import with_next
from hearthwatt.sources.catalog import (
    SENSORS,
    TableKey,
    partition_by_span,
    get_span_partitions,
)
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.scratch import Scratch

DEVICE_LISTINGS = TableKey(
    SENSORS, "state", "device_listings", partition_by_span("timestamp", "until")
)
DEVICE_HISTORY = TableKey(
    SENSORS, "silver", "device_history", partition_by_span("valid_from", "valid_to")
)

VERSIONED_COLUMNS = ("area", "friendly_name", "firmware")
_KEY_COLUMNS = ("device_id", "timestamp")
# Deduplication keeps the highest-ranked row per key. Unlisted rows are only boundary markers.
_RANKING_COLUMNS = ("listed", "received_at", *VERSIONED_COLUMNS)


def merge_device_listings(lake: Lake, batch_df: DataFrame) -> None:
    """Merge device listings into the history, recomputing only the devices in the batch."""
    listings_table = lake.derived(DEVICE_LISTINGS)
    history_table = lake.derived(DEVICE_HISTORY)
    with Scratch(lake.spark, "listings") as scratch:
        valid_df = batch_df.filter(all_not_null(*_KEY_COLUMNS)).withColumn(
            "listed", F.lit(True)
        )
        updates_df, _ = scratch.save(
            max_row_per_key(valid_df, _KEY_COLUMNS, _RANKING_COLUMNS)
        )
        device_ids = updates_df.select("device_id").distinct()

        def update_changed_devices(
            existing_df: DataFrame, transform: Callable[..., DataFrame]
        ) -> DataFrame:
            changed_df = transform(
                null_safe_join(existing_df, device_ids, ["device_id"], "left_semi")
            )
            return null_safe_join(
                existing_df, device_ids, ["device_id"], "left_anti"
            ).unionByName(changed_df)

        partitions = get_span_partitions(collect_dates(updates_df, "timestamp"))
        template_df = updates_df.withColumn("until", F.col("timestamp"))
        listings_table.merge(
            partitions,
            lambda existing_df: update_changed_devices(
                existing_df, lambda df: _merge_listing_intervals(df, updates_df)
            ),
            template_df,
        )

        merged_df, _ = scratch.save(
            listings_table.read_partitions(partitions, template_df).join(
                updates_df, [*_KEY_COLUMNS], "semi"
            )
        )
        boundaries = merged_df.select(
            "device_id", F.explode(F.array("timestamp", "until")).alias("timestamp")
        )
        partitions = get_span_partitions(collect_dates(boundaries, "timestamp"))
        boundary_listings = listings_table.read_partitions(
            partitions, template_df
        ).join(boundaries, [*_KEY_COLUMNS], "semi")
        validity_cols = (
            F.col("timestamp").alias(name) for name in ("valid_from", "valid_to")
        )
        history_table.merge(
            partitions,
            lambda existing_df: update_changed_devices(
                existing_df,
                lambda df: _apply_listings_to_versions(df, boundary_listings),
            ),
            like=updates_df.select("device_id", *validity_cols, *VERSIONED_COLUMNS),
        )


def _merge_listing_intervals(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Upsert listings into a subset of the stored ones, setting ``until`` to the next timestamp.

    Each device's sequence starts with an unlisted sentinel row at ``ORIGIN``, so that a listing
    earlier than all others can still find its successor.
    """
    sentinels = updates_df.select(
        "device_id", timestamp_ntz_lit(ORIGIN), F.lit(False)
    ).toDF(*_KEY_COLUMNS, "listed")
    known_devices = existing_df.filter(F.isnull("until")).select("device_id")
    ends = existing_df.filter(all_not_null("until")).select(
        "device_id", F.col("until").alias("timestamp")
    )
    combined_df = union_all(
        [
            existing_df,
            updates_df,
            sentinels.join(known_devices, "device_id", "anti"),
            ends,
        ]
    )
    intervals = with_next(
        max_row_per_key(combined_df, _KEY_COLUMNS, _RANKING_COLUMNS), ["device_id"]
    )
    return intervals.filter(all_not_null("listed")).withColumnRenamed(
        "next_timestamp", "until"
    )


def _apply_listings_to_versions(versions: DataFrame, listings: DataFrame) -> DataFrame:
    """Recompute a subset of the stored versions by applying the ``listings`` that fall within them.

    A version represents the listings it was built from. Its end is added as a marker with the
    lowest ``weight``, so it still closes there unless the next version is also in the input.
    """
    ends = (
        versions.filter(all_not_null("valid_to"))
        .select("device_id", "valid_to")
        .toDF(*_KEY_COLUMNS)
    )
    starts = versions.withColumnRenamed("valid_from", "timestamp")
    candidates = union_all(
        df.withColumn("weight", F.lit(priority))
        for priority, df in enumerate([ends, starts, listings])
    )
    boundaries = max_row_per_key(
        candidates, _KEY_COLUMNS, ["weight", *VERSIONED_COLUMNS]
    )
    boundaries = boundaries.withColumn("given", F.col("weight") > 0)
    return (
        find_runs(boundaries, ["device_id"], same=["given", *VERSIONED_COLUMNS])
        .filter("given")
        .withColumnsRenamed({"started_at": "valid_from", "next_at": "valid_to"})
        .select(*versions.columns)
    )
