"""Merge change batches into stored tables. Results do not depend on batch order or boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.operators.relations import max_row_per_key, null_safe_join, all_not_null
from hearthwatt.plans.readings import normalize_activity_columns
from hearthwatt.plans.wearables import LATEST_SAMPLE_ORDER
from hearthwatt.sources.catalog import WEARABLES, TableKey, partition_by_date
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.tables import DerivedTable, Partition

CURRENT_SAMPLES = TableKey(
    WEARABLES, "silver", "activity_current", partition_by_date("timestamp")
)
KEYLESS_SAMPLES = TableKey(
    WEARABLES, "silver", "activity_without_key", partition_by_date("synced_at")
)

_KEY_COLUMNS = ("device_id", "timestamp")
# Broadcasting this many row hashes produces a lookup table of about 100 MB.
MAX_BROADCAST_HASHES = 2_000_000


def upsert(
    table: DerivedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> set[Partition]:
    """Upsert rows, keeping the existing or incoming row that is greatest by ``order_by`` per key.

    Reads and rewrites only the partitions affected by ``updates_df``, and returns them. The keys
    must determine a row's partition, and ``order_by`` must list all non-key columns.
    """
    affected_partitions = set(table.partitions_of(updates_df))

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        return max_row_per_key(
            existing_df.unionByName(updates_df), keys, order_by
        ).select(*updates_df.columns)

    table.merge(affected_partitions, merge_updates, like=updates_df)
    return affected_partitions


def insert_unseen(table: DerivedTable, rows: DataFrame) -> int:
    """Append distinct rows not already in the table, matching null to null and NaN to NaN.

    Duplicates always share a partition, so only the batch's partitions are compared. For a small
    batch, existing rows are first filtered with a broadcast semi-join on the row hash, so that
    almost none are shuffled apart from actual duplicates.
    """
    partition_counts = table.partitions_of(rows)
    existing_df = table.read_partitions(partition_counts, like=rows)
    if table.exists() and sum(partition_counts.values()) <= MAX_BROADCAST_HASHES:
        row_hash = F.xxhash64(*rows.columns)
        batch_hashes = F.broadcast(rows.select(row_hash.alias("_hash")))
        existing_df = existing_df.join(
            batch_hashes, row_hash == F.col("_hash"), "left_semi"
        )
    return table.append(
        null_safe_join(rows.distinct(), existing_df, rows.columns, "left_anti")
    )


def merge_activity(lake: Lake, batch: DataFrame) -> None:
    """Upsert the latest wearable sample per device and timestamp; store null-key rows separately.

    Identical null-key rows are deduplicated. Syncs overlap and batches get replayed, and without
    a key a duplicate is indistinguishable from a separate sample.
    """
    samples = normalize_activity_columns(batch).select(
        *_KEY_COLUMNS,
        "user_id",
        "home_id",
        "raw_intensity",
        "steps",
        "heart_rate",
        "raw_kind",
        "synced_at",
    )
    order_by = (*LATEST_SAMPLE_ORDER, "user_id", "home_id")
    upsert(
        lake.derived(CURRENT_SAMPLES),
        samples.filter(all_not_null(*_KEY_COLUMNS)),
        _KEY_COLUMNS,
        order_by,
    )
    insert_unseen(
        lake.derived(KEYLESS_SAMPLES), samples.filter(~all_not_null(*_KEY_COLUMNS))
    )
