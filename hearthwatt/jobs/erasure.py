"""Erase a home's data on request.

Jobs never modify the collector's tables, so erasure runs on a *managed lake*: copies of the sources
bucketed by home, plus the daily and minute tables built from them. Erasing a home rewrites one
bucket of each copy, along with the partition for rows with a null ``home_id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.jobs.build import CORE_TABLES, write_table
from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.sources.catalog import SOURCES
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.sources.scratch import Scratch
from hearthwatt.sources.tables import DerivedTable, StorageError

MANAGED_LAYER = "managed"


@dataclass(frozen=True)
class ErasureResult:
    """Row counts of a stored table before and after an erasure."""

    table_name: str
    rows_before: int
    rows_after: int


def get_managed_lake(lake: Lake) -> Lake:
    """Return a lake whose sources are the managed copies. Any query or job can run on it."""
    config = replace(
        lake.config,
        sensor_root=f"{lake.config.sensor_root}/{MANAGED_LAYER}",
        wearable_root=f"{lake.config.wearable_root}/{MANAGED_LAYER}",
        locations={},
    )
    return Lake(lake.spark, config)


def store_managed_copies(lake: Lake) -> None:
    """Copy every source that has data, and build the daily and minute tables from the copies.

    The copies are fully overwritten, so an erased home still in the sources must be erased again.
    """
    for name in SOURCES:
        if lake.source(name).exists():
            _get_managed_copy(lake, name).replace(lake.source(name).read())
    for key in CORE_TABLES:
        write_table(get_managed_lake(lake), key)


def erase_home(lake: Lake, home_id: int | None) -> list[ErasureResult]:
    """Delete a home from the managed lake, verify against storage, and return per-table counts.

    A row is deleted if its ``home_id`` matches, or if it is null and the row's device, wearer or
    band is associated with the home. Null-home rows are deleted first, while the home's own rows
    still identify them, so an interrupted run is safe to retry. Passing None deletes nothing.
    """
    managed_lake = get_managed_lake(lake)
    copies = {
        name: _get_managed_copy(lake, name)
        for name in SOURCES
        if managed_lake.source(name).exists()
    }
    if not copies:
        raise StorageError(
            "there are no managed copies to erase from; store them first"
        )
    for table in copies.values():
        table.recover()
    tables = copies | {key.name: managed_lake.derived(key) for key in CORE_TABLES}
    counts_before = _count_rows_by_table(tables)
    is_target_home = F.col("home_id") == F.lit(home_id).cast("long")

    with Scratch(lake.spark, "erasure") as scratch:
        device_id_dfs = (
            _extract_device_ids(name, table.read().filter(is_target_home))
            for name, table in copies.items()
        )
        device_ids, _ = scratch.save(union_all(device_id_dfs).distinct())

        def locate_matches(name: str, df: DataFrame) -> DataFrame:
            flagged_df = _flag_rows_to_erase(
                name,
                df.filter(is_target_home | ~all_not_null("home_id")),
                device_ids,
                is_target_home,
            )
            partition_col = copies[name].layout.value(df).alias("folder")
            return flagged_df.filter("goes").select(
                F.lit(name).alias("name"), partition_col
            )

        def locate_all_matches() -> DataFrame:
            return union_all(
                locate_matches(name, table.read()) for name, table in copies.items()
            )

        affected_partitions = locate_all_matches().distinct().collect()
        for name, partition in sorted(
            affected_partitions, key=lambda row: row[1] is not None
        ):
            _erase_from_partition(
                name, copies[name], partition, device_ids, is_target_home
            )
        for key in CORE_TABLES:
            write_table(managed_lake, key)

        remaining = [
            name for (name,) in locate_all_matches().select("name").distinct().collect()
        ]
        for name, table in copies.items():
            for partition in (
                table.leftovers() if isinstance(table, ParquetTable) else ()
            ):
                if not locate_matches(
                    name, lake.spark.read.parquet(partition.uri)
                ).isEmpty():
                    remaining.append(partition.uri)
        if remaining:
            raise StorageError(
                f"rows of home {home_id} are still in {', '.join(remaining)}"
            )
    counts_after = _count_rows_by_table(tables)
    return [
        ErasureResult(name, counts_before.get(name, 0), counts_after.get(name, 0))
        for name in tables
    ]


def find_most_active_home(activity_df: DataFrame) -> int | None:
    """Return the home with the most wrist-band samples (lowest id on ties), or None if no homes."""
    sample_counts = (
        activity_df.filter(all_not_null("home_id")).groupBy("home_id").count()
    )
    return sample_counts.agg(
        F.min(F.struct(-F.col("count"), "home_id"))["home_id"]
    ).first()[0]


def _get_managed_copy(lake: Lake, source_name: str) -> DerivedTable:
    key = SOURCES[source_name]
    return lake.bucketed(replace(key, layer=f"{MANAGED_LAYER}/{key.layer}"), "home_id")


def _get_device_id_columns(source_name: str) -> dict[str, str]:
    """Map each id type to its column. Band ids and other device ids are separate namespaces."""
    if source_name == "activity":
        return {"wearer": "user_id", "band": "device_id"}
    return {"device": "device_id"}


def _extract_device_ids(source_name: str, df: DataFrame) -> DataFrame:
    id_cols = [
        F.col(column).alias(id_type)
        for id_type, column in _get_device_id_columns(source_name).items()
    ]
    return df.unpivot([], id_cols, "kind", "sender").filter(all_not_null("sender"))


def _flag_rows_to_erase(
    source_name: str, df: DataFrame, device_ids: DataFrame, is_target_home: Column
) -> DataFrame:
    """Add a boolean ``goes`` column that flags the rows to erase."""
    joined_df, should_erase = df, is_target_home
    for id_type, column in _get_device_id_columns(source_name).items():
        ids_df = device_ids.filter(F.col("kind") == id_type).select(
            F.col("sender").alias(f"_{id_type}")
        )
        joined_df = joined_df.join(
            ids_df, F.col(column) == F.col(f"_{id_type}"), "left"
        )
        should_erase |= ~all_not_null("home_id") & all_not_null(f"_{id_type}")
    return joined_df.select(
        *df.columns, F.coalesce(should_erase, F.lit(False)).alias("goes")
    )


def _erase_from_partition(
    source_name: str,
    table: DerivedTable,
    partition: int | None,
    device_ids: DataFrame,
    is_target_home: Column,
) -> None:
    def drop_home_rows(existing_df: DataFrame) -> DataFrame:
        return (
            _flag_rows_to_erase(source_name, existing_df, device_ids, is_target_home)
            .filter(~F.col("goes"))
            .drop("goes")
        )

    table.merge([partition], drop_home_rows, like=table.read())


def _count_rows_by_table(tables: Mapping[str, DerivedTable]) -> dict[str, int]:
    tagged_dfs = (
        table.read().select(F.lit(name).alias("name")) for name, table in tables.items()
    )
    return dict(union_all(tagged_dfs).groupBy("name").count().collect())
