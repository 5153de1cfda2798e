"""Derived tables in plain Parquet, with extra safeguards because the format has no transactions."""

import json
import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from hearthwatt.sources.catalog import TableKey
from hearthwatt.sources.files import Location, ManagedFolder
from hearthwatt.sources.tables import DerivedTable, Partition

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# A partition is compacted once it contains files from more than this many writes.
MAX_WRITES = 16


def partition_folder_name(column: str, partition: Partition) -> str:
    """Return the Hive-style directory name that Spark uses for a partition."""
    return f"{column}={NULL_PARTITION_NAME if partition is None else partition}"


class ParquetTable(DerivedTable):
    """A derived table with one directory per partition. Truncated partitions keep a zero-row file."""

    def __init__(self, key: TableKey, location: Location):
        super().__init__(key, location, "parquet")
        self._staging = location / "_staging"
        self._pending = self._staging / "pending"

    def read_partitions(
        self, partitions: Collection[Partition], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions. Passing ``like`` for the schema avoids listing the others."""
        schema = (self.read() if like is None else like).schema
        paths = (
            (self.location / name).uri for name in sorted(self._folders(partitions))
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written.

        A static overwrite clears the table first. Dynamic partition overwrite keeps the old rows
        readable until all new ones are written, and preserves them if the write fails.
        """
        if not (self.key.layout and self.exists()):
            return super().replace(rows)
        self.recover()
        row_count, written_partitions = self._write(
            rows, "overwrite", partitionOverwriteMode="dynamic"
        )
        if not row_count:
            return super().replace(rows.limit(0))
        for name in self._folders() - self._folders(written_partitions):
            self._write_no_rows(name, like=rows)
        return row_count

    def empty_partitions(
        self, partitions: Collection[Partition], like: DataFrame
    ) -> None:
        """Truncate the given partitions."""
        if partitions:
            for name in self._folders(partitions):
                self._write_no_rows(name, like)

    def merge(
        self,
        partitions: Collection[Partition],
        merge_fn: Callable[[DataFrame], DataFrame],
        like: DataFrame,
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn(existing_df)``, without data loss on failure.

        Partition overwrite is not atomic, and these partitions hold the only copy of their rows.
        The result is therefore staged first, and the next merge completes an interrupted overwrite.
        """
        self.recover()
        if not self._folders(partitions):
            super().merge(partitions, merge_fn, like)
            return
        staging_dir = ManagedFolder(self._staging, "merge")
        merge_fn(self.read_partitions(partitions, like)).write.mode("append").parquet(
            staging_dir.uri
        )
        (staging_dir / "_partitions").write_note(
            json.dumps(list(partitions), default=str)
        )
        self._pending.write_note(staging_dir.name)
        self.recover()
        staging_dir.remove()

    def compact(self, partitions: Collection[Partition], like: DataFrame) -> None:
        """Compact any of ``partitions`` with files from more than ``MAX_WRITES`` writes."""

        def count_writes(partition: Partition) -> int:
            file_names = (
                self.location / partition_folder_name(self.layout.column, partition)
            ).names()
            # All files from a single Spark write have the same UUID in their names.
            return len(
                set(re.findall(r"part-\d+-([0-9a-f-]{36})", " ".join(file_names)))
            )

        if to_compact := [
            partition
            for partition in partitions
            if count_writes(partition) > MAX_WRITES
        ]:
            self.merge(to_compact, lambda df: df, like)

    def listed_partitions(self) -> set[str]:
        """Return non-null partition values from directory names, without opening any files."""
        return {name.partition("=")[2] for name in self._folders()} - {
            NULL_PARTITION_NAME
        }

    def leftovers(self) -> list[Location]:
        """Return the staging directories that still contain data from interrupted merges."""
        staging_dirs = (
            self._staging / name for name in self._staging.names() if name != "pending"
        )
        return [staging_dir for staging_dir in staging_dirs if staging_dir.holds_data()]

    def recover(self) -> None:
        """Complete a staged but uncommitted merge, if there is one."""
        if name := self._pending.read_note():
            staging_dir = self._staging / name
            partitions = json.loads((staging_dir / "_partitions").read_note())
            self.replace_partitions(
                self.spark.read.parquet(staging_dir.uri), partitions
            )
            self._pending.write_note("")

    def _folders(self, partitions: Collection[Partition] | None = None) -> set[str]:
        """Return existing partition directory names, optionally limited to ``partitions``."""
        column = self.layout.column
        if partitions is None:
            return {
                name for name in self.location.names() if name.startswith(f"{column}=")
            }
        names = (partition_folder_name(column, partition) for partition in partitions)
        return {name for name in names if (self.location / name).exists()}

    def _write_no_rows(self, folder: str, like: DataFrame) -> None:
        empty_df = like.drop(self.layout.column).limit(0)
        empty_df.write.mode("overwrite").parquet((self.location / folder).uri)

    def _write(
        self, rows: DataFrame, mode: str, **options: str
    ) -> tuple[int, set[Partition]]:
        row_count, written_partitions = super()._write(rows, mode, **options)
        if self.key.layout and not row_count and not self.exists():
            # A partitioned table needs at least one file for schema inference.
            self._write_no_rows(
                partition_folder_name(self.layout.column, None), like=rows
            )
        return row_count, written_partitions
