"""Table abstractions: read-only source tables and writable derived tables."""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthwatt.sources.catalog import PartitionSpec, TableKey
from hearthwatt.sources.files import Location

log = logging.getLogger(__name__)

# A partition value: a date, an ISO date string, or a bucket, hour or span ID.
Partition = date | str | int | None


class StorageError(RuntimeError):
    """A table is missing or does not support the requested operation."""


def distinct_values(column: str) -> Column:
    """Collect a partition column's distinct values, wrapped in structs to preserve null.

    Values are cast to strings because observed dates are converted through a calendar that lacks
    some days.
    """
    return F.collect_set(F.struct(F.col(column).cast("string")))


class Table:
    """Read access to a stored table."""

    def __init__(self, key: TableKey, location: Location, table_format: str):
        self.key = key
        self.location = location
        self.format = table_format
        self.spark = location.spark

    def exists(self) -> bool:
        """Return whether the table exists, meaning it has a Delta log or at least one data file."""
        if (self.location / "_delta_log").exists():
            if self.format != "delta":
                # Reading the data files directly would return rows removed in the Delta log.
                raise StorageError(
                    f"{self.key} is a Delta table; set table_format to delta"
                )
            return True
        return self.location.holds_data()

    def require(self) -> None:
        """Raise :class:`StorageError` unless the table exists."""
        if not self.exists():
            raise StorageError(f"{self.key} has no data at {self.location.uri}")

    def read(self) -> DataFrame:
        """Read the table with its stored schema."""
        self.require()
        return self.spark.read.format(self.format).load(self.location.uri)

    def register_view(self) -> DataFrame:
        """Register the table as a temporary view and return its DataFrame."""
        df = self.read()
        df.createOrReplaceTempView(self.key.view_name)
        return df

    def stream(
        self, files_per_batch: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the table as a stream. Pass its stored ``schema`` to skip schema inference."""
        reader = self.spark.readStream.format(self.format)
        if self.format != "delta":
            # By default Spark skips files over a week older than the newest, such as restored files.
            reader = reader.schema(schema or self.read().schema).option(
                "maxFileAge", "36500d"
            )
            # Compaction may have removed a file by the time an interrupted batch is replayed.
            reader = reader.option("ignoreMissingFiles", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self.location.uri)


class DerivedTable(Table):
    """A writable table owned by this library. Concurrent writers are not supported.

    Requires a format with atomic writes, such as Delta. See ``ParquetTable`` for plain Parquet.
    """

    @property
    def layout(self) -> PartitionSpec:
        """The table's partition spec. Raises :class:`StorageError` if it is unpartitioned."""
        if self.key.layout is None:
            raise StorageError(f"{self.key} is not partitioned")
        return self.key.layout

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        df = super().read()
        return df.drop(self.layout.column) if self.key.layout else df

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions without reading any data columns."""
        partition_value = F.col(self.layout.column).cast(self.layout.data_type)
        return {
            value
            for (value,) in super().read().select(partition_value).distinct().collect()
        }

    def dates_from(self, start_date: date | None) -> set[date]:
        """Return dates with rows from ``start_date`` on; empty if it is None or the table is missing."""
        if start_date is None or not self.exists():
            return set()
        return {
            day for day in self.partitions() if day is not None and day >= start_date
        }

    def partitions_of(self, rows: DataFrame) -> dict[Partition, int]:
        """Count ``rows`` per target partition, collecting at most one count per date or bucket."""
        return dict(rows.groupBy(self.layout.value(rows)).count().collect())

    def read_partitions(
        self, partitions: Collection[Partition], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions.

        Args:
            like: a DataFrame with the columns to read. If given, the table need not exist yet.
        """
        if like is not None and not self.exists():
            return like.limit(0)
        df = super().read().filter(self._predicate(partitions)).drop(self.layout.column)
        return df if like is None else df.select(*like.columns)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        options = {"partitionOverwriteMode": "static", "overwriteSchema": "true"}
        row_count, _ = self._write(rows, "overwrite", **options)
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written."""
        row_count, _ = self._write(rows, "append")
        return row_count

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition] = ()
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        row_count, written_partitions = self._write(
            rows, "overwrite", partitionOverwriteMode="dynamic"
        )
        written_values = set(map(str, written_partitions))
        self.empty_partitions(
            [p for p in partitions if str(p) not in written_values], like=rows
        )
        return row_count

    def empty_partitions(
        self, partitions: Collection[Partition], like: DataFrame
    ) -> None:
        """Truncate the given partitions."""
        if partitions:
            self._write(
                like.limit(0), "overwrite", replaceWhere=self._predicate(partitions)
            )

    def merge(
        self,
        partitions: Collection[Partition],
        merge_fn: Callable[[DataFrame], DataFrame],
        like: DataFrame,
    ) -> None:
        """Overwrite ``partitions`` with ``merge_fn(existing_df)``, reading the columns of ``like``.

        Interrupted runs are retried, so ``merge_fn`` must be idempotent.
        """
        self.replace_partitions(
            merge_fn(self.read_partitions(partitions, like)), partitions
        )

    def compact(self, partitions: Collection[Partition], like: DataFrame) -> None:
        """Compact small files. A no-op here, as transactional formats have their own compaction."""

    def recover(self) -> None:
        """Complete an interrupted merge. A no-op here, as writes are atomic."""

    def _predicate(self, partitions: Collection[Partition]) -> str:
        conditions = ["IS NULL"] if None in partitions else []
        if values := ", ".join(
            f"'{value}'" for value in partitions if value is not None
        ):
            conditions.append(f"IN ({values})")
        return (
            " OR ".join(f"{self.layout.column} {condition}" for condition in conditions)
            or "false"
        )

    def _write(
        self, rows: DataFrame, mode: str, **options: str
    ) -> tuple[int, set[Partition]]:
        partition_spec = self.key.layout
        observation = Observation()
        count_expr = F.count("*").alias("rows")
        if partition_spec is None:
            writer = rows.observe(observation, count_expr).write
        else:
            # Rebalance to write one file per small partition and split large ones across tasks.
            writer = (
                rows.withColumn(partition_spec.column, partition_spec.value(rows))
                .hint("rebalance", partition_spec.column)
                .observe(
                    observation,
                    count_expr,
                    distinct_values(partition_spec.column).alias("partitions"),
                )
                .write.partitionBy(partition_spec.column)
            )
        writer.format(self.format).mode(mode).options(**options).save(self.location.uri)

        metrics = observation.get
        log.info("wrote %d rows to %s", metrics["rows"], self.key)
        return metrics["rows"], {value for (value,) in metrics.get("partitions", ())}
