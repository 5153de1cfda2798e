"""Entry point for accessing the data lake."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.functions.clock import convert_timestamps_to_utc_ntz
from hearthwatt.sources.catalog import RAW_TABLES, SOURCES, TableKey, partition_by_hash
from hearthwatt.sources.config import LakeConfig
from hearthwatt.sources.files import Location
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.sources.scratch import Scratch
from hearthwatt.sources.tables import DerivedTable, StorageError, Table

# A lake configuration, or a directory with one <identifier>.parquet per source table.
LakeSource = LakeConfig | str


class Lake:
    """The source and derived tables under the sensor and wearable storage roots."""

    def __init__(self, spark: SparkSession, config: LakeConfig):
        self.spark = spark
        self.config = config
        if config.endpoint:
            spark.conf.set("fs.s3a.endpoint", config.endpoint)

    def source(self, identifier: str) -> Table:
        """Return a read-only source table, such as ``electricity`` or ``air_quality``."""
        if identifier not in SOURCES:
            raise StorageError(
                f"no source table {identifier}; there are {', '.join(SOURCES)}"
            )
        key = SOURCES[identifier]
        return Table(key, self._location(key), self.config.table_format)

    def stream(self, identifier: str) -> DataFrame:
        """Read a source table as a stream. See :func:`read_sources` for timestamp handling."""
        return convert_timestamps_to_utc_ntz(
            self.source(identifier).stream(self.config.files_per_batch)
        )

    def derived(self, key: TableKey) -> DerivedTable:
        """Return a writable table. Its path must not overlap that of any source table."""
        table_path = f"{self._location(key).uri}/"
        for source in SOURCES.values():
            source_path = f"{self._location(source).uri}/"
            if table_path.startswith(source_path) or source_path.startswith(table_path):
                raise StorageError(
                    f"writing {key} would change the source table {source}"
                )
        if self.config.table_format == "parquet":
            return ParquetTable(key, self._location(key))
        return DerivedTable(key, self._location(key), self.config.table_format)

    def bucketed(self, key: TableKey, column: str) -> DerivedTable:
        """Return a derived table hash-partitioned by ``column``.

        The bucket count is taken from the config and fixed on first write, since changing it would
        send lookups to the wrong partitions.
        """
        table = self.derived(key)
        bucket_count_file = Location(self.spark, f"{table.location.uri}_buckets")
        if not table.exists():
            bucket_count_file.write_note(str(self.config.buckets))
        if not (num_buckets := bucket_count_file.read_note()):
            raise StorageError(
                f"{bucket_count_file.uri} must tell how many buckets {key} has"
            )
        return self.derived(
            replace(key, layout=partition_by_hash(column, int(num_buckets)))
        )

    def register_raw_views(self) -> dict[TableKey, DataFrame]:
        """Register a temporary view for each existing raw table and return their DataFrames.

        Views are session-scoped, so each name refers to the lake that registered it last.
        """
        tables = (self.source(key.identifier) for key in RAW_TABLES)
        return {table.key: table.register_view() for table in tables if table.exists()}

    def _location(self, key: TableKey) -> Location:
        return Location(self.spark, self.config.path(key))


def open_lake(spark: SparkSession, source: LakeSource) -> Lake:
    """Open the lake for ``source``. For a plain directory, derived tables go to scratch storage."""
    if isinstance(source, LakeConfig):
        return Lake(spark, source)
    return Lake(spark, LakeConfig.for_export(source, Scratch(spark, "lake").folder.uri))


def read_sources(
    spark: SparkSession, source: LakeSource, *identifiers: str, as_stored: bool = False
) -> dict[str, DataFrame]:
    """Read source tables, keyed by identifier. Nothing is written, so no scratch storage is needed.

    The analyses use wall-clock times, so timezone-aware timestamps are converted to
    ``TIMESTAMP_NTZ`` in UTC unless ``as_stored`` is set.
    """
    lake = Lake(
        spark,
        (
            source
            if isinstance(source, LakeConfig)
            else LakeConfig.for_export(source, source)
        ),
    )
    tables = {name: lake.source(name).read() for name in identifiers}
    return (
        tables
        if as_stored
        else {name: convert_timestamps_to_utc_ntz(df) for name, df in tables.items()}
    )
