"""Incrementally sync tables with Parquet sources across appends, compactions, updates and deletes.

A stream reads each new source file once and stores a *receipt*: the file's partial aggregates, as
entries with counts per date. A date's *totals* are the sum of the receipts of all existing files,
so a deleted file is retracted by subtracting its receipt, without rereading any source rows. If a
date retains none of its files, its totals are rebuilt from the new files alone. If its added and
removed files contain the same entries, as after a compaction, the date is skipped.

The totals and the table are updated only after the stream has caught up. Each date's totals and the
*ledger*, a manifest of the files they include, are double-buffered across two directories (slots).
A commit record, written last, points to the active slots, so an interrupted run is safe to retry.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from hearthwatt.operators.relations import all_not_null, union_all
from hearthwatt.sources.files import Location
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.parquet import NULL_PARTITION_NAME
from hearthwatt.sources.tables import DerivedTable
from hearthwatt.streaming.runner import (
    Transform,
    process_available_batches,
    start_over,
    state_folder,
)

# Selects the required columns from a source, plus the given extra column.
SourceReader = Callable[[DataFrame, Column], DataFrame]

_DAYS_TYPE = "array<struct<day string, checksum decimal(38)>>"
_LEDGER_SCHEMA = f"file long, receipt string, days {_DAYS_TYPE}, change int"
# State with a different format version is ignored, and the stream restarts from scratch.
_STATE_FORMAT_VERSION = "2"


@dataclass(frozen=True)
class IncrementalAggregation:
    """Defines how to compute a date-partitioned table from per-file partial aggregates (entries).

    Attributes:
        inputs: the reader for each source, keyed by source identifier.
        to_entries: aggregates the rows of all inputs into entries with ``file``, ``day``, ``count``.
        to_rows: converts the entries of complete dates, without ``file``, to their output rows.
    """

    inputs: Mapping[str, SourceReader]
    to_entries: Transform
    to_rows: Transform


@dataclass
class _SyncState:
    """Commit record of the last completed run. Dates are keyed by their partition names."""

    run: int = 0
    batches: int = 0
    sides: dict[str, int] = field(default_factory=dict)
    published: dict[str, str] = field(default_factory=dict)


def sync_from_sources(
    lake: Lake, table: DerivedTable, aggregation: IncrementalAggregation
) -> None:
    """Incrementally update ``table`` to match a full rebuild, however its sources have changed."""
    _SyncRun(lake, table, aggregation).run()


class _SyncRun:
    """A single run of :func:`sync_from_sources`."""

    def __init__(
        self, lake: Lake, table: DerivedTable, aggregation: IncrementalAggregation
    ):
        self.lake = lake
        self.table = table
        self.tally = aggregation
        self.state = _ensure_compatible_state(table)
        self.sources = {name: lake.source(name).read() for name in aggregation.inputs}
        self.entries = aggregation.to_entries(self._rows(self.sources))
        self.keys = ["day", *self.entries.drop("file", "day", "count").columns]
        self.note = max(map(self._read_note, (0, 1)), key=lambda commit: commit.run)

    def run(self) -> None:
        streams = {
            name: self.lake.source(name).stream(
                self.lake.config.files_per_batch, df.schema
            )
            for name, df in self.sources.items()
        }
        process_available_batches(
            self._rows(streams),
            self.table,
            lambda batch: self._file(batch.rows, batch.number),
        )
        batch_count = self.note.batches
        while self._receipt(batch_count).exists():
            batch_count += 1
        new_receipt_ids = [
            str(batch_id) for batch_id in range(self.note.batches, batch_count)
        ]

        ledger, unread_files = self._balance(new_receipt_ids)
        if unread_files:
            # A file stream processes each path only once, so it skips files overwritten in place.
            is_unread = _file_version_id().isin(unread_files)
            unread_sources = {
                name: df.filter(is_unread) for name, df in self.sources.items()
            }
            self._file(self._rows(unread_sources), extra_receipt_id := uuid.uuid4().hex)
            ledger, _ = self._balance([*new_receipt_ids, extra_receipt_id])
        changes = _find_changed_dates(ledger)
        slots = {
            day: slot for day, slot in self.note.sides.items() if day not in changes
        }
        if non_empty_dates := [
            date for date in changes.values() if date.keeps_files or date.added
        ]:
            slots |= {
                date.day: 1 - self.note.sides.get(date.day, 1)
                for date in non_empty_dates
            }
            self._add_up(ledger, non_empty_dates, slots)

        # Also recompute dates written since the last commit by another job or an interrupted run.
        mismatched_digests = self._published().items() ^ self.note.published.items()
        days = {*changes, *(day for day, _ in mismatched_digests)}
        if days or not self.table.exists():
            self._publish(days, slots)
        commit = _SyncState(self.note.run + 1, batch_count, slots, self._published())
        (self.state / f"note-{commit.run % 2}").write_note(json.dumps(asdict(commit)))

    def _read_note(self, slot: int) -> _SyncState:
        try:
            return _SyncState(**json.loads((self.state / f"note-{slot}").read_note()))
        except json.JSONDecodeError:
            return _SyncState()

    def _rows(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        readers = self.tally.inputs
        return union_all(
            readers[name](df, _file_version_id()) for name, df in sources.items()
        )

    def _receipt(self, receipt_id: int | str) -> Location:
        return self.state / "receipts" / str(receipt_id)

    def _file(self, df: DataFrame, receipt_id: int | str) -> None:
        entries = self.tally.to_entries(df).withColumn(
            "receipt", F.lit(str(receipt_id))
        )
        entries.write.parquet(self._receipt(receipt_id).uri, mode="overwrite")

    def _receipts(self, receipt_ids: Iterable[str]) -> DataFrame:
        schema = self.entries.withColumn("receipt", F.lit("")).schema
        return self.lake.spark.read.schema(schema).parquet(
            *(self._receipt(r).uri for r in receipt_ids)
        )

    def _balance(self, new_receipt_ids: Iterable[str]) -> tuple[DataFrame, list[int]]:
        """Write the next ledger, setting ``change`` to 1 for added files and -1 for removed files.

        Returns the ledger and the IDs of added files that have no receipt yet.
        """
        spark, change = self.lake.spark, F.col("change")
        old_dir, new_dir = (
            self.state / f"ledger-{(self.note.run + offset) % 2}" for offset in (0, 1)
        )
        file_reader = spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        current_files = file_reader.load(
            [self.lake.source(name).location.uri for name in self.sources]
        )
        previous_ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(
            *[old_dir.uri] * (self.note.run > 0)
        )
        daily_checksums = (
            self._receipts(new_receipt_ids)
            .groupBy("file", "receipt", "day")
            .agg(_checksum(self.keys))
        )
        checksums_by_file = daily_checksums.groupBy("file", "receipt")
        days = F.collect_list(F.struct(_day_partition_name(), "checksum")).cast(
            _DAYS_TYPE
        )
        file_records = union_all(
            [
                current_files.select(_file_version_id(), F.lit(1).alias("change")),
                previous_ledger.filter(change >= 0).withColumn("change", F.lit(-1)),
                checksums_by_file.agg(days.alias("days"), F.lit(0).alias("change")),
            ]
        )
        selected_receipt = F.min(
            F.when(all_not_null("receipt"), F.struct(change, "receipt", "days"))
        ).alias("held")
        is_known_file = change != 0
        observation = Observation()
        ledger = (
            file_records.groupBy("file")
            .agg(
                F.sum(change).cast("int").alias("sum"),
                F.max(is_known_file).alias("known"),
                selected_receipt,
            )
            .filter("known")
            .select("file", "held.receipt", "held.days", F.col("sum").alias("change"))
        )
        unread_files = F.collect_set(
            F.when((change > 0) & ~all_not_null("receipt"), F.col("file"))
        )
        ledger.observe(observation, unread_files.alias("unread")).write.parquet(
            new_dir.uri, mode="overwrite"
        )
        return (
            spark.read.schema(_LEDGER_SCHEMA).parquet(new_dir.uri),
            observation.get["unread"],
        )

    def _totals(self, days: Iterable[str], slots: Mapping[str, int]) -> DataFrame:
        root = self.state / "totals"
        paths = [
            f"{root.uri}/day={day}/side={slots[day]}" for day in days if day in slots
        ]
        reader = self.lake.spark.read.schema(self.entries.drop("file").schema)
        return (reader.option("basePath", root.uri) if paths else reader).parquet(
            *paths
        )

    def _add_up(
        self, ledger: DataFrame, dates: Collection[Row], slots: Mapping[str, int]
    ) -> None:
        """Write updated totals for ``dates``, the rows returned by :func:`_find_changed_dates`."""
        incremental_days = [date.day for date in dates if date.keeps_files]
        receipt_ids = {receipt_id for date in dates for receipt_id in date.added}
        receipt_ids |= {
            receipt_id
            for date in dates
            if date.keeps_files
            for receipt_id in date.removed
        }
        changed_files = ledger.filter("change != 0").drop("days")
        deltas = (
            self._receipts(receipt_ids)
            .filter(_day_in([date.day for date in dates]))
            .join(changed_files, ["file", "receipt"])
            .filter((F.col("change") > 0) | _day_in(incremental_days))
            .select(*self.keys, (F.col("count") * F.col("change")).alias("count"))
        )
        slot = _day_in([date.day for date in dates if slots[date.day]]).cast("int")
        (
            union_all([self._totals(incremental_days, self.note.sides), deltas])
            # The sum and the write share one shuffle; range partitioning splits only large dates.
            .repartitionByRange(*self.keys)
            .groupBy(*self.keys)
            .agg(F.sum("count").alias("count"))
            .filter("count > 0")
            .withColumn("side", slot)
            .write.partitionBy("day", "side")
            .option("partitionOverwriteMode", "dynamic")
            .parquet((self.state / "totals").uri, mode="overwrite")
        )

    def _publish(self, days: set[str], slots: Mapping[str, int]) -> None:
        df = self.tally.to_rows(self._totals(days, slots))
        self.table.replace_partitions(
            df, [None if day == NULL_PARTITION_NAME else day for day in days]
        )

    def _published(self) -> dict[str, str]:
        """Return a digest of the file names in each date partition; every write changes the names."""
        digests = defaultdict(hashlib.sha256)
        if self.table.exists():
            reader = self.lake.spark.read.format("binaryFile")
            for path in sorted(reader.load(self.table.location.uri).inputFiles()):
                partition_dir, file_name = path.split("/")[-2:]
                digests[partition_dir.partition("=")[2]].update(file_name.encode())
        return {day: digest.hexdigest()[:16] for day, digest in digests.items()}


def _ensure_compatible_state(table: DerivedTable) -> Location:
    """Return the stream's state directory, starting a new one if the format version differs."""
    state_dir = state_folder(table)
    if (state_dir / "format").read_note() != _STATE_FORMAT_VERSION:
        if state_dir.exists():
            start_over(table)
            state_dir = state_folder(table)
        (state_dir / "format").write_note(_STATE_FORMAT_VERSION)
    return state_dir


def _checksum(keys: Iterable[str]) -> Column:
    """Return an aggregate that sums the entries' 64-bit hashes, weighted by ``count``.

    The result does not depend on how entries are distributed across files. The high and low 32 bits
    are summed separately to avoid overflow.
    """
    # xxhash64 skips nulls, so include a null indicator for each key.
    entry_hash = F.xxhash64(*(part for key in keys for part in (F.isnull(key), key)))
    high, low = (
        F.sum(F.shiftright(bits, 32) * F.col("count")).cast("decimal(20)")
        for bits in (entry_hash, F.shiftleft(entry_hash, 32))
    )
    return (high * 2**32 + low).alias("checksum")


def _find_changed_dates(ledger: DataFrame) -> dict[str, Row]:
    """Return a row for each ``day`` whose entries have changed, keyed by partition name.

    ``keeps_files`` is true if the date retains any existing files. ``added`` and ``removed`` hold
    the receipt IDs of its added and removed files.
    """
    change = F.col("change")
    receipt_id = F.col("receipt")
    dates = (
        ledger.select(change, receipt_id, F.inline("days"))
        .groupBy("day")
        .agg(
            F.sum(F.when(change != 0, change * F.col("checksum"))).alias("difference"),
            F.bool_or(change == 0).alias("keeps_files"),
            F.collect_set(F.when(change > 0, receipt_id)).alias("added"),
            F.collect_set(F.when(change < 0, receipt_id)).alias("removed"),
        )
    )
    return {date.day: date for date in dates.filter("difference != 0").collect()}


def _file_version_id() -> Column:
    """Return a numeric ID for each file version. It must be compact, as all rows are grouped by it."""
    metadata_cols = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    return F.xxhash64(*metadata_cols).alias("file")


def _day_in(partition_names: Collection[str]) -> Column:
    """Check whether ``day`` is in the given partitions, without casting each row's date to string."""
    dates = [
        F.lit(name).cast("date")
        for name in partition_names
        if name != NULL_PARTITION_NAME
    ]
    return F.when(F.isnull("day"), NULL_PARTITION_NAME in partition_names).otherwise(
        F.col("day").isin(dates)
    )


def _day_partition_name() -> Column:
    return F.coalesce(F.col("day").cast("string"), F.lit(NULL_PARTITION_NAME))
