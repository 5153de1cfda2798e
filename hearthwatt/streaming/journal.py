"""Recompute only the *cells* affected by a batch. A cell is one key, e.g. a meter, in one clock hour.

Each batch is reduced to entries, such as counts or distinct timestamps, which are appended to a
date-partitioned journal. The affected hours are pushed down to the journal scan and a semi-join
selects the affected cells, so other keys and hours are neither sorted nor reprocessed.

A replayed batch appends its entries again, so every consumer must deduplicate them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HOUR,
    ORIGIN,
    time_bucket_index,
    time_bucket_start,
)
from hearthwatt.operators.relations import cached, null_safe_join
from hearthwatt.sources.catalog import SENSORS, PartitionSpec, TableKey
from hearthwatt.sources.parquet import ParquetTable
from hearthwatt.sources.tables import DerivedTable
from hearthwatt.streaming.runner import (
    MicroBatch,
    Transform,
    process_available_batches,
    merge_into_partitions,
)

_BY_DATE_OF_HOUR = PartitionSpec(
    "dt", "date", lambda _: time_bucket_start("hour", HOUR).cast("date")
)
_JOURNAL = TableKey(SENSORS, "state", "journal", _BY_DATE_OF_HOUR)


@dataclass(frozen=True)
class AffectedCells:
    """The ``cells`` affected by a batch, their ``days``, and all their journal ``entries`` so far."""

    cells: DataFrame
    days: set[date]
    entries: DataFrame

    def replace_in(
        self, batch: MicroBatch, table: DerivedTable, df: DataFrame, time_col: str
    ) -> None:
        """Replace these cells' rows in a date-partitioned table with ``df``.

        ``time_col`` determines which hour each existing row belongs to.
        """

        def replace_cells(existing: DataFrame) -> DataFrame:
            with_hour = existing.withColumn("hour", time_bucket_index(time_col, HOUR))
            unchanged = null_safe_join(
                with_hour, self.cells, self.cells.columns, "left_anti"
            )
            return unchanged.drop("hour").unionByName(df)

        merge_into_partitions(batch, table, self.days, replace_cells, like=df)


@contextmanager
def recorded(
    batch: MicroBatch, entries: DataFrame, keys: Sequence[str]
) -> Iterator[AffectedCells]:
    """Append ``entries`` to the journal and yield the affected cells.

    ``keys`` and an ``hour`` index identify each entry's cell. The batch ID is added as ``batch``.
    """
    journal = ParquetTable(_JOURNAL, batch.state / "entries")
    with (
        cached(entries.withColumn("batch", F.lit(batch.number))) as batch_entries,
        cached(batch_entries.select(*keys, "hour").distinct()) as cells,
    ):
        hours = cells.agg(F.collect_set("hour")).first()[0]
        days = {(ORIGIN + hour * HOUR).date() for hour in hours}
        journal.recover()
        journal.append(batch_entries)
        journal.compact(days, like=batch_entries)
        journal_entries = journal.read_partitions(days, like=batch_entries).filter(
            F.col("hour").isin(hours)
        )
        yield AffectedCells(
            cells,
            days,
            null_safe_join(journal_entries, cells, cells.columns, "left_semi"),
        )


def refresh_by_cell(
    source: DataFrame,
    table: DerivedTable,
    cell_cols: Sequence[str],
    to_entries: Transform,
    to_rows: Transform,
) -> None:
    """Incrementally refresh a table in which each cell's rows depend only on that cell's entries.

    Args:
        cell_cols: the table's key columns, followed by the timestamp column that sets the hour.
        to_entries: converts a batch to journal entries with the key columns and an ``hour`` index.
        to_rows: converts all entries of the affected cells to the output rows for those cells.
    """
    *keys, time_col = cell_cols

    def process_batch(batch: MicroBatch) -> None:
        with recorded(batch, to_entries(batch.rows), keys) as affected:
            affected.replace_in(batch, table, to_rows(affected.entries), time_col)

    process_available_batches(source, table, process_batch)
