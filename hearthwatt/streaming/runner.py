"""Run a streaming query over all available data, resuming from its checkpoint."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from hearthwatt.sources.files import Location
from hearthwatt.sources.lake import Lake
from hearthwatt.sources.tables import DerivedTable, Partition

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of new ``rows``. After a failure it is replayed with the same ``number``."""

    rows: DataFrame
    number: int
    state: Location


def _stream_folder(table: DerivedTable) -> Location:
    return Location(table.spark, f"{table.location.uri}_stream")


def state_folder(table: DerivedTable) -> Location:
    """Return the directory holding both the checkpoint and state of the stream that writes ``table``.

    It is stored next to the table, not in scratch storage, because it must last as long as the table.
    """
    stream_dir = _stream_folder(table)
    return stream_dir / ((stream_dir / "current").read_note() or "initial")


def start_over(table: DerivedTable) -> None:
    """Reset the stream so that its next run reprocesses all source data with fresh state.

    Required after changing a job's parameters and, except for the daily and minute tables, after
    rewriting source files. The old state is not deleted.
    """
    (_stream_folder(table) / "current").write_note(uuid.uuid4().hex)


def make_stream_reader(lake: Lake, table: DerivedTable) -> Callable[[str], DataFrame]:
    """Return a function that opens a source stream for ``table`` by source identifier.

    The first batch overwrites the table. If the table already exists, the files-per-batch limit is
    disabled for that batch so that a complete table is never replaced with partial history.
    """
    commits_dir = state_folder(table) / "progress" / "commits"
    if lake.config.files_per_batch and table.exists() and not commits_dir.holds_data():
        return Lake(lake.spark, replace(lake.config, files_per_batch=None)).stream
    return lake.stream


def process_available_batches(
    source: DataFrame, table: DerivedTable, process_batch: Callable[[MicroBatch], None]
) -> None:
    """Call ``process_batch`` on each unprocessed micro-batch of ``source``, then stop."""
    state_dir = state_folder(table)
    query = (
        source.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                MicroBatch(batch_df, batch_id, state_dir)
            )
        )
        .option("checkpointLocation", (state_dir / "progress").uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def overwrite_partitions(
    batch: MicroBatch,
    table: DerivedTable,
    df: DataFrame,
    partitions: Collection[Partition],
) -> None:
    """Overwrite ``partitions`` with ``df``. The first batch overwrites the entire table."""
    if batch.number == 0:
        table.replace(df)
    else:
        table.replace_partitions(df, partitions)


def merge_into_partitions(
    batch: MicroBatch,
    table: DerivedTable,
    partitions: Collection[Partition],
    merge_fn: Transform,
    like: DataFrame,
) -> None:
    """Overwrite ``partitions`` with ``merge_fn`` applied to their rows; ``like`` gives the schema.

    The first batch ignores existing rows and overwrites the entire table.
    """
    if batch.number == 0:
        table.replace(merge_fn(like.limit(0)))
    else:
        table.merge(partitions, merge_fn, like)
