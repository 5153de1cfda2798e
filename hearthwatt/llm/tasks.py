"""Helpers for running Arrow UDFs in Spark tasks and checkpointing intermediate results."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthwatt.sources.scratch import Scratch

# Output column name -> its values, as an Arrow array, a numpy array or a list.
Columns = Mapping[str, object]

CHUNK_BYTES = 2 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_library_shipped_to = WeakSet()
# Session -> stack of previous shuffle cleanup settings, one per running step, oldest first.
_saved_settings = WeakKeyDictionary()
_settings_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need no installation."""
    sc = spark.sparkContext
    if sc in _library_shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    scratch_dir = Scratch(spark, "code").folder
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.full_uri)
    _library_shipped_to.add(sc)


def checkpoint_to_scratch(scratch: Scratch, df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files.

    This avoids recomputing earlier steps after an executor loss, and limits local disk usage to
    one step's shuffle data at a time.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.save(df)[0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The last thread to exit restores the user's setting."""
    with _settings_lock:
        previous_values = _saved_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP_CONF))
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_values.pop())


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield [start, end) index ranges whose total size exceeds ``limit`` by at most one entry."""
    if len(sizes):
        bins = (np.cumsum(sizes) - sizes) // limit
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), len(sizes)]
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes of ``column`` each. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    # Arrow's pool retains freed memory, which numpy cannot use and which grows in reused workers.
    pa.default_memory_pool().release_unused()
    return pa.table(columns, schema=arrow_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    ship_library(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to a few megabytes of ``column`` at a time, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, column)), schema
    )


def map_groups(
    key: str,
    dfs: Sequence[DataFrame],
    func: Callable[..., Columns],
    schema: str | StructType,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and apply ``func`` to each group.

    Each group is loaded into memory, so the caller must shard the rows into groups of bounded size.
    """
    first_df, *other_dfs = dfs
    ship_library(first_df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    grouped = first_df.groupBy(key)
    if not other_dfs:
        return grouped.applyInArrow(
            lambda rows: _to_arrow_table(func(rows), arrow_schema), schema
        )
    return grouped.cogroup(other_dfs[0].groupBy(key)).applyInArrow(
        lambda left, right: _to_arrow_table(func(left, right), arrow_schema), schema
    )


def compute_shard_count(df: DataFrame, row_size: Column, shard_size: int) -> int:
    """Return the number of shards of ``shard_size`` needed to hold all rows (at least one)."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(1, -(-total_size // shard_size))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, avoiding name collisions in the text operators."""
    return PassthroughColumns(documents).rows.drop("others")


class PassthroughColumns:
    """Preserves a document table's extra columns across an operator that rewrites its text.

    They are packed into one struct to avoid name collisions with the operator's intermediate
    columns. A column in ``result_schema`` replaces any input column with the same name.
    """

    def __init__(self, documents: DataFrame, result_schema: str = ""):
        result_type = (
            StructType.fromDDL(result_schema) if result_schema else StructType()
        )
        aliases = {f"c{i}": name for i, name in enumerate(documents.columns)}
        required = {
            f"c{documents.columns.index(name)}": name for name in ("doc_id", "text")
        }
        retained = {
            alias: name
            for alias, name in aliases.items()
            if name.lower() not in result_type.names
        }
        passthrough = [alias for alias in retained if alias not in required]

        id_alias, text_alias = required
        self.rows = documents.toDF(*aliases).select(
            F.col(id_alias).cast("long").alias("doc_id"),
            F.col(text_alias).cast("string").alias("text"),
            (F.struct(*passthrough) if passthrough else F.lit(False)).alias("others"),
        )
        self.schema = StructType([*self.rows.schema, *result_type])
        self._restored = [
            *(
                F.col(required.get(alias, f"others.{alias}")).alias(retained[alias])
                for alias in retained
            ),
            *result_type.names,
        ]

    def restore(self, df: DataFrame) -> DataFrame:
        """Select the input columns in their original order, followed by the result columns."""
        return df.select(*self._restored)
