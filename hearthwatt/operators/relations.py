"""Small helpers for combining and reshaping DataFrames."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results: F.sum, F.min or F.max.
AggFunction = Callable[[Column | str], Column]
# Output column name -> (aggregate function, input expression).
Measures = Mapping[str, tuple[AggFunction, Column]]


def measure_values(measures: Measures) -> list[Column]:
    """Return each measure's input expression, aliased to the measure's name."""
    return [value.alias(name) for name, (_, value) in measures.items()]


def measure_aggregates(measures: Measures) -> list[Column]:
    """Return each measure's aggregate over its same-named column, which may hold partial results."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the per-key results in ``right_df``; null keys match, as in ``groupBy``.

    A null-safe join also reshuffles both sides, which adaptive query execution needs in order to
    split a skewed key across tasks. A plain join would reuse the partitioning of ``right_df``.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``order_cols`` with nulls lowest.

    Uses an aggregate rather than a ranking window, so rows are deduplicated before the shuffle.
    """
    if len(order_cols) == 1:
        return rows.groupBy(*keys).agg(F.max(order_cols[0]).alias(order_cols[0]))
    max_rows = rows.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_best"))
    return max_rows.select(*keys, "_best.*")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a job report, without ``createDataFrame``'s Python worker."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_values = values.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_values))


def collect_dates(
    rows: DataFrame, start: Column | str, end: Column | str | None = None
) -> set[date]:
    """Collect the distinct dates of ``start``, or of each row's ``start`` through ``end`` range."""
    bounds = (F.to_date(time) for time in (start, start if end is None else end))
    days = rows.select(F.explode(F.sequence(*bounds)).alias("day"))
    return set(
        days.filter(F.year("day").between(1, 9999)).agg(F.collect_set("day")).first()[0]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
