"""Compare a Spark result with expected rows or with a DuckDB query result."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hearthwatt.registry import Query, get_query_sql

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query over the source tables in ``folder`` and return its rows."""
    with connect(folder) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of ``df`` as tuples via Arrow."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = tuple((v is None, v) for v in row if not isinstance(v, float))
    rounded_floats = tuple(f"{v + 0.0:.6e}" for v in row if isinstance(v, float))
    return tuple(v is None for v in row), non_floats, rounded_floats


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly these rows, in any order, with a float tolerance of 1e-9."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run on the tables in ``folder``."""
    with connect(folder) as connection:
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(duckdb_type, duckdb_type.lower()))
            for name, duckdb_type, *_ in connection.execute(
                f"DESCRIBE {sql}"
            ).fetchall()
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, connection.execute(sql).fetchall())


def compare_concurrently(
    request, queries: Mapping[str, Query]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Compare queries with their SQL concurrently, since a single query leaves most cores idle.

    For use in a fixture: submits one comparison per selected test using it, keyed by (name, data).
    """
    spark = request.getfixturevalue("spark")

    def compare(query: Query, folder: str) -> None:
        assert_matches_sql(query(spark, folder), folder, get_query_sql(query))

    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(compare, queries[name], request.getfixturevalue(data))
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)
