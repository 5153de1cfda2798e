"""Corpus fixtures for testing the built-in queries and the pipeline."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")


def _copy_sample(sample: str, folder: Path, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{sample}/{name}.parquet")
        pq.write_table(transform(table), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def holey_corpus(sample, tmp_path_factory) -> str:
    """A subset of the sample, with nulls and duplicate values in every column but the first."""

    def inject_nulls_and_duplicates(table: pa.Table) -> pa.Table:
        indices = np.arange(min(table.num_rows, 300))
        repeated_indices = np.where(indices % 11 == 10, indices - 1, indices)
        dirty_columns = (
            column.take(pa.array(repeated_indices, mask=indices % 13 == column_index))
            for column_index, column in enumerate(table.columns[1:])
        )
        return pa.table(
            [table.column(0).take(indices), *dirty_columns], table.column_names
        )

    return _copy_sample(
        sample, tmp_path_factory.mktemp("holey"), inject_nulls_and_duplicates
    )


@pytest.fixture(scope="session")
def empty_corpus(sample, tmp_path_factory) -> str:
    return _copy_sample(
        sample, tmp_path_factory.mktemp("nothing"), lambda table: table.slice(0, 0)
    )
