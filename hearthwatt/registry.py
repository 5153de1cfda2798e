"""Registry of built-in queries and their reference SQL.

Each query with an exact result has a DuckDB statement in the ``sql`` directory next to its module.
The statement defines the expected output and is not tuned for scale. Tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from hearthwatt.jobs import queries as job_queries
from hearthwatt.models import queries as model_queries
from hearthwatt.plans import queries as plan_queries
from hearthwatt.plans import steps

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it is approximate or model-based."""
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


QUERIES = discover_queries(job_queries, plan_queries, model_queries, steps)
