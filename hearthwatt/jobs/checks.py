"""Blocking data quality check that a stored table is not empty.

The check runs after the write and does not roll it back: an empty result still overwrites good
data, but the failure stops downstream jobs from using it.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from hearthwatt.sources.catalog import TableKey
from hearthwatt.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """Result of a row count check on a stored table."""

    table: TableKey
    row_count: int

    @property
    def passed(self) -> bool:
        """Whether the table has at least one row."""
        return self.row_count > 0


class CheckFailed(RuntimeError):
    """Raised when a stored table is empty. ``results`` includes both passed and failed checks."""

    def __init__(self, results: list[CheckResult]):
        self.results = results
        self.tables = [result.table for result in results if not result.passed]
        super().__init__(f"no rows in {', '.join(map(str, self.tables))}")


def check_not_empty(table: Table) -> CheckResult:
    """Count a table's stored rows and log the result; a missing table counts as empty."""
    result = CheckResult(table.key, table.read().count() if table.exists() else 0)
    level = logging.INFO if result.passed else logging.ERROR
    log.log(level, "not-empty check of %s: row_count=%d", table.key, result.row_count)
    return result


def enforce_checks(results: Iterable[CheckResult]) -> list[CheckResult]:
    """Return ``results``, or raise :class:`CheckFailed` if any check failed."""
    results = list(results)
    if not all(result.passed for result in results):
        raise CheckFailed(results)
    return results


def require_not_empty(table: Table) -> CheckResult:
    """Check one table and raise :class:`CheckFailed` if it is empty."""
    return enforce_checks([check_not_empty(table)])[0]
