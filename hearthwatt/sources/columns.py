"""Schema validation. Source tables declare no schema, so jobs check required columns up front."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
NUMERIC_TYPES = (NumericType,)
STRING_TYPES = (StringType,)
ANY_TYPE = (DataType,)


class ColumnError(ValueError):
    """A required input column is missing or has an unsupported type."""


def require_columns(
    rows: DataFrame, table: str, **expected: tuple[type[DataType], ...]
) -> None:
    """Raise :class:`ColumnError` unless ``rows`` has each column with one of the given types."""
    actual_types = {field.name.lower(): field.dataType for field in rows.schema}
    for name, allowed_types in expected.items():
        actual_type = actual_types.get(name.lower())
        if actual_type is None:
            raise ColumnError(
                f"{table} has no column {name}; it has {', '.join(rows.columns)}"
            )
        if not isinstance(actual_type, allowed_types):
            allowed_names = " or ".join(
                data_type.typeName() for data_type in allowed_types
            )
            raise ColumnError(
                f"{table}.{name} is {actual_type.simpleString()}, not {allowed_names}"
            )
