"""Parse untrusted JSON without coercing value types.

Only the requested fields are parsed, so duplicate keys elsewhere are harmless.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import as_column

_END_SENTINEL = "hearthwatt:end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column | str) -> Column:
    """Return ``text`` if it is exactly one valid JSON value, otherwise null.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array with a
    sentinel. Trailing content then either fails to parse or displaces the sentinel from index 1.
    """
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.get(values, 1) == _END_SENTINEL, as_column(text))


def get_objects_with_field(
    json_col: Column, array_name: str, field_name: str
) -> Column:
    """Return the objects in array ``array_name``, if present, that have ``field_name``, as JSON."""

    def has_field(_: Column, index: Column) -> Column:
        # Query the full document: once extracted, a JSON-encoded string looks just like an object.
        path = F.format_string(f"$.{array_name}[%d].{field_name}", index)
        return F.call_function("get_json_object", json_col, path).isNotNull()

    return F.filter(
        F.from_json(json_col, f"`{array_name}` array<string>", _STRICT_JSON_OPTIONS)[
            array_name
        ],
        has_field,
    )


def get_string_field(json_col: Column, field_name: str) -> Column:
    """Return a field of a JSON object if it is a string, otherwise null."""
    field = F.from_json(json_col, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
