"""Extract named fields from a JSON object while preserving each value's JSON type.

`extract_values_fast` and `extract_values_strict` both return an array with one element per
requested field, followed by `NO_EXTRA_FIELDS_MARKER` or `EXTRA_FIELDS_MARKER`. An element is '' for
a missing field, the decoded text in double quotes for a string, and otherwise the value's JSON
text. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.stops import SIMPLE_STOP_PATTERN
from farehouse.functions.strict_json import (
    NUMBER,
    SIMPLE_STRING_PATTERN,
    STRING_TAG,
    parse_object,
    untag_token,
    bind_once,
)

NO_EXTRA_FIELDS_MARKER = "}"
EXTRA_FIELDS_MARKER = "+"

_SIMPLE_ARRAY_PATTERN = (
    rf"\[(?:(?:{SIMPLE_STOP_PATTERN}|{SIMPLE_STRING_PATTERN})(?:, ?+(?!\])|(?=\])))*+\]"
)
_SIMPLE_VALUE_PATTERN = (
    f"{SIMPLE_STRING_PATTERN}|null|{_SIMPLE_ARRAY_PATTERN}|{NUMBER}|true|false"
)


def extract_values_fast(text: Column, field_names: Sequence[str]) -> Column:
    """Extract values from an object with only expected fields, simple values and no escapes.

    Nearly every export line qualifies for this regex fast path, which is much cheaper than a
    strict parse. For any other input, valid or not, the last element is ''.
    """
    field_pattern = "|".join(
        f'{name}": ?({_SIMPLE_VALUE_PATTERN})' for name in field_names
    )
    pattern = (
        rf'^(?:\{{(?:"(?:{field_pattern})(?:, ?(?=")|(?=\}})))++(\}})\s*\z|(?s:.*))'
    )
    replacement = "\n".join(f"${i + 1}" for i in range(len(field_names) + 1))
    return F.split(F.regexp_replace(text, pattern, replacement), "\n")


def extract_values_strict(text: Column, field_names: Sequence[str]) -> Column:
    """Extract values from any object. Return null unless `text` is exactly one JSON object."""
    expected_keys = F.split(
        F.lit(" ".join(STRING_TAG + name for name in field_names)), " "
    )

    def extract_values(fields: Column) -> Column:
        keys = F.reverse(F.map_keys(fields))
        tokens = F.reverse(F.map_values(fields))
        values = F.array_prepend(F.transform(tokens, _token_to_value), "")
        positions = F.transform(
            expected_keys, lambda key: F.array_position(keys, key).cast("int")
        )
        selected = bind_once(
            values, lambda arr: F.transform(positions, lambda pos: arr[pos])
        )
        marker = F.when(
            F.size(F.array_except(keys, expected_keys)) > 0, EXTRA_FIELDS_MARKER
        ).otherwise(NO_EXTRA_FIELDS_MARKER)
        return F.when(fields.isNotNull(), F.array_append(selected, marker))

    return bind_once(parse_object(text), extract_values)


def is_null(value: Column) -> Column:
    """Check whether the field is missing or JSON null."""
    return value.isin("", "null")


def as_string(value: Column) -> Column:
    """Return a string value without its quotes, or null for any other type."""
    return F.when(value.startswith('"'), F.substring(value, 2, F.length(value) - 2))


def as_number(value: Column) -> Column:
    """Return a numeric value as a double, or null for any other type."""
    return F.when(~is_null(value), value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Return a boolean value, or null for any other type."""
    return F.when(value.isin("true", "false"), value == "true")


def as_nested(value: Column) -> Column:
    """Return the JSON text of an array or object, or null for any other type."""
    return F.when(value.startswith("[") | value.startswith("{"), value)


def _token_to_value(token: Column) -> Column:
    quoted = F.format_string('"%s"', F.substr(token, F.lit(len(STRING_TAG) + 1)))
    return F.coalesce(
        F.when(token.startswith(STRING_TAG), quoted), untag_token(token), F.lit("null")
    )
