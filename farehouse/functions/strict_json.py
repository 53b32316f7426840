"""Strict, type-preserving JSON parsing built on `from_json`.

On its own, `from_json` ignores trailing content after the first value and does not distinguish the
number 12 from the string "12". Both matter when validating exports, and both are solved by
prefixing every string in the input with `STRING_TAG` before parsing.

* A parsed value (a *token*) is a string if and only if it starts with the tag. Any other token is
  the JSON text of a number, boolean, array or object.
* An untagged sentinel is appended to the input. It cannot come from the input itself, so finding
  it as the second element proves that the input was one complete value.

Unquoted NaN, Infinity and -Infinity are treated as numbers.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TAG = "~"
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches a string without escapes, which can be decoded by stripping its quotes.
SIMPLE_STRING_PATTERN = r'"[^"\\\p{Cntrl}]*+"'

_SIMPLE_STRING_ARRAY_PATTERN = (
    rf"^\[{SIMPLE_STRING_PATTERN}(?:, ?{SIMPLE_STRING_PATTERN})*+\]\z"
)
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_INFINITY_ALIAS_PATTERN = (
    rf'^(?:[^"+-]++|"{_STRING_BODY_PATTERN}"|\+(?!I)|-(?!INF))*+[+-]'
)
_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}


def parse_object(text: Column) -> Column:
    """Return a map of tagged keys to tokens, or null unless `text` is exactly one JSON object."""
    parsed = _parse_with_sentinel(text, '{"end":"end"}', "map<string,string>")
    return _value_before_sentinel(parsed, end_key=F.lit("end"))


def parse_array(text: Column) -> Column:
    """Return an array of tokens, or null unless `text` is exactly one JSON array."""
    parsed = _parse_with_sentinel(text, '["end"]', "array<string>")
    return _value_before_sentinel(parsed, end_key=F.lit(1))


def array_length(text: Column) -> Column:
    """Return the number of top-level elements, or 0 if `text` is null or not a JSON array."""
    fast_path = F.when(
        text.rlike(_SIMPLE_STRING_ARRAY_PATTERN), F.json_array_length(text)
    )
    return F.coalesce(fast_path, F.array_size(parse_array(text)), F.lit(0))


def nested_array(token: Column, key: str) -> Column:
    """Return the array of tokens at `key` in an object token, or null for any other structure."""
    value = F.from_json(token, f"`{STRING_TAG}{key}` string", _OPTIONS)[
        STRING_TAG + key
    ]
    return F.from_json(value, "array<string>")


def untag_token(token: Column) -> Column:
    """Return the JSON text of a non-string token with its string tags removed."""
    # The only untagged strings are NaN and the infinities, which the parser wraps in quotes.
    return F.regexp_replace(
        token, f'("){STRING_TAG}({_STRING_BODY_PATTERN}")|"([^"]*)"', "$1$2$3"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(text: Column, sentinel: str, value_type: str) -> Column:
    tagged = F.regexp_replace(text, f'"({_STRING_BODY_PATTERN}"?)', f'"{STRING_TAG}$1')
    # Allowing NaN also makes the parser accept +INF, -INF and +Infinity, so reject those here.
    has_inf_alias = (text.contains("+I") | text.contains("-INF")) & text.rlike(
        _INFINITY_ALIAS_PATTERN
    )
    document = F.when(
        ~has_inf_alias, F.concat(F.lit('{"values":['), tagged, F.lit(f",{sentinel}]}}"))
    )
    return F.from_json(document, f"values array<{value_type}>, error string", _OPTIONS)


def _value_before_sentinel(parsed: Column, end_key: Column) -> Column:
    def get_first_value(document: Column) -> Column:
        values = document["values"]
        has_sentinel = F.try_element_at(F.get(values, 1), end_key) == "end"
        return F.when(document["error"].isNull() & has_sentinel, values[0])

    return bind_once(parsed, get_first_value)
