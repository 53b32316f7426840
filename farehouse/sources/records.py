"""Parse newline-delimited JSON into typed records. A malformed line never fails the read.

`validate_lines` assigns every line a `status` (`blank`, `invalid`, `repaired` or `sound`). A
`repaired` or `sound` line is a record, which is either accepted or rejected with a `cause`. The
other functions provide views of that result.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.entities import ENTITIES, Entity, Field, FieldType
from farehouse.functions import json_objects
from farehouse.operators.frames import with_columns_once

# A known exporter bug (an extra closing brace after a trip's last stop) and its repair.
FAULTY_ENDING = "]}}]}"
REPAIRED_ENDING = "]}]}"
# Maximum number of characters of an invalid line to keep for debugging.
EXCERPT_LENGTH = 500
# Columns that identify a line's position. Deduplication keeps the first record per key in this order.
LINE_ORDER = ("delivery", "file_name", "line_number")

# The characters with the Unicode property White_Space, and the four information separators.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\x1c\x1d\x1e\x1f"
)
_TIMESTAMP_PATTERN = (
    r'^"(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?)(?: UTC)?"\z'
)
_EMPTY_JSON_ARRAY = "[]"

# The fields of all entities, in the same order as the values of a parsed line.
_FIELDS = list(dict.fromkeys(field for entity in ENTITIES for field in entity.fields))
_EXPORT_FIELD_NAMES = [field.export_name for field in _FIELDS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with `status`, `members` and, for invalid lines, an `excerpt`.

    The repair applies only to lines that fail to parse, since valid lines may have the same ending.
    """
    fast_values = F.col("_plain")
    is_fast_path = (
        fast_values[len(_EXPORT_FIELD_NAMES)] == json_objects.NO_EXTRA_FIELDS_MARKER
    )
    text = F.btrim("line_text", F.lit(_WHITE_SPACE))
    candidates = F.array(
        text, F.replace(text, F.lit(FAULTY_ENDING), F.lit(REPAIRED_ENDING))
    )

    def parse_if_needed(acc: Column, candidate: Column) -> Column:
        attempt = F.array(
            json_objects.extract_values_strict(candidate, _EXPORT_FIELD_NAMES)
        )
        return F.when(F.get(acc, 0).isNull(), F.concat(acc, attempt)).otherwise(acc)

    empty_results = F.array().cast("array<array<string>>")
    strict_results = F.aggregate(
        F.array_distinct(candidates), empty_results, parse_if_needed
    )
    df = with_columns_once(
        lines,
        _plain=json_objects.extract_values_fast(
            F.col("line_text"), _EXPORT_FIELD_NAMES
        ),
    )
    df = with_columns_once(df, _readings=F.when(~is_fast_path, strict_results))

    original_values = F.get("_readings", 0)
    repaired_values = F.get("_readings", 1)
    status = (
        F.when(is_fast_path | original_values.isNotNull(), "sound")
        .when(repaired_values.isNotNull(), "repaired")
        .when(text == "", "blank")
        .otherwise("invalid")
    )
    members = F.coalesce(
        F.when(is_fast_path, fast_values), original_values, repaired_values
    )
    return (
        with_columns_once(df, status=status, members=members)
        .withColumn(
            "excerpt", F.when(_is_invalid(), F.left(text, F.lit(EXCERPT_LENGTH)))
        )
        .drop("line_text", "_plain", "_readings")
    )


def validate_lines(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Parse the lines and validate each record against the schema named by its `entity` column.

    Adds `cause` and the typed fields of all `entities`, which are null where the line has no value.
    """
    fields = [
        field for field in _FIELDS if any(field in entity.fields for entity in entities)
    ]
    raw_columns = [*map(_raw_column_name, _FIELDS), "_others"]
    df = parse_lines(lines)
    df = with_columns_once(
        df, **{name: F.expr(f"members[{i}]") for i, name in enumerate(raw_columns)}
    )
    df = with_columns_once(df, **{field.column: _cast_field(field) for field in fields})
    return with_columns_once(df, cause=_rejection_cause(entities, fields)).drop(
        "members", *raw_columns
    )


def validate_files(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Run `validate_lines` on the lines whose `file_name` matches one of `entities`."""
    entity_lines = lines.where(
        F.col("file_name").isin([entity.file_name for entity in entities])
    )
    return validate_lines(
        entity_lines.withColumn(
            "entity", entity_from_file_name(F.col("file_name"), entities)
        ),
        entities,
    )


def entity_from_file_name(file_name: Column, entities: Sequence[Entity]) -> Column:
    """Return the entity name for an export file or part file, matched by file name prefix."""
    return F.coalesce(
        *[F.when(file_name.startswith(e.file_name), e.name) for e in entities]
    )


def accepted_records_with_nulls(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's accepted records, leaving missing values null."""
    is_repaired = (F.col("status") == "repaired").alias("repaired")
    accepted_df = validated_df.where(
        (F.col("entity") == entity.name) & _is_record() & F.isnull("cause")
    )
    return accepted_df.select(*LINE_ORDER, is_repaired, *entity.columns)


def accepted_records(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's accepted records, filling missing numbers with NaN and lists with `[]`."""
    defaults = {FieldType.NUMBER: float("nan"), FieldType.NESTED: _EMPTY_JSON_ARRAY}
    return accepted_records_with_nulls(validated_df, entity).withColumns(
        {
            field.column: F.coalesce(field.column, F.lit(defaults[field.kind]))
            for field in entity.fields
            if field.kind in defaults
        }
    )


def load_counts(parsed_df: DataFrame) -> DataFrame:
    """Count valid, repaired, invalid and blank lines per file. Repaired lines are also valid."""
    status = F.col("status")
    return parsed_df.groupBy("delivery", "file_name").agg(
        F.count_if(_is_record()).alias("valid_lines"),
        F.count_if(status == "repaired").alias("repaired_lines"),
        F.count_if(status == "invalid").alias("invalid_lines"),
        F.count_if(status == "blank").alias("blank_lines"),
    )


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the position and excerpt of each line that is not a JSON object even after repair."""
    return parsed_df.where(_is_invalid()).select(
        *LINE_ORDER, F.col("excerpt").alias("raw_text")
    )


def refused_lines(validated_df: DataFrame) -> DataFrame:
    """Return the position and first rejection cause of each rejected record.

    A record is rejected for an unknown field, an invalid value or a missing key.
    """
    return validated_df.where(F.col("cause").isNotNull()).select(*LINE_ORDER, "cause")


def _is_record() -> Column:
    return F.col("status").isin("sound", "repaired")


def _is_invalid() -> Column:
    return F.col("status") == "invalid"


def _raw_column_name(field: Field) -> str:
    """Return the name of the column that holds a field's value before casting."""
    return f"_sent_{field.column}"


def _rejection_cause(entities: Sequence[Entity], fields: Sequence[Field]) -> Column:
    def check_by_entity(predicate: Callable[[Entity], Column]) -> Column:
        return F.coalesce(
            *[F.when(F.col("entity") == e.name, predicate(e)) for e in entities]
        )

    def has_other_entity_field(entity: Entity) -> Column:
        return (
            F.concat(
                *[
                    _raw_column_name(field)
                    for field in _FIELDS
                    if field not in entity.fields
                ]
            )
            != ""
        )

    has_unknown_field = (
        F.col("_others") == json_objects.EXTRA_FIELDS_MARKER
    ) | check_by_entity(has_other_entity_field)
    cast_failures = [
        F.isnull(field.column) & ~json_objects.is_null(F.col(_raw_column_name(field)))
        for field in fields
        if field.kind != FieldType.NESTED
    ]
    is_key_missing = check_by_entity(lambda entity: F.isnull(entity.raw_id)) | F.isnull(
        "updated_at"
    )
    return (
        F.when(~_is_record(), None)
        .when(has_unknown_field, "unknown_field")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(is_key_missing, "missing_key")
    )


def _cast_field(field: Field) -> Column:
    """Cast a field's raw value to its declared type, returning null if it is missing or invalid."""
    value = F.col(_raw_column_name(field))
    match field.kind:
        case FieldType.TEXT:
            return json_objects.as_string(value)
        case FieldType.TIME:
            return F.regexp_extract(value, _TIMESTAMP_PATTERN, 1).try_cast(
                "timestamp_ntz"
            )
        case FieldType.NUMBER:
            return json_objects.as_number(value)
        case FieldType.FLAG:
            return json_objects.as_boolean(value)
        case FieldType.NESTED:
            is_missing = json_objects.is_null(value) | (value == "NaN")
            return F.coalesce(
                json_objects.as_nested(value), F.when(~is_missing, _EMPTY_JSON_ARRAY)
            )
