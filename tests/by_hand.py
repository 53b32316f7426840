"""Simple, unoptimized Python reference implementations for verifying the Spark versions."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime

from farehouse.entities import Entity, FieldType


def build_histories(
    records: list[dict], id_column: str = "id"
) -> dict[str, list[dict]]:
    """Return each id's records in time order, keeping the first arrival for each timestamp."""
    by_id = defaultdict(dict)
    for record in records:
        if record[id_column] is not None and record["updated_at"] is not None:
            by_id[record[id_column]].setdefault(record["updated_at"], record)
    return {
        key: [by_time[time] for time in sorted(by_time)]
        for key, by_time in by_id.items()
    }


def has_reason(event: dict) -> bool:
    return bool((event["reason"] or "").strip(" "))


def has_price(event: dict) -> bool:
    return event["price"] is not None and not math.isnan(event["price"])


def reduce_history(history: list[dict]) -> list[dict]:
    end_events = [event for event in history if has_reason(event)]
    closing = next(
        iter([event for event in end_events if has_price(event)] or end_events), None
    )
    reduced, prev_assignment = [], (None, None)
    for event in history:
        assignment = (event["driver"], event["car"])
        stops = json.loads(event["stops"] or "null")
        relevant = (
            prev_assignment[0] is None
            or assignment != prev_assignment
            or event is closing
        )
        if relevant and isinstance(stops, list) and len(stops) == 2:
            reduced.append(event)
        prev_assignment = assignment
    return reduced


def parse_line(line: str) -> tuple[str, dict | None]:
    """Return a line's parse status and its JSON object, if any."""
    text = line.strip()
    for status, candidate in [
        ("sound", text),
        ("repaired", text.replace("]}}]}", "]}]}")),
    ]:
        try:
            value = json.loads(candidate)
        except ValueError:
            continue
        if isinstance(value, dict):
            return status, value
    return ("invalid" if text else "blank"), None


def rejection_cause(record: dict, entity: Entity) -> str | None:
    types = {field.export_name: field.kind for field in entity.fields}
    if record.keys() - types.keys():
        return "unknown_field"
    if any(
        v is not None and cast_value(v, types[name]) is None
        for name, v in record.items()
    ):
        return "bad_value"
    if any(record.get(name) is None for name in entity.raw_key):
        return "missing_key"
    return None


def to_typed_record(record: dict, entity: Entity) -> dict:
    """Cast an accepted record to its stored form, serializing nested values with `json.dumps`."""
    return {
        f.column: cast_value(record.get(f.export_name), f.kind) for f in entity.fields
    }


def cast_value(value: object, field_type: FieldType) -> object:
    match field_type, value:
        case (FieldType.TEXT, str()) | (FieldType.FLAG, bool()):
            return value
        case FieldType.TIME, str():
            return _parse_timestamp(value)
        case FieldType.NUMBER, None:
            return math.nan
        case FieldType.NUMBER, int() | float() if not isinstance(value, bool):
            return float(value)
        case FieldType.NESTED, _:
            return json.dumps(value if isinstance(value, list | dict) else [])
    return None


def _parse_timestamp(text: str) -> datetime | None:
    timestamp = text.removesuffix(" UTC")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", timestamp, re.ASCII
    ):
        return None
    try:
        return datetime.strptime(
            timestamp, "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in timestamp)
        )
    except ValueError:
        return None
