"""Builders for small test datasets. All IDs, names and locations in the tests are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.entities import Entity
from farehouse.functions.trips import PLACEHOLDER_ID
from farehouse.plans.warehouse import Warehouse
from farehouse.storage.filesystem import Location

NAN = float("nan")
NOON = datetime(2024, 1, 10, 12)
TWO_STOPS = '[{"loc":[40.1,-3.2]},{"loc":[40.2,-3.3]}]'

FACT_SCHEMA = """
    trip_id string, created_at timestamp_ntz, updated_at timestamp_ntz, start_at timestamp_ntz,
    week_day int, start_day date, start_hour int, driver_id string, user_id string, reason string,
    start_lat double, start_lon double, end_lat double, end_lon double,
    effective_trip_duration_minutes decimal(20,6), waiting_time_minutes decimal(20,6),
    price double, price_eur decimal(18,2), user_country string, driver_state string, car_type string
"""


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(schema)), schema
    )


def with_load_seq(records: Iterable[dict]) -> list[dict]:
    """Default each record's `load_seq` to its index in the input."""
    return [{"load_seq": index, **record} for index, record in enumerate(records)]


def received(spark: SparkSession, entity: Entity, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, entity.received_schema, with_load_seq(records))


def event(minute: float, trip: str | None = "t1", **fields) -> dict:
    return {
        "id": trip,
        "created_at": at(0),
        "updated_at": at(minute),
        "user_id": "u1",
        "reason": None,
        "start_at": at(0),
        "driver": "d1",
        "car": "c1",
        "stops": TWO_STOPS,
        "price": None,
        **fields,
    }


def version(entity: Entity, key: str | None, minute: float, **fields) -> dict:
    return {
        entity.raw_id: key,
        "created_at": at(-10_000),
        "updated_at": at(minute),
        **fields,
    }


def random_events(seed: int, count: int = 400) -> list[dict]:
    """Generate unordered events with duplicate and null keys. About half share one hot trip ID."""
    choice = random.Random(seed).choice
    trip_ids = [None, *"abcdefghijk", *["heavy"] * 12]
    return [
        event(
            0,
            choice(trip_ids),
            updated_at=choice([None, *map(at, range(150))]),
            created_at=choice([None, at(-5), at(0), at(0), at(200)]),
            driver=choice([None, PLACEHOLDER_ID, *["d1"] * 8]),
            car=choice([None, "c2", *["c1"] * 12]),
            reason=choice(["", "  ", " drop_off", "\t", *[None] * 16]),
            price=choice([None, None, NAN, 0.0, 1250.0]),
            stops=choice([None, "[]", "{}", *[TWO_STOPS] * 20]),
        )
        for _ in range(count)
    ]


def make_fact(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a fact DataFrame whose rows default to priced drop-offs with distinct trip IDs."""

    def with_defaults(index: int, row: dict) -> dict:
        row = {
            "trip_id": f"t{index}",
            "start_at": NOON,
            "reason": "drop_off",
            "price": 1.0,
            **row,
        }
        if start := row["start_at"]:
            row |= {"week_day": start.isoweekday(), "start_day": start.date()}
            row |= {"start_hour": start.hour}
        return row

    return make_df(
        spark, FACT_SCHEMA, [with_defaults(i, row) for i, row in enumerate(rows)]
    )


def to_export_line(entity: Entity, record: dict) -> str:
    """Serialize a typed record as a JSON line in the export format."""
    names = {field.column: field.export_name for field in entity.fields}
    nested = {
        name: json.loads(record[name])
        for name in ("stops", "product_ids")
        if name in record
    }
    payload = {names[column]: value for column, value in (record | nested).items()}
    return json.dumps(
        payload, default=lambda timestamp: f"{timestamp} UTC", separators=(",", ":")
    )


def write_export(
    root: Path, delivery: int, entity: Entity, lines: Iterable[dict | str]
) -> None:
    """Write an export file from typed records and literal lines."""
    texts = [
        line if isinstance(line, str) else to_export_line(entity, line)
        for line in lines
    ]
    delivery_dir = root / str(delivery)
    delivery_dir.mkdir(parents=True, exist_ok=True)
    (delivery_dir / entity.file_name).write_text(
        "".join(f"{text}\n" for text in texts), "utf-8"
    )


def make_warehouse(spark: SparkSession, root: object) -> Warehouse:
    """Create a warehouse at `root` with a unique name prefix to isolate it from other tests."""
    return Warehouse(
        spark, str(root), prefix=f"{Location(spark, str(root)).identifier()}_"
    )
