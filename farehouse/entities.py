"""Schemas and per-layer table names for the four source entities."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldType(Enum):
    """The logical data type of an exported field."""

    TEXT = auto()
    TIME = auto()
    NUMBER = auto()
    FLAG = auto()
    NESTED = auto()


_SPARK_TYPES = {
    FieldType.TEXT: StringType(),
    FieldType.TIME: TimestampNTZType(),
    FieldType.NUMBER: DoubleType(),
    FieldType.FLAG: BooleanType(),
    FieldType.NESTED: StringType(),
}


@dataclass(frozen=True)
class Field:
    """A raw table column. `exported_as` is the source field name, if it differs."""

    column: str
    kind: FieldType = FieldType.TEXT
    exported_as: str | None = None

    @property
    def export_name(self) -> str:
        return self.exported_as or self.column


@dataclass(frozen=True)
class Entity:
    """A source entity. `raw_id` and `model_id` name its ID column before and after staging."""

    name: str
    file_name: str
    received_table: str
    raw_table: str
    staging_table: str
    core_table: str
    raw_id: str
    model_id: str
    fields: tuple[Field, ...]
    daily: bool = False

    def period(self, timestamp_col: str = "updated_at") -> dict[str, str]:
        """Map the entity's daily or monthly partition column to its SQL expression."""
        if self.daily:
            return {"updated_day": f"date({timestamp_col})"}
        return {"updated_month": f"trunc(date({timestamp_col}), 'month')"}

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def raw_key(self) -> list[str]:
        return [self.raw_id, "updated_at"]

    @property
    def model_key(self) -> list[str]:
        return [self.model_id, "updated_at"]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(f.column, _SPARK_TYPES[f.kind]) for f in self.fields]
        )

    @property
    def received_schema(self) -> StructType:
        """The raw schema with `load_seq`, the arrival sequence number, prepended."""
        return StructType([StructField("load_seq", LongType()), *self.raw_schema])


DRIVERS = Entity(
    name="drivers",
    file_name="drivers.json",
    received_table="driver_versions",
    raw_table="drivers",
    staging_table="staging_drivers",
    core_table="dim_drivers",
    raw_id="id",
    model_id="driver_id",
    fields=(
        Field("id"),
        Field("name"),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
        Field("state"),
    ),
)

TRIPS = Entity(
    name="trips",
    file_name="trip.json",
    received_table="trip_events",
    raw_table="trip",
    staging_table="staging_trips",
    core_table="fact_trips",
    raw_id="id",
    model_id="trip_id",
    fields=(
        Field("id"),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
        Field("user_id", exported_as="user"),
        Field("reason"),
        Field("start_at", FieldType.TIME),
        Field("driver"),
        Field("car"),
        Field("stops", FieldType.NESTED),
        Field("price", FieldType.NUMBER),
    ),
    daily=True,
)

CARS = Entity(
    name="cars",
    file_name="cars.json",
    received_table="car_versions",
    raw_table="cars",
    staging_table="staging_cars",
    core_table="dim_cars",
    raw_id="_id",
    model_id="car_id",
    fields=(
        Field("_id"),
        Field("licensed", FieldType.FLAG),
        Field("disabled", FieldType.FLAG),
        Field("icon"),
        Field("reg_plate"),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
        Field("product_ids", FieldType.NESTED),
    ),
)

USERS = Entity(
    name="users",
    file_name="users.json",
    received_table="user_versions",
    raw_table="users",
    staging_table="staging_users",
    core_table="dim_users",
    raw_id="id",
    model_id="user_id",
    fields=(
        Field("id"),
        Field("name"),
        Field("mobile_num"),
        Field("email"),
        Field("created_at", FieldType.TIME),
        Field("updated_at", FieldType.TIME),
        Field("locale"),
    ),
)

# Listed in load order for a full run.
ENTITIES = (DRIVERS, TRIPS, CARS, USERS)
DIMENSIONS = (DRIVERS, CARS, USERS)
ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
