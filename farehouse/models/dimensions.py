"""Slowly changing dimensions for users, drivers and cars, with a validity interval per version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.entities import CARS, USERS, Entity
from farehouse.functions.locales import locale_country, locale_language
from farehouse.functions.strict_json import array_length
from farehouse.models.records import build_record_timeline
from farehouse.operators.validity import with_backward_validity, with_forward_validity

_HISTORY_COLUMNS = ("created_at", "updated_at", "valid_from", "valid_to", "is_valid")


def attribute_columns(entity: Entity) -> list[str]:
    """Return the entity's descriptive columns, excluding its key columns and `created_at`."""
    return [
        name for name in entity.columns if name not in (*entity.raw_key, "created_at")
    ]


def stage_versions(records: DataFrame, entity: Entity) -> DataFrame:
    """Return every version with `valid_from`, `valid_to` and `is_valid`, including no-op updates."""
    versions = with_backward_validity(build_record_timeline(records, entity))
    return versions.select(
        entity.model_id, *attribute_columns(entity), *_HISTORY_COLUMNS
    )


def build_dimension_from_staging(staged: DataFrame, entity: Entity) -> DataFrame:
    """Add a user's language and country, or a car's number of products, to the staged versions."""
    return staged.select(
        entity.model_id,
        *attribute_columns(entity),
        *_derived_columns(entity),
        *_HISTORY_COLUMNS
    )


def build_dimension(records: DataFrame, entity: Entity) -> DataFrame:
    """Build the dimension directly from raw or received records."""
    return build_dimension_from_staging(stage_versions(records, entity), entity)


def build_scd2_history(records: DataFrame, entity: Entity) -> DataFrame:
    """Build a standard SCD Type 2 history, where each version is valid from its update to the next."""
    versions = with_forward_validity(build_record_timeline(records, entity))
    return versions.select(
        entity.model_id,
        *attribute_columns(entity),
        "created_at",
        "valid_from",
        "valid_to",
        "is_current"
    )


def _derived_columns(entity: Entity) -> list[Column]:
    if entity == USERS:
        locale = F.col("locale")
        return [
            locale_language(locale).alias("locale_language"),
            locale_country(locale).alias("locale_country"),
        ]
    if entity == CARS:
        return [array_length(F.col("product_ids")).alias("num_products")]
    return []
