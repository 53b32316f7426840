"""Validity intervals for type 2 slowly changing dimensions (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.timeline import Timeline, lead, lag


def with_backward_validity(versions: Timeline) -> DataFrame:
    """Make each version valid for the interval *before* its update, leaving the latest open-ended.

    Adds `valid_from` (the previous update, or `created_at` for the first version), `valid_to` and
    `is_valid`. This lets a trip that predates a key's first export still match a version.
    """
    df = versions.annotate(_before=lag("updated_at"), _after=lead("updated_at")).rows
    is_latest = F.col("_after").isNull()
    return df.withColumns(
        {
            "valid_from": F.coalesce("_before", "created_at"),
            "valid_to": F.when(~is_latest, F.col("updated_at")),
            "is_valid": is_latest,
        }
    ).drop("_before", "_after")


def with_forward_validity(versions: Timeline) -> DataFrame:
    """Make each version valid from its own update until the next.

    Adds `valid_from`, `valid_to` and `is_current`.
    """
    df = versions.annotate(valid_to=lead("updated_at")).rows
    return df.withColumns(
        {"valid_from": F.col("updated_at"), "is_current": F.col("valid_to").isNull()}
    )
