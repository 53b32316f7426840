"""Look up the full history of received records for one trip, user, driver or car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.entities import Entity
from farehouse.operators.timeline import Timeline, row_index


def get_record_history(
    records: DataFrame, entity: Entity, record_id: str | None
) -> DataFrame:
    """Return an id's records, with duplicates, numbered by update time (nulls last) and arrival."""
    matching_records = records.where(F.col(entity.raw_id) == F.lit(record_id))
    timeline = Timeline.of(
        matching_records.withColumn("undated", F.isnull("updated_at")),
        keys=[entity.raw_id],
        order=["undated", "updated_at", "load_seq"],
    )
    numbered = timeline.annotate(earlier=row_index()).rows
    return numbered.select(
        (F.col("earlier") + 1).alias("event_number"), *records.columns
    )


def find_most_varied_id(records: DataFrame, entity: Entity, column: str) -> str | None:
    """Return the id with the most distinct values in `column`, breaking ties by smallest id."""
    top_row = (
        records.where(F.col(entity.raw_id).isNotNull())
        .groupBy(entity.raw_id)
        .agg(F.count_distinct(column).alias("variety"))
        .orderBy(F.desc("variety"), entity.raw_id)
        .first()
    )
    return top_row[entity.raw_id] if top_row else None
