"""Update every warehouse layer, including the trip fact table, from four record streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.entities import ENTITIES, Entity
from farehouse.operators.frames import union_all
from farehouse.plans import layers
from farehouse.plans.upserts import upsert_records
from farehouse.plans.warehouse import Warehouse
from farehouse.storage.scratch import materialize
from farehouse.streaming.batches import for_each_batch


def upsert_streams(
    warehouse: Warehouse,
    streams: Mapping[Entity, DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of typed records. Each stream must arrive in its own `load_seq` order.

    The streams share one checkpoint, so a batch contains the available records of all entities and
    each table has a single writer. A late-arriving dimension version corrects the affected trips,
    and a replayed batch completes any work left unfinished by the previous attempt.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        records = materialize(batch_df)
        entity_names = {
            row.entity for row in records.select("entity").distinct().collect()
        }
        records_by_entity = {
            e: records.where(F.col("entity") == e.name).select("load_seq", *e.columns)
            for e in streams
            if e.name in entity_names
        }
        if records_by_entity:
            upsert_records(warehouse, records_by_entity, arrival=["load_seq"])

    warehouse.create_layers()
    for entity in ENTITIES:
        warehouse.raw(entity).create_if_absent(entity.raw_schema)
    layers.rebuild(warehouse, [e for e in ENTITIES if not warehouse.core(e).exists()])
    tagged_streams = (
        df.withColumn("entity", F.lit(entity.name)) for entity, df in streams.items()
    )
    stream = union_all(tagged_streams, fill_missing=True)
    return for_each_batch(
        stream, warehouse.root / "progress" / "records", upsert_batch, trigger_interval
    )
