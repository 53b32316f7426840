"""Load export files into a raw table as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.concurrency import run_concurrently
from farehouse.entities import Entity
from farehouse.plans.layers import append_unseen
from farehouse.plans.warehouse import Warehouse
from farehouse.sources.exports import validate_batch, stream_exports
from farehouse.sources.records import LINE_ORDER, accepted_records
from farehouse.streaming.batches import for_each_batch


def ingest_exports(
    warehouse: Warehouse,
    exports_path: str,
    entity: Entity,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream an entity's export files into its raw table, repairing or quarantining bad lines.

    Deliveries must arrive complete and in order. The checkpoint skips processed files and records
    are deduplicated against the keys in the raw table, so there is no state that could expire and
    replaying a batch is idempotent.
    """
    spark = warehouse.spark

    def load_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = validate_batch(batch_df, entity)
        accepted_df = accepted_records(validated_df, entity)
        run_concurrently(
            spark,
            [
                lambda: warehouse.quarantine.store(validated_df),
                lambda: append_unseen(
                    warehouse.raw(entity), entity, accepted_df, LINE_ORDER
                ),
            ],
        )

    warehouse.create_layers()
    warehouse.raw(entity).create_if_absent(entity.raw_schema)
    lines = stream_exports(spark, exports_path, entity)
    return for_each_batch(
        lines, warehouse.root / "progress" / entity.name, load_batch, trigger_interval
    )
