"""Run a function on each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.storage.filesystem import Location
from farehouse.storage.scratch import scratch_scope


def for_each_batch(
    stream: DataFrame,
    checkpoint_location: Location,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query, resuming from `checkpoint_location`.

    With a `trigger_interval`, such as "10 minutes", the query runs until it is stopped. Otherwise,
    it processes all available data and terminates. After a failure, Spark replays the last batch
    with the same batch id.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    return writer.start(checkpointLocation=str(checkpoint_location))
