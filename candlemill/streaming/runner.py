"""Start a streaming query that commits its micro-batches to a store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.store import Store
from candlemill.store.files import Folder


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Store, DataFrame, str], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch(store, batch_df, tag)`` for each micro-batch of a stream.

    The checkpoint is saved in the store under the stream's name, so a restart resumes where the
    previous run stopped. A replayed micro-batch gets the same idempotency tag as before. Tags
    include Spark's query ID, so a stream that loses its checkpoint does not mistake new batches
    for ones it has already committed.

    Args:
        trigger_interval: The processing-time interval, such as ``"30 seconds"``. If omitted, the
            stream processes all available data and stops.
    """
    checkpoint_path = f"{store.path}/_streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(store.spark, checkpoint_path).read_text("metadata")
        )["id"]
        apply_batch(store, batch_df, f"{name}:{query_id}:{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
