"""Run a stream with the `availableNow` trigger, processing each micro-batch as a numbered update."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


def run_updates(
    stream: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `handler(batch_df, update_id)` on each micro-batch of data added since the checkpoint, then stop.

    Update IDs start at 1. If `handler` raises, the original error is re-raised, the checkpoint does not advance,
    and the next run replays the same rows with the same ID. To be idempotent, `handler` must write to
    tables under that ID and read their state from before it.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id + 1)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
