"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(
    stream_df: DataFrame,
    checkpoint_path: str,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process all new data since the checkpoint at ``checkpoint_path`` with ``handle_batch``, then stop.

    After a crash, Spark replays the unfinished micro-batch with the same batch id, so ``handle_batch`` must be
    idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).foreachBatch(
        handle_batch
    ).start().awaitTermination()
