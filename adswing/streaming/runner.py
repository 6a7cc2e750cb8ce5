"""Run a streaming aggregation in update mode and pass its changed rows to a callback."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adswing.session import apply_defaults


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. By default, the stream processes all available files and then stops."""

    # A processing-time interval such as "5 minutes" keeps the stream running.
    every: str | None = None
    files_per_batch: int | None = None


def start_update_stream(
    agg_df: DataFrame,
    on_change: Callable[[DataFrame], object],
    output_dir: str,
    trigger: TriggerConfig,
    validate: Callable[[], None],
) -> StreamingQuery:
    """Call ``on_change`` with each batch's changed rows, resuming from the checkpoint in ``output_dir``.

    State is never evicted, so RocksDB is used unless the session configures its own state store. With a processing-time
    trigger, each batch calls ``validate`` first. If it raises, the batch is not committed and is reprocessed on restart.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if trigger.every:
            validate()
        on_change(batch_df)

    apply_defaults(agg_df.sparkSession)
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        agg_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger_options)
        .start()
    )
