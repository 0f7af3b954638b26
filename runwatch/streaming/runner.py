"""Run a streaming query that commits each micro-batch to the store exactly once.

Feed rows can arrive days late and must still correct the result, so the jobs use no watermark.
Their state, whether held in a table or by Spark, is built from order-independent aggregates, so
the result does not depend on arrival order, batch sizes or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runwatch.sources.scratch import materialize, scratch_scope
from runwatch.sources.store import TableChange, StateStore


@dataclass(frozen=True)
class Pace:
    """Trigger interval and per-trigger input limits for a file stream.

    ``every`` is an interval such as ``"30 seconds"``. If unset, the stream processes the available files and stops.
    """

    every: str | None = None
    max_bytes: int = 64 * 1024**3
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        if self.max_files:
            return {"maxFilesPerTrigger": str(self.max_files)}
        return {"maxBytesPerTrigger": str(self.max_bytes)}

    @property
    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


def start(
    name: str,
    stream_df: DataFrame,
    store: StateStore,
    process_batch: Callable[[DataFrame], Iterable[TableChange]],
    pace: Pace,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Preprocess and materialize each micro-batch of ``stream_df``, then commit the changes from ``process_batch``.

    The store is refreshed before the handler runs, so commits made between batches are visible. The stream's
    checkpoint is kept in the store, and each commit records its batch ID. A batch that Spark replays after a
    restart is therefore detected and skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Spark saves its own state only when the batch is computed, so materialize before the replay check.
            materialized_df = materialize(preprocess(batch), store.spark)
            store.refresh()
            if batch_id > store.progress(name, -1):
                store.commit(
                    f"{name}-{batch_id}",
                    process_batch(materialized_df),
                    {name: batch_id},
                )

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**pace.trigger)
        .foreachBatch(commit_batch)
        .start()
    )
