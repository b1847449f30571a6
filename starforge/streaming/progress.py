"""Checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.sinks.scratch import scratch_scope
from starforge.sinks.versioned import MicroBatch

# Spark sets this property during a micro-batch. The id is stable for the life of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Progress:
    """The checkpoint location and trigger interval of a streaming job.

    Without an ``interval``, such as ``30 seconds``, the job processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with the rows of each micro-batch.

        The last micro-batch is replayed after a failure, so ``batch_fn`` should pass the
        ``MicroBatch`` to the tables it writes, which makes those writes idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            with scratch_scope(batch_df.sparkSession):
                batch_fn(batch_df, MicroBatch(query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        return writer.foreachBatch(process_batch).start()
