"""Shared streaming helpers: trigger configuration and an upsert sink for aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chaintill.sources.published import PublishedTable

POLL_SECONDS = 2


def writer(
    stream: DataFrame, checkpoint: str, poll_seconds: float | None
) -> DataStreamWriter:
    """Build a checkpointed writer triggered every `poll_seconds`, or by `availableNow` if None."""
    stream_writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if poll_seconds is None:
        return stream_writer.trigger(availableNow=True)
    return stream_writer.trigger(
        processingTime=f"{int(poll_seconds * 1000)} milliseconds"
    )


def start_upsert_stream(
    aggregate: DataFrame,
    table: PublishedTable,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate after each micro-batch.

    The rows are totals, not increments, so replaying a batch after a failure is idempotent.
    The checkpoint is stored next to the table because neither is usable without the other.
    """
    stream_writer = writer(aggregate, table.checkpoint, poll_seconds).outputMode(
        "update"
    )
    return stream_writer.foreachBatch(table.upsert).start()
