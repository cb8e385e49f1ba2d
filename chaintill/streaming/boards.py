"""Streaming aggregate tables: sales reports from purchases, and indexer health from polls.

No watermark is used, so late rows always update the day, hour or minute they belong to.
Each table is a plain Parquet subdirectory that is updated after every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chaintill.operators import polls as poll_operators
from chaintill.operators.reports import Report
from chaintill.sources.published import PublishedTable
from chaintill.streaming.sinks import POLL_SECONDS, start_upsert_stream


def follow_report(
    purchases: DataFrame,
    folder: str,
    report: Report,
    products: DataFrame | None = None,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Continuously upsert a standard sales report into a table named after it."""
    table = PublishedTable(purchases.sparkSession, folder, report.name, [report.key])
    return start_upsert_stream(report.rows(purchases, products), table, poll_seconds)


def follow_indexer_status(
    polls: DataFrame, folder: str, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Maintain each indexer's position and lag in `indexer_status`. Late polls never revert it."""
    table = PublishedTable(polls.sparkSession, folder, "indexer_status", ["instance"])
    return start_upsert_stream(
        poll_operators.summarize_indexer_status(polls), table, poll_seconds
    )


def follow_event_rate(
    polls: DataFrame, folder: str, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Maintain `event_rate`: each indexer's events and failures per one-minute sliding window."""
    table = PublishedTable(
        polls.sparkSession, folder, "event_rate", ["instance", "window_start"]
    )
    return start_upsert_stream(
        poll_operators.compute_sliding_event_rate(polls), table, poll_seconds
    )
