"""Build the indexer health dashboard's panel tables from saved scrapes or recorded polls."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from chaintill.functions.times import timestamp_literal
from chaintill.operators import metrics
from chaintill.operators.polls import metric_samples
from chaintill.operators.timeseries import TimeGrid, metric_value
from chaintill.sources.scrapes import SampleStore, format_sample_line
from chaintill.sources.published import publish
from chaintill.storage import Scratch

_TARGET = ["target"]
_STATS = {
    "chain_head": metrics.CHAIN_HEAD,
    "current_block": metrics.CURRENT_BLOCK,
    "lag_blocks": metrics.LAG_BLOCKS,
    "events_total": metrics.EVENTS_TOTAL,
    "blocks_total": metrics.BLOCKS_TOTAL,
}


def build_panels(samples: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """Build the `stats` table for single-value panels and a table for each of the three charts."""
    start = now - metrics.DASHBOARD_LOOKBACK
    lookback = timedelta(
        seconds=max(metrics.LATENCY_WINDOW_SECONDS, metrics.STALE_SECONDS)
    )
    in_scan_range = col("ts").between(
        timestamp_literal(start - lookback), timestamp_literal(now)
    )
    recent_samples = samples.filter(
        col("metric").startswith("indexer_") & in_scan_range
    )
    stats = (
        metrics.get_latest_values(recent_samples, [*_TARGET, "metric", "labels"], now)
        .withColumn("value", when(col("labels") == "", col("value")))
        .groupBy(*_TARGET)
        .agg(*[metric_value(metric).alias(name) for name, metric in _STATS.items()])
        .withColumn("lag_severity", metrics.lag_severity(col("lag_blocks")))
    )
    in_window = col("ts").between(timestamp_literal(start), timestamp_literal(now))
    grid = TimeGrid(origin=now)
    return {
        "stats": stats,
        "event_rate": metrics.event_rate(recent_samples, _TARGET, grid).filter(
            in_window
        ),
        "latency": metrics.compute_latency_p95(recent_samples, _TARGET, grid).filter(
            in_window
        ),
        "block_progress": metrics.block_progress(recent_samples, _TARGET, grid).filter(
            in_window
        ),
    }


def build_overview(panels: dict[str, DataFrame], now: datetime) -> DataFrame:
    """Return one row per indexer with each panel's value at `now`, or null if it has no data."""
    is_current = col("ts") == timestamp_literal(now)
    event_rate = panels["event_rate"].filter(is_current & (col("labels") == ""))
    latency = (
        panels["latency"]
        .filter(is_current)
        .groupBy(*_TARGET)
        .pivot("stage", ["fetch", "write"])
    )
    return (
        panels["stats"]
        .join(event_rate, _TARGET, "left")
        .join(latency.max("p95_seconds"), _TARGET, "left")
        .select(
            *_TARGET,
            "chain_head",
            "current_block",
            "lag_blocks",
            "lag_severity",
            "events_total",
            "blocks_total",
            "events_per_minute",
            col("fetch").alias("fetch_p95_seconds"),
            col("write").alias("write_p95_seconds"),
        )
    )


def build_dashboard(
    scrapes: DataFrame, output_folder: str, now: datetime | None = None
) -> DataFrame:
    """Load the scrapes, publish the panels as of `now`, and return their overview.

    `now` defaults to the latest scrape timestamp. Samples loaded by earlier runs are included.
    """
    store = SampleStore(scrapes.sparkSession, output_folder)
    store.load(scrapes)
    now = now or metrics.get_max_timestamp(scrapes)
    return build_overview(
        publish(output_folder, **build_panels(store.samples.read(), now)), now
    )


def build_dashboard_from_polls(
    polls: DataFrame, output_folder: str, now: datetime | None = None
) -> DataFrame:
    """Build the dashboard from polls, for indexers that aren't scraped, such as this library's."""
    samples = metric_samples(polls).withColumn("target", col("instance"))
    now = now or metrics.get_max_timestamp(polls)
    with Scratch(polls.sparkSession, "samples") as scratch:
        return build_overview(
            publish(output_folder, **build_panels(scratch.keep(samples), now)), now
        )


def render_current_metrics(polls: DataFrame) -> str:
    """Render the current metrics of the run with the latest poll in Prometheus text format."""
    latest_poll = polls.orderBy(desc("ts"), desc("run_id")).first()
    if latest_poll is None:
        return ""
    samples = metric_samples(polls.filter(col("run_id") == latest_poll.run_id))
    lines = samples.filter(col("ts") == timestamp_literal(latest_poll.ts)).select(
        format_sample_line()
    )
    return "\n".join(line for (line,) in lines.collect())
