"""Indexer health queries over poll records and scraped metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintill.jobs.dashboard import build_dashboard
from chaintill.operators import availability, metrics, polls
from chaintill.sources.scrapes import SampleStore, parse_scrapes
from chaintill.sources.tables import read_table
from chaintill.storage import Scratch


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def _read_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indexer_polls")


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build the health dashboard panels for each indexer as of the latest scrape."""
    scrapes = read_table(spark, folder, "metric_scrapes")
    return build_dashboard(scrapes, Scratch(spark, "dashboard").path)


def scan_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved scrapes into a sample store and return the labelled samples."""
    store = SampleStore(spark, Scratch(spark, "samples").path)
    store.load(read_table(spark, folder, "metric_scrapes"))
    return store.samples.read()


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each indexer's latest chain head, lag, lag severity, event total and block total."""
    samples = _read_samples(spark, folder)
    return metrics.get_latest_metrics(samples, metrics.get_max_timestamp(samples))


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each indexer's events per minute at 15-second intervals, handling counter resets."""
    return metrics.event_rate(_read_samples(spark, folder))


def latency_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each indexer's five-minute p95 fetch and write latency at 15-second intervals."""
    return metrics.compute_latency_p95(_read_samples(spark, folder))


def block_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chain head and each indexer's current block at 15-second intervals."""
    return metrics.block_progress(_read_samples(spark, folder))


def lag_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods during which an indexer's lag severity stayed red."""
    return metrics.detect_lag_incidents(_read_samples(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative histograms of fetch and write latency for each run."""
    return polls.compute_latency_histogram(_read_polls(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 fetch and write latency across all indexers."""
    return polls.compute_latency_percentiles(_read_polls(spark, folder))


def indexer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each poll's lag behind the chain head, lag severity and requested block range."""
    return polls.compute_indexer_lag(_read_polls(spark, folder))


def lag_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's polls by lag severity (green, yellow or red)."""
    return polls.count_polls_by_severity(_read_polls(spark, folder))


def ingest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's event counter, block counter and current block after every poll."""
    return polls.compute_ingest_counters(_read_polls(spark, folder))


def poll_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each run's counter, gauge and histogram samples from its polls."""
    return polls.metric_samples(_read_polls(spark, folder))


def target_availability(
    spark: SparkSession,
    folder: str,
    now: datetime | None = None,
    interval_seconds: float = availability.SCRAPE_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute scrape availability and current up/down status for each node and indexer."""
    parsed_scrapes = parse_scrapes(read_table(spark, folder, "metric_scrapes"))
    states = Scratch(spark, "scrapes").keep(availability.scrape_states(parsed_scrapes))
    now = now or metrics.get_max_timestamp(states)
    return availability.target_availability(states, now, interval_seconds)
