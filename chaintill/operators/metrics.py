"""Indexer health, computed from scraped metric samples."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from chaintill.functions import times
from chaintill.functions.numeric import is_finite
from chaintill.operators import timeseries
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.ordered import LastNonNull, Ordering
from chaintill.operators.timeseries import TimeGrid

# The metrics that an indexer exposes: two counters, three gauges and two histograms.
EVENTS_TOTAL = "indexer_events_indexed_total"
BLOCKS_TOTAL = "indexer_blocks_processed_total"
CURRENT_BLOCK = "indexer_current_block"
CHAIN_HEAD = "indexer_chain_head"
LAG_BLOCKS = "indexer_lag_blocks"
FETCH_SECONDS = "indexer_index_duration_seconds"
WRITE_SECONDS = "indexer_db_write_duration_seconds"

# Inclusive lag thresholds, in blocks, for yellow and red severity.
YELLOW_LAG_THRESHOLD = 5
RED_LAG_THRESHOLD = 10

DASHBOARD_LOOKBACK = timedelta(minutes=15)
LATENCY_WINDOW_SECONDS = 300
# A series with no samples for longer than this is stale and has no value.
STALE_SECONDS = 300

PROCESS_KEY = ("job", "instance")


def lag_severity(lag: Column) -> Column:
    """Classify a lag as green, yellow or red. Return null if the lag is null."""
    return (
        when(lag >= RED_LAG_THRESHOLD, "red")
        .when(lag >= YELLOW_LAG_THRESHOLD, "yellow")
        .when(lag.isNotNull(), "green")
    )


def get_latest_values(
    samples: DataFrame, series_keys: Sequence[str], now: datetime
) -> DataFrame:
    """Return the latest finite sample per series in the dashboard lookback ending at `now`."""
    in_lookback = col("ts").between(
        times.timestamp_literal(now - DASHBOARD_LOOKBACK), times.timestamp_literal(now)
    )
    return (
        samples.filter(in_lookback & is_finite("value"))
        .groupBy(*series_keys)
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
    )


def get_max_timestamp(df: DataFrame) -> datetime:
    """Return the maximum `ts`, used as the current time when results must be reproducible."""
    return df.agg(F.max("ts")).first()[0] or times.EPOCH


def get_latest_metrics(samples: DataFrame, now: datetime) -> DataFrame:
    """Return each indexer's latest chain head, lag and totals, with the lag `severity`."""
    selected = samples.filter(
        col("metric").isin(CHAIN_HEAD, LAG_BLOCKS, EVENTS_TOTAL, BLOCKS_TOTAL)
    )
    severity = when(col("metric") == LAG_BLOCKS, lag_severity(col("value")))
    latest = get_latest_values(selected, ["metric", *PROCESS_KEY, "labels"], now)
    return latest.withColumn("severity", severity)


def event_rate(
    samples: DataFrame,
    process_keys: Sequence[str] = PROCESS_KEY,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Compute the events processed per indexer in the minute ending at each grid time."""
    counters = samples.filter(col("metric") == EVENTS_TOTAL)
    increases = timeseries.counter_increase(
        counters, [*process_keys, "labels"], 60, grid
    )
    return increases.withColumnRenamed("increase", "events_per_minute")


def compute_latency_p95(
    samples: DataFrame,
    process_keys: Sequence[str] = PROCESS_KEY,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Compute each indexer's p95 `fetch` and `write` latency over a sliding five-minute window."""
    fetch = f"{FETCH_SECONDS}_bucket"
    write = f"{WRITE_SECONDS}_bucket"
    stage = when(col("metric") == fetch, "fetch").otherwise("write")
    buckets = samples.filter(col("metric").isin(fetch, write)).withColumn(
        "stage", stage
    )
    p95 = timeseries.histogram_quantile(
        buckets, [*process_keys, "stage"], 0.95, LATENCY_WINDOW_SECONDS, grid
    )
    return p95.withColumnRenamed("quantile", "p95_seconds")


def block_progress(
    samples: DataFrame,
    process_keys: Sequence[str] = PROCESS_KEY,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Return the chain head, current block and blocks behind per indexer and grid time."""
    gauges = timeseries.resample_gauges(
        samples,
        [*process_keys, "labels"],
        STALE_SECONDS,
        grid,
        chain_head=CHAIN_HEAD,
        current_block=CURRENT_BLOCK,
    )
    return gauges.withColumn("blocks_behind", col("chain_head") - col("current_block"))


def detect_lag_incidents(samples: DataFrame) -> DataFrame:
    """Group each indexer's consecutive red lag samples into incidents, with recovery times.

    A gap of more than five minutes between samples ends an incident without a recovery.
    """
    series_keys = [*PROCESS_KEY, "labels"]
    lags = samples.filter((col("metric") == LAG_BLOCKS) & is_finite("value"))
    ts = col("ts")
    is_red = col("value") >= RED_LAG_THRESHOLD
    gap_micros = times.micros_between(col("previous_ts"), ts)
    follows_red = (
        col("was_red") & (gap_micros <= STALE_SECONDS * times.MICROS)
    ).eqNullSafe(True)
    history = Ordering.fit(lags, series_keys, ["ts"]).running(
        select_distinct(lags, *series_keys, "ts", "value"),
        {
            "previous_ts": LastNonNull(ts, before=True),
            "was_red": LastNonNull(is_red, before=True),
        },
        {"started_at": LastNonNull(when(~follows_red, ts))},
    )
    # An incident consists of its red samples and its recovery sample, if any.
    incident_samples = history.filter(is_red | follows_red)
    return incident_samples.groupBy(*series_keys, "started_at").agg(
        F.max(when(is_red, ts)).alias("ended_at"),
        count_if(is_red).alias("sample_count"),
        F.max("value").alias("peak_lag"),
        F.max(when(~is_red, ts)).alias("recovered_at"),
    )
