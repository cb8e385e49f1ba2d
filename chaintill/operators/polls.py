"""Indexer health, derived from the record written by each iteration of the polling loop."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
    window,
)

from chaintill.functions import times
from chaintill.functions.numeric import floor_div, is_finite
from chaintill.operators import metrics
from chaintill.operators.dedupe import select_distinct, deduplicate_within_batches
from chaintill.operators.ordered import LastNonNull, Ordering, RunningSum
from chaintill.schemas import BLOCKS_PER_RANGE

POLL_KEY = ["run_id", "ts"]
# Maps each timed stage of a poll to the histogram metric that the indexer exposes for it.
STAGES = {"fetch": metrics.FETCH_SECONDS, "write": metrics.WRITE_SECONDS}

# Default histogram bucket upper bounds in Prometheus client libraries, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)


def _lag() -> Column:
    """Return the block lag, measured before the poll's batch, so a caught-up indexer reports -1."""
    return col("chain_head") - col("next_block")


def _to_block(range_blocks: int) -> Column:
    """Return the last block of a poll's target range, or null if there is nothing to read."""
    return when(_lag() >= 0, col("next_block") + least(_lag(), lit(range_blocks - 1)))


def _last_stored_block(polls: DataFrame, range_blocks: int) -> Column:
    """Return the last block that a poll stored, or null if the poll failed.

    This is the end of its range, unless the indexer reads further and records `current_block`.
    """
    has_current_block = "current_block" in polls.columns
    last_block = col("current_block") if has_current_block else _to_block(range_blocks)
    return when(col("error").isNull(), last_block).alias("reached")


def compute_indexer_lag(
    polls: DataFrame, range_blocks: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Compute lag, severity, range end and remaining blocks for each poll with a chain head."""
    with_head = select_distinct(
        polls.dropna(subset="chain_head"), *POLL_KEY, "chain_head", "next_block"
    )
    return with_head.select(
        *POLL_KEY,
        _lag().alias("lag_blocks"),
        _to_block(range_blocks).alias("to_block"),
        (col("chain_head") - _to_block(range_blocks)).alias("remaining_blocks"),
        metrics.lag_severity(_lag()).alias("severity"),
    )


def count_polls_by_severity(polls: DataFrame) -> DataFrame:
    """Count polls that have a chain head by run and severity, with the maximum lag per group."""
    return (
        compute_indexer_lag(polls)
        .groupBy("run_id", "severity")
        .agg(
            count("*").alias("poll_count"), F.max("lag_blocks").alias("max_lag_blocks")
        )
    )


def compute_ingest_counters(
    polls: DataFrame, range_blocks: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Compute each run's cumulative event and block counts and current block after every poll.

    The event counter tracks attempts, so it includes failed polls. The block counter does not.
    """
    history = Ordering.fit(polls, ["run_id"], ["ts"]).running(
        select_distinct(
            polls,
            *POLL_KEY,
            "events_seen",
            "next_block",
            _last_stored_block(polls, range_blocks),
        ),
        {
            "events_total": RunningSum(col("events_seen")),
            "blocks_total": RunningSum(col("reached") - col("next_block") + 1),
            "current_block": LastNonNull(col("reached")),
        },
    )
    return history.select(*POLL_KEY, "events_total", "blocks_total", "current_block")


def unpivot_stage_durations(polls: DataFrame) -> DataFrame:
    """Unpivot to one row per poll and `stage` (fetch or write), keeping only finite `seconds`."""
    durations = select_distinct(
        polls, *POLL_KEY, *[col(f"{stage}_seconds").alias(stage) for stage in STAGES]
    )
    return durations.unpivot(POLL_KEY, list(STAGES), "stage", "seconds").filter(
        is_finite("seconds")
    )


def _format_bound(bound: float) -> str:
    return "+Inf" if bound == math.inf else str(bound)


def compute_latency_histogram(polls: DataFrame) -> DataFrame:
    """Compute a cumulative latency histogram per run and stage, with one row per bound `le`."""
    buckets = [
        struct(
            lit(_format_bound(bound)).alias("le"),
            count_if(col("seconds") <= bound).alias("bucket_count"),
        )
        for bound in LATENCY_BOUNDS
    ]
    return (
        unpivot_stage_durations(polls)
        .groupBy("run_id", "stage")
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("total_count"),
            F.sum("seconds").alias("total_seconds"),
        )
        .select("run_id", "stage", inline("buckets"), "total_count", "total_seconds")
    )


def compute_latency_percentiles(polls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate fleet-wide daily p50, p95 and p99 per stage, with rank error up to 1/`accuracy`."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        unpivot_stage_durations(polls)
        .groupBy(times.to_date(col("ts")).alias("poll_date"), "stage")
        .agg(
            count("*").alias("observations"),
            *[
                estimates[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ],
        )
    )


def _counter_increments() -> dict[tuple[str, str], Column]:
    """Return aggregate expressions for each counter's increment, keyed by (metric, labels)."""
    increments = {
        (metrics.EVENTS_TOTAL, ""): F.sum("events_seen"),
        (metrics.BLOCKS_TOTAL, ""): F.sum(col("reached") - col("next_block") + 1),
    }
    for stage, histogram in STAGES.items():
        increments[f"{histogram}_sum", ""] = F.sum(stage)
        increments[f"{histogram}_count", ""] = count(stage)
        for bound in LATENCY_BOUNDS:
            bucket_count = count_if(col(stage) <= bound)
            increments[f"{histogram}_bucket", f'le="{_format_bound(bound)}"'] = (
                bucket_count
            )
    return increments


def _gauge_values() -> dict[tuple[str, str], Column]:
    """Return aggregate expressions for each gauge's latest value (null if no poll sets it)."""
    readings = {
        metrics.CHAIN_HEAD: col("chain_head"),
        metrics.LAG_BLOCKS: _lag(),
        metrics.CURRENT_BLOCK: col("reached"),
    }
    return {
        (metric, ""): max_by(value, when(value.isNotNull(), col("ts")))
        for metric, value in readings.items()
    }


def metric_samples(
    polls: DataFrame, step_seconds: int = 15, range_blocks: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Derive counter, gauge and histogram samples for each run at the last poll of every step.

    The samples match what scraping the indexer would produce, so the dashboard also works for an
    indexer that only records its polls. A gauge has no samples until it is first set.
    """
    seconds = {stage: col(f"{stage}_seconds") for stage in STAGES}
    durations = [
        when(is_finite(value), value).alias(stage) for stage, value in seconds.items()
    ]
    block_cols = ["chain_head", "next_block", _last_stored_block(polls, range_blocks)]
    deduped = select_distinct(
        polls, *POLL_KEY, "instance", "events_seen", *block_cols, *durations
    )

    counters = _counter_increments()
    gauges = _gauge_values()
    series_cols = {series: f"series_{i}" for i, series in enumerate(counters | gauges)}
    step = floor_div(times.epoch_seconds(col("ts")), step_seconds)
    step_aggregates = deduped.groupBy("run_id", "instance", step).agg(
        F.max("ts").alias("ts"),
        *[
            value.alias(series_cols[series])
            for series, value in (counters | gauges).items()
        ],
    )
    history = Ordering.fit(polls, ["run_id"], ["ts"]).running(
        step_aggregates,
        {
            column: (
                RunningSum(col(column))
                if series in counters
                else LastNonNull(col(column))
            )
            for series, column in series_cols.items()
        },
    )
    samples = [
        struct(
            lit(metric).alias("metric"),
            lit(labels).alias("labels"),
            col(column).cast("double").alias("value"),
        )
        for (metric, labels), column in series_cols.items()
    ]
    return (
        history.select(*POLL_KEY, "instance", inline(array(*samples)))
        .dropna(subset="value")
        .withColumn("job", lit("indexer"))
        .select("run_id", "metric", *metrics.PROCESS_KEY, "labels", "ts", "value")
    )


def summarize_indexer_status(polls: DataFrame) -> DataFrame:
    """Return each instance's latest poll with a chain head and its max lag (batch or streaming)."""
    latest_poll = F.max(struct("ts", "run_id", "chain_head", "next_block")).alias(
        "newest"
    )
    with_head = polls.dropna(subset="chain_head")
    status = with_head.groupBy("instance").agg(
        latest_poll, F.max(_lag()).alias("worst")
    )
    return status.select("instance", "newest.*", "worst").select(
        "instance",
        *POLL_KEY,
        "chain_head",
        "next_block",
        _lag().alias("lag_blocks"),
        metrics.lag_severity(_lag()).alias("severity"),
        col("worst").alias("max_lag_blocks"),
    )


def compute_sliding_event_rate(polls: DataFrame) -> DataFrame:
    """Count polls, failures and events per instance in 60s windows that slide every 15s."""
    sliding_window = window("ts", "60 seconds", "15 seconds")
    failed = isnotnull("error").alias("failed")
    return (
        deduplicate_within_batches(
            polls.select(*POLL_KEY, "instance", "events_seen", failed)
        )
        .dropDuplicates(POLL_KEY)
        .groupBy("instance", sliding_window)
        .agg(
            count("*").alias("poll_count"),
            count_if("failed").alias("failed_polls"),
            coalesce(F.sum("events_seen"), lit(0)).alias("events_per_minute"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
