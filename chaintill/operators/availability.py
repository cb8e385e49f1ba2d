"""Scrape availability metrics for nodes and indexers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    size,
    when,
)

from chaintill.functions import times
from chaintill.functions.numeric import floor_div
from chaintill.operators.ordered import LastNonNull, Ordering

SCRAPE_INTERVAL_SECONDS = 15
STALE_SECONDS = 300


def scrape_states(parsed_scrapes: DataFrame) -> DataFrame:
    """Flag each parsed scrape as `is_up` if it has a response body with no malformed lines."""
    is_up = size("malformed").eqNullSafe(0)
    return parsed_scrapes.select("target", "ts", "job", is_up.alias("is_up"))


def target_availability(
    states: DataFrame, now: datetime, interval_seconds: float = SCRAPE_INTERVAL_SECONDS
) -> DataFrame:
    """Summarize each target's scrape counts, availability and longest outage as of `now`.

    Gaps between scrapes are rounded to the nearest whole number of intervals. A target is `stale`
    if it hasn't been scraped for five minutes. Otherwise its latest scrape determines whether it
    is `up` or `down`.
    """
    interval_micros = round(interval_seconds * times.MICROS)
    end = times.timestamp_literal(now)
    if interval_micros < 1:
        raise ValueError("The scrape interval must be positive")
    ts = col("ts")
    states = states.filter(col("ts") <= end)
    up_ts = when(col("is_up"), ts)

    def count_missed(start: Column, stop: Column) -> Column:
        intervals = floor_div(
            2 * times.micros_between(start, stop) + interval_micros, 2 * interval_micros
        )
        return greatest(intervals - 1, lit(0))

    lag_specs = {
        "previous": LastNonNull(ts, before=True),
        "previous_up": LastNonNull(up_ts, before=True),
    }
    states_with_lags = Ordering.fit(states, ["target"], ["ts"]).running(
        states, lag_specs
    )
    total_missed = F.sum(count_missed(col("previous"), ts)) + count_missed(
        F.max(ts), end
    )
    longest_outage = greatest(
        times.micros_between(F.min(ts), F.min(up_ts)),
        F.max(times.micros_between(col("previous_up"), up_ts)),
        times.micros_between(coalesce(F.max(up_ts), F.min(ts)), end),
    )
    status = (
        when(
            times.micros_between(F.max(ts), end) > STALE_SECONDS * times.MICROS, "stale"
        )
        .when(max_by("is_up", ts), "up")
        .otherwise("down")
    )
    return states_with_lags.groupBy("target").agg(
        max_by("job", ts).alias("job"),
        count("*").alias("scrape_count"),
        count_if(~col("is_up")).alias("failed_scrapes"),
        total_missed.alias("missed_scrapes"),
        (count(up_ts) / (count("*") + total_missed)).alias("availability"),
        F.max(up_ts).alias("last_up"),
        (longest_outage / times.MICROS).alias("longest_silence_seconds"),
        status.alias("status"),
    )
