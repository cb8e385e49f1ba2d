"""Rates, histogram quantiles and gauge values on a regular time grid, with Prometheus semantics.

Samples have a timestamp `ts` and a `value`. Each series is partitioned into time chunks (one hour
by default), and samples near the end of a chunk are replicated into the next. Each chunk then
covers the full lookback of its grid points, so a series of any length is distributed across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    row_number,
    sequence,
    try_divide,
    when,
)

from chaintill.functions import times
from chaintill.functions.numeric import floor_div, is_finite
from chaintill.operators.dedupe import select_distinct

_POINTS_PER_CHUNK = 240
# Relative tolerance for comparing rates, to allow for floating-point rounding in their sums.
_RANK_TOLERANCE = 1e-9
_BOUND_LABEL = r'^le="(\+Inf|\+?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"\z'


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps `origin + point * step_seconds`, for every integer `point`."""

    step_seconds: int = 15
    origin: datetime = times.EPOCH

    def time(self) -> Column:
        return times.after(self.origin, col("point") * self.step_seconds).alias("ts")

    def point_until(self, micros: Column) -> Column:
        """Return the last grid point that is at most `micros` after the origin."""
        return floor_div(micros, self.step_seconds * times.MICROS)


def _point_range(first: Column, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive, or an empty array if `first > last`."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def _assign_time_chunks(
    samples: DataFrame,
    group_keys: Sequence[str],
    subkeys: Sequence[str],
    window_seconds: int,
    grid: TimeGrid,
) -> DataFrame:
    """Replicate each finite sample into every time chunk (`stretch`) whose windows include it.

    `group_keys` and `subkeys` together identify a series, and series in the same group are
    co-partitioned. `at` is the sample's offset from the grid origin in microseconds. `enter` and
    `leave` are the chunk's first and last grid points whose lookback window contains the sample.
    """
    offset = times.micros_between(
        times.timestamp_literal(grid.origin), col("ts")
    ).alias("at")
    with_point_range = select_distinct(
        samples.filter(is_finite("value")), *group_keys, *subkeys, offset, "value"
    ).withColumns(
        {
            "enter": grid.point_until(col("at") - 1) + 1,
            "leave": grid.point_until(col("at") + window_seconds * times.MICROS),
        }
    )
    chunk_ids = _point_range(
        *[floor_div(col(name), _POINTS_PER_CHUNK) for name in ("enter", "leave")]
    )
    chunk_start = col("stretch") * _POINTS_PER_CHUNK
    return (
        with_point_range.withColumn("stretch", explode(chunk_ids))
        .withColumn("enter", greatest("enter", chunk_start))
        .withColumn("leave", least("leave", chunk_start + _POINTS_PER_CHUNK - 1))
        .repartition(*group_keys, "stretch")
    )


def _select_boundary_and_reset_samples(
    samples: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Emit the first and last sample in the window of each `point`, with their row `number`.

    A sample that follows a counter reset is emitted for every window that contains it. `lost`
    holds the pre-reset value if the previous sample is in the same window, and 0 otherwise.
    """
    by_time = Window.partitionBy(*partition_keys).orderBy("at")
    first_point = col("enter")
    last_point = col("leave")
    with_adjacent = samples.withColumns(
        {
            "previous": lag("value").over(by_time),
            "previous_leave": lag(last_point).over(by_time),
            "next_enter": lead(first_point).over(by_time),
            "number": row_number().over(by_time),
        }
    )
    # A sample is first in the windows that exclude the previous sample, and last in the windows
    # that exclude the next sample.
    points_as_first = _point_range(
        greatest(first_point, col("previous_leave") + 1), last_point
    )
    points_as_last = _point_range(first_point, least(last_point, col("next_enter") - 1))
    is_reset = col("previous") > col("value")
    points = when(is_reset, _point_range(first_point, last_point)).otherwise(
        concat(points_as_first, points_as_last)
    )
    correction = when(
        is_reset & (col("point") <= col("previous_leave")), col("previous")
    )
    return with_adjacent.withColumn("point", explode(points)).withColumn(
        "lost", correction.otherwise(0)
    )


def _compute_window_increases(
    samples: DataFrame,
    group_keys: Sequence[str],
    subkeys: Sequence[str],
    window_seconds: int,
    grid: TimeGrid,
) -> DataFrame:
    """Compute each counter's extrapolated `increase` over the window ending at each grid point.

    Only a window's first and last samples and its counter resets are needed, so a point usually
    requires two rows regardless of how many samples its window contains.
    """
    partition_keys = [*group_keys, *subkeys, "stretch"]
    first = min_by("value", "at")
    last = max_by("value", "at")
    windows = (
        _select_boundary_and_reset_samples(
            _assign_time_chunks(samples, group_keys, subkeys, window_seconds, grid),
            partition_keys,
        )
        .groupBy(*partition_keys, "point")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            first.alias("first"),
            (F.max("number") - F.min("number")).alias("spacings"),
            (last - first + F.sum("lost")).alias("seen"),
        )
    )
    end = col("point") * (grid.step_seconds * times.MICROS)
    increase = _extrapolated_increase(end - window_seconds * times.MICROS, end)
    return windows.filter("spacings > 0").select(
        *partition_keys, "point", increase.alias("increase")
    )


def _extrapolated_increase(start: Column, end: Column) -> Column:
    """Extrapolate the observed increase (`seen`) toward the window boundaries."""
    observed = col("seen")
    first = col("first")
    num_intervals = col("spacings")
    span = (col("last_at") - col("first_at")).cast("double")

    def limit_gap(gap: Column) -> Column:
        """Limit the gap to half a sample interval if the series starts or ends inside it.

        This is assumed when the gap is at least 1.1 times the average sample interval.
        """
        return when(
            gap * num_intervals * 10 >= span * 11, span / num_intervals / 2
        ).otherwise(gap)

    # Never extrapolate a counter back past the time at which it would have been 0.
    time_to_zero = when((observed > 0) & (first >= 0), span * first / observed)
    gaps = limit_gap(least(col("first_at") - start, time_to_zero)) + limit_gap(
        end - col("last_at")
    )
    return observed * (span + gaps) / span


def counter_increase(
    samples: DataFrame,
    series_keys: Sequence[str],
    window_seconds: int,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Compute each counter's reset-adjusted increase over the window ending at each grid time.

    Windows with fewer than two samples produce no row.
    """
    return _compute_window_increases(
        samples, series_keys, [], window_seconds, grid
    ).select(*series_keys, grid.time(), "increase")


def histogram_quantile(
    buckets: DataFrame,
    histogram_keys: Sequence[str],
    quantile: float,
    window_seconds: int,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Estimate each histogram's `quantile` over the window ending at each grid time.

    `buckets` are cumulative counters with `labels` of the form `le="<bound>"`. The quantile is
    interpolated within its bucket. The result is the highest finite bound if the quantile falls in
    the +Inf bucket, and null if there are no observations.
    """
    bound = regexp_extract("labels", _BOUND_LABEL, 1).try_cast("double")
    point_keys = [*histogram_keys, "stretch", "point"]
    counts = (
        _compute_window_increases(
            buckets.filter(bound > 0), histogram_keys, ["labels"], window_seconds, grid
        )
        .withColumn("bound", bound)
        .groupBy(*point_keys, "bound")
        .agg(F.sum("increase").alias("count"))
    )
    return _quantile_from_buckets(counts, point_keys, quantile).select(
        *histogram_keys, grid.time(), "quantile"
    )


def _quantile_from_buckets(
    counts: DataFrame, histogram_keys: Sequence[str], quantile: float
) -> DataFrame:
    """Estimate the `quantile` of each histogram with a +Inf bucket and at least one finite one."""
    by_bound = Window.partitionBy(*histogram_keys).orderBy("bound")
    lower_buckets = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = by_bound.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Extrapolated counts may not be monotonic across buckets, so use the running maximum.
    bucket_stats = counts.withColumns(
        {
            "floor": lag("bound", default=0.0).over(by_bound),
            "below": coalesce(F.max("count").over(lower_buckets), lit(0.0)),
            "rank": F.max("count").over(all_buckets) * quantile,
        }
    )
    upper, lower, count, count_below, rank = map(
        col, ("bound", "floor", "count", "below", "rank")
    )
    finite_bound = when(upper < math.inf, upper)
    candidate_bound = when(count >= rank - F.abs(rank) * _RANK_TOLERANCE, finite_bound)
    interpolated = lower + (upper - lower) * try_divide(
        rank - count_below, count - count_below
    )
    estimate = when(
        F.max(rank) != 0,
        coalesce(min_by(interpolated, candidate_bound), F.max(finite_bound)),
    )
    is_complete = (F.max(upper) == math.inf) & (F.min(upper) < math.inf)
    return (
        bucket_stats.groupBy(*histogram_keys)
        .agg(estimate.alias("quantile"), is_complete.alias("complete"))
        .filter("complete")
    )


def resample_gauges(
    samples: DataFrame,
    group_keys: Sequence[str],
    max_age_seconds: int,
    grid: TimeGrid = TimeGrid(),
    **metrics: str
) -> DataFrame:
    """Forward-fill gauges onto the grid for up to `max_age_seconds`, one column per named metric.

    Grid times at which no metric in the group has a value produce no row.
    """
    by_time = Window.partitionBy(*group_keys, "stretch", "metric").orderBy("at")
    fill_points = _point_range(
        col("enter"), least("leave", lead("enter").over(by_time) - 1)
    )
    gauge_samples = samples.filter(col("metric").isin(*metrics.values()))
    return (
        _assign_time_chunks(
            gauge_samples, group_keys, ["metric"], max_age_seconds, grid
        )
        .withColumn("holds", fill_points)
        .withColumn("point", explode("holds"))
        .groupBy(*group_keys, "stretch", "point")
        .agg(*[metric_value(metric).alias(name) for name, metric in metrics.items()])
        .select(*group_keys, grid.time(), *metrics)
    )


def metric_value(metric: str) -> Column:
    """Return an aggregate that extracts a metric's value, assuming at most one sample per group."""
    return F.max(when(col("metric") == metric, col("value")))
