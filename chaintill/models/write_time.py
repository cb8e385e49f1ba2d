"""Model batch write duration as a fixed cost plus a cost per event."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, log

from chaintill.functions.numeric import is_finite
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.polls import POLL_KEY

_IRLS_ITERATIONS = 6
# Residuals below one nanosecond are rounding noise.
_MIN_RESIDUAL = 1e-9


def successful_writes(polls: DataFrame) -> DataFrame:
    """Return the event count and write duration of each poll that wrote events without an error."""
    is_successful = (
        col("error").isNull() & (col("events_seen") > 0) & is_finite("write_seconds")
    )
    return select_distinct(
        polls.filter(is_successful), *POLL_KEY, "events_seen", "write_seconds"
    )


def _linear_prediction(intercept: float, slope: float) -> Column:
    return intercept + slope * col("events_seen")


def _fit_reweighted_line(
    writes: DataFrame, intercept: float, slope: float
) -> tuple[float, float]:
    """Run one IRLS iteration, downweighting writes with large residuals from the previous fit."""
    seconds = col("write_seconds")
    events = col("events_seen").cast("double")
    residual = greatest(
        F.abs(seconds - _linear_prediction(intercept, slope)), lit(_MIN_RESIDUAL)
    )
    residual_scale = writes.agg(exp(avg(log(residual)))).scalar()
    weighted = writes.withColumn("weight", 1 / greatest(residual, residual_scale))
    terms = (events, seconds, events * events, events * seconds)
    means = weighted.agg(
        *[F.sum(col("weight") * term) / F.sum("weight") for term in terms]
    )
    mean_events, mean_seconds, mean_square, mean_product = means.first()
    variance = mean_square - mean_events**2
    # If all batches are the same size, the fixed and per-event costs cannot be estimated separately.
    has_variance = variance > 1e-12 * mean_square
    slope = (
        (mean_product - mean_events * mean_seconds) / variance if has_variance else 0.0
    )
    return mean_seconds - slope * mean_events, slope


def fit(writes: DataFrame) -> DataFrame:
    """Return one row with `fixed_seconds`, `seconds_per_event` and the unweighted `mean_seconds`.

    The model is used to detect slow writes, so it must be robust to outliers. It is fitted to all
    writes using Huber loss, which caps the influence of large residuals.
    """
    writes = writes.select("events_seen", "write_seconds").persist()
    coefficients = (0.0, 0.0)
    try:
        mean = writes.agg(avg("write_seconds")).first()[0]
        for _ in range(0 if mean is None else _IRLS_ITERATIONS):
            coefficients = _fit_reweighted_line(writes, *coefficients)
    finally:
        writes.unpersist()
    model = {
        "fixed_seconds": coefficients[0],
        "seconds_per_event": coefficients[1],
        "mean_seconds": mean or 0.0,
    }
    # Round off floating-point noise caused by nondeterministic task completion order.
    columns = [lit(float(f"{value:.8g}")).alias(name) for name, value in model.items()]
    return writes.sparkSession.range(1).select(*columns)


def predict(writes: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to each write, based only on its event count."""
    intercept, slope, _ = model.first()
    seconds = least(
        greatest(_linear_prediction(intercept, slope), lit(0.0)),
        lit(sys.float_info.max),
    )
    return writes.withColumn("predicted_seconds", seconds)


def evaluate(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and of the training-mean baseline."""
    seconds = col("write_seconds")
    return predictions.withColumn("mean", model.select("mean_seconds").scalar()).agg(
        avg(F.abs(seconds - col("predicted_seconds"))).alias("mae"),
        avg(F.abs(seconds - col("mean"))).alias("flat_mae"),
    )
