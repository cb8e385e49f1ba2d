"""Forecast hourly purchases as a recent level multiplied by daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    max_by,
    sqrt,
    try_divide,
    weekday,
    when,
)

from chaintill.functions import times
from chaintill.operators.reports import sale_hour

WEEK_HOURS = 168
_HOUR = timedelta(hours=1)
_SLOT_KEY = ["weekday", "hour_of_day"]


def hourly_counts(purchases: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count `purchases` per `hour` in [`start`, `end`), including hours with no purchases."""
    hours = purchases.sparkSession.range((end - start) // _HOUR).select(
        times.after(start, col("id") * _HOUR.seconds).alias("hour")
    )
    ts = col("event_timestamp")
    in_range = purchases.filter(
        (ts >= times.timestamp_literal(start)) & (ts < times.timestamp_literal(end))
    )
    return hours.join(in_range.groupBy(sale_hour()).count(), "hour", "left").select(
        "hour",
        weekday(times.to_date(col("hour"))).alias("weekday"),
        hour("hour").alias("hour_of_day"),
        coalesce("count", lit(0)).alias("purchases"),
    )


def fit(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the `expected` purchases for each hour of the week from history before `cutoff`.

    Daily and weekly seasonality are fitted separately, which needs far less history than 168
    independent means. The level comes from the last week so that the forecast reflects growth.
    `flat` is the baseline forecast: the mean over all history.
    """
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError("The cutoff must be on the hour")
    history = purchases.filter(col("event_timestamp") < times.timestamp_literal(cutoff))
    first_hour = (
        history.agg(times.hour_of(F.min("event_timestamp"))).first()[0] or cutoff
    )
    week_ago = cutoff - WEEK_HOURS * _HOUR
    observed_purchases = when(
        col("hour") >= times.timestamp_literal(first_hour), col("purchases")
    )
    slots = (
        hourly_counts(history, min(first_hour, week_ago), cutoff)
        .groupBy(*_SLOT_KEY)
        .agg(
            F.sum(observed_purchases).alias("purchases"),
            count(observed_purchases).alias("hours"),
            max_by(observed_purchases, "hour").alias("last_week"),
        )
    )

    def hourly_mean(*partition_cols: str) -> Column:
        """Return mean hourly purchases per window partition. The input has only 168 rows."""
        window = Window.partitionBy(*partition_cols)
        return try_divide(F.sum("purchases").over(window), F.sum("hours").over(window))

    expected = avg("last_week").over(Window.partitionBy())
    for season_col in _SLOT_KEY:
        expected *= coalesce(
            try_divide(hourly_mean(season_col), hourly_mean()), lit(1.0)
        )
    model = slots.select(
        *_SLOT_KEY, expected.alias("expected"), hourly_mean().alias("flat")
    )
    return model.fillna(0.0)


def forecast(
    purchases: DataFrame, model: DataFrame, start: datetime, hours: int = WEEK_HOURS
) -> DataFrame:
    """Return forecast and actual purchases for each hour from `start`."""
    actual = hourly_counts(purchases, start, start + hours * _HOUR)
    return actual.join(model, _SLOT_KEY).select(
        "hour",
        col("purchases").alias("actual_purchases"),
        col("expected").alias("forecast_purchases"),
        col("flat").alias("flat_forecast"),
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the flat baseline."""

    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_purchases")) ** 2))

    return forecasts.agg(
        rmse("forecast_purchases").alias("rmse"),
        rmse("flat_forecast").alias("flat_rmse"),
    )
