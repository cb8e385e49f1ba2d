"""Training jobs that publish a `model` and its `evaluation` on holdout data."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintill.functions.times import timestamp_literal
from chaintill.models import (
    demand,
    recommendations,
    repeat_buyers,
    segments,
    write_time,
)
from chaintill.operators.products import baskets
from chaintill.operators.reports import buyer_activity
from chaintill.session import run_concurrently
from chaintill.sources.tables import read_tables
from chaintill.sources.published import PublishedTable
from chaintill.storage import Scratch

log = logging.getLogger(__name__)


def _publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    return PublishedTable(df.sparkSession, folder, name).replace(df)


def _report_evaluation(evaluation: DataFrame, folder: str) -> None:
    published = _publish_table(evaluation, folder, "evaluation")
    if log.isEnabledFor(logging.INFO):
        log.info("Evaluated the model in %s: %s", folder, published.first().asDict())


def segment_buyers(
    purchases: DataFrame, cutoff: datetime | None, output_folder: str
) -> DataFrame:
    """Cluster buyers into four segments, using only purchases before `cutoff` if it is set."""
    if cutoff is not None:
        purchases = purchases.filter(col("event_timestamp") < timestamp_literal(cutoff))
    activity = Scratch(purchases.sparkSession, "segments").keep(
        buyer_activity(purchases)
    )
    model = _publish_table(segments.fit(activity), output_folder, "model")
    return segments.assign_segments(activity, model).select(
        "buyer_address", "purchase_count", "segment"
    )


def score_repeat_buyers(
    purchases: DataFrame, cutoff: datetime, output_folder: str
) -> DataFrame:
    """Predict the two-week repeat purchase probability for each buyer known at `cutoff`."""
    model = _publish_table(repeat_buyers.fit(purchases, cutoff), output_folder, "model")
    features = repeat_buyers.build_buyer_features(purchases, cutoff)
    scores = _publish_table(
        repeat_buyers.score(features, model), output_folder, "scores"
    )
    _report_evaluation(repeat_buyers.evaluate(scores), output_folder)
    return scores


def forecast_demand(
    purchases: DataFrame, cutoff: datetime, output_folder: str
) -> DataFrame:
    """Forecast hourly purchase counts for the week starting at `cutoff`."""
    model = _publish_table(demand.fit(purchases, cutoff), output_folder, "model")
    forecast = _publish_table(
        demand.forecast(purchases, model, cutoff), output_folder, "forecast"
    )
    _report_evaluation(demand.evaluate(forecast), output_folder)
    return forecast.drop("flat_forecast")


def predict_write_times(
    polls: DataFrame, cutoff: datetime, output_folder: str
) -> DataFrame:
    """Train on polls before `cutoff` and predict write latency for the remaining polls."""
    writes = write_time.successful_writes(polls)
    before_cutoff = col("ts") < timestamp_literal(cutoff)
    model = _publish_table(
        write_time.fit(writes.filter(before_cutoff)), output_folder, "model"
    )
    predictions = write_time.predict(writes.filter(~before_cutoff), model)
    _report_evaluation(write_time.evaluate(predictions, model), output_folder)
    return predictions


def recommend_products(
    purchases: DataFrame, products: DataFrame, cutoff: datetime, output_folder: str
) -> DataFrame:
    """Recommend three new products to each buyer based on their purchases before `cutoff`."""
    spark = purchases.sparkSession
    before_cutoff = col("event_timestamp") < timestamp_literal(cutoff)
    with Scratch(spark, "recommendations") as scratch:
        history = scratch.keep(baskets(purchases.filter(before_cutoff), products))

        def fit_and_recommend() -> DataFrame:
            model = _publish_table(recommendations.fit(history), output_folder, "model")
            suggestions = recommendations.suggest(history, model, products)
            return _publish_table(suggestions, output_folder, "suggestions")

        suggestions, baseline, holdout = run_concurrently(
            spark,
            fit_and_recommend,
            lambda: scratch.keep(recommendations.suggest_popular(history, products)),
            lambda: scratch.keep(baskets(purchases.filter(~before_cutoff), products)),
        )
        hit_rates = recommendations.evaluate(
            history, holdout, model=suggestions, popular=baseline
        )
        _report_evaluation(hit_rates, output_folder)
    return suggestions


# Maps each model name to its training job and input tables.
MODELS = {
    "segments": (segment_buyers, ["purchases"]),
    "repeat-buyers": (score_repeat_buyers, ["purchases"]),
    "demand": (forecast_demand, ["purchases"]),
    "write-time": (predict_write_times, ["indexer_polls"]),
    "recommendations": (recommend_products, ["purchases", "products"]),
}


def train(
    spark: SparkSession,
    model: str,
    input_folder: str,
    output_folder: str,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Train and save one model, and return its predictions.

    Rows before `cutoff` are used for training and the rest for evaluation. `cutoff` defaults to
    the start of the current UTC hour.
    """
    job, table_names = MODELS[model]
    current_hour = datetime.now(UTC).replace(
        minute=0, second=0, microsecond=0, tzinfo=None
    )
    return job(
        *read_tables(spark, input_folder, *table_names),
        cutoff or current_hour,
        output_folder
    )
