"""Model backtests: train on data before a cutoff and compare with actual outcomes after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintill.jobs import learning
from chaintill.sources.tables import read_table, read_tables
from chaintill.storage import Scratch


def _model_folder(spark: SparkSession) -> str:
    return Scratch(spark, "model").path


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each buyer to a segment, from 0 (lightest buyers) to 3 (heaviest)."""
    purchases = read_table(spark, folder, "purchases")
    return learning.segment_buyers(
        purchases, cutoff=None, output_folder=_model_folder(spark)
    )


def repeat_buyer_model(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Return each buyer's repurchase probability and outcome for the two weeks after the cutoff."""
    purchases = read_table(spark, folder, "purchases")
    return learning.score_repeat_buyers(purchases, cutoff, _model_folder(spark))


def hourly_demand_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 4, 7)
) -> DataFrame:
    """Return forecast and actual hourly purchases for the week starting at the cutoff."""
    purchases = read_table(spark, folder, "purchases")
    return learning.forecast_demand(purchases, cutoff, _model_folder(spark))


def write_time_model(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 5, 11)
) -> DataFrame:
    """Return predicted and actual write latency for each successful poll from the cutoff onward."""
    polls = read_table(spark, folder, "indexer_polls")
    return learning.predict_write_times(polls, cutoff, _model_folder(spark))


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Recommend three ranked catalog products that each buyer had not purchased by the cutoff."""
    purchases, products = read_tables(spark, folder, "purchases", "products")
    return learning.recommend_products(
        purchases, products, cutoff, _model_folder(spark)
    )
