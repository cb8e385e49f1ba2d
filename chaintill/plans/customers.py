"""Buyer behaviour and product affinity queries over the stored purchases."""

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators import buyers, products
from chaintill.sources.tables import read_table, read_tables
from chaintill.sources.published import publish
from chaintill.storage import Scratch


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention and revenue for buyer cohorts defined by first purchase week."""
    return buyers.buyer_cohorts(read_table(spark, folder, "purchases"))


def buyer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each buyer's purchases with a 30-minute inactivity gap."""
    return buyers.buyer_sessions(read_table(spark, folder, "purchases"))


def active_buyers(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate daily and trailing 7-day distinct buyers."""
    sketches = buyers.daily_buyer_sketches(read_table(spark, folder, "purchases"))
    published = publish(
        output_folder or Scratch(spark, "sketches").path, buyer_sketches=sketches
    )
    buyer_counts = buyers.active_buyers(published["buyer_sketches"], days=7)
    return buyer_counts.withColumnRenamed("trailing_buyers", "weekly_buyers")


def top_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog product's top three buyers by spend, with their revenue share."""
    return products.get_top_buyers(*read_tables(spark, folder, "purchases", "products"))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of catalog products purchased by the same buyers and compute their lift."""
    return products.find_product_pairs(
        *read_tables(spark, folder, "purchases", "products")
    )


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, trailing 7-day and cumulative revenue for each catalog product."""
    return products.compute_revenue_trend(
        *read_tables(spark, folder, "purchases", "products")
    )
