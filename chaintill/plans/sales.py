"""Sales reports over stored purchases, using the DataFrame API and Spark SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintill import sql
from chaintill.functions import money
from chaintill.jobs import reporting
from chaintill.operators import reports
from chaintill.sources.tables import read_table, read_tables
from chaintill.storage import Scratch

DAILY_PEAKS = """
    WITH peaks AS (
        SELECT CAST(hour AS DATE) AS sale_date,
               min_by(hour, (-transactions, hour)) AS peak_hour,
               max(transactions) AS peak_transactions
        FROM hourly_activity
        GROUP BY ALL
    ),
    stored AS (
        SELECT CAST(block_timestamp AS DATE) AS sale_date, count(*) AS logs
        FROM raw_logs
        GROUP BY ALL
    )
    SELECT sale_date, total_transactions, peak_hour, peak_transactions,
           coalesce(logs, 0) AS raw_log_count
    FROM daily_sales JOIN peaks USING (sale_date) LEFT JOIN stored USING (sale_date)
"""

RECENT_PURCHASES_BY_LIMIT = """
    SELECT 'default' AS variant, * FROM get_recent_purchases()
    UNION ALL SELECT 'five', * FROM get_recent_purchases(5)
    UNION ALL SELECT 'all', * FROM get_recent_purchases(NULL)
"""


def _read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def _read_purchases_and_products(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "purchases", "products")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase count, items sold and gross revenue by day, newest first."""
    return reports.DAILY_SALES.listed(_read_purchases(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase count, items sold, gross revenue and mean quantity by catalog product.

    Top-performing products are listed first.
    """
    return reports.PRODUCT_PERFORMANCE.listed(
        *_read_purchases_and_products(spark, folder)
    )


def buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase count, items, spend and first and last purchase times by buyer.

    Rows are sorted by total spend, descending.
    """
    return reports.BUYER_ACTIVITY.listed(_read_purchases(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase count, items sold and gross revenue by hour, newest first."""
    return reports.HOURLY_ACTIVITY.listed(_read_purchases(spark, folder))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchase count and gross revenue by product name, highest revenue first."""
    return reports.compute_revenue_by_product(
        *_read_purchases_and_products(spark, folder)
    )


def purchases_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per hour, omitting hours with no purchases."""
    return reports.count_purchases_per_hour(_read_purchases(spark, folder))


def latest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase counts for the 24 most recent non-empty hourly buckets."""
    return reports.get_latest_hours(_read_purchases(spark, folder))


def recent_purchases(
    spark: SparkSession, folder: str, limit: int | None = reports.RECENT_PURCHASES_LIMIT
) -> DataFrame:
    """Return the most recent purchases of catalog products, with product names."""
    return reports.get_recent_purchases(
        *_read_purchases_and_products(spark, folder), limit
    )


def purchases_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchases of catalog products, enriched with product name and price in ETH."""
    return reports.enrich_purchases(*_read_purchases_and_products(spark, folder))


def wei_to_eth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's amount in wei and its exact value in ETH."""
    price_eth = money.wei_to_eth(col("price_wei")).alias("price_eth")
    return _read_purchases(spark, folder).select("id", "price_wei", price_eth)


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's daily and hourly report buckets for drill-down."""
    buckets = [reports.sale_date(), reports.sale_hour()]
    return _read_purchases(spark, folder).select("id", "event_timestamp", *buckets)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write and reconcile the four standard reports and return their control totals."""
    return reporting.publish_reports(spark, folder, Scratch(spark, "reports").path)


def sql_wei_to_eth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's amount in wei and ETH, using the `wei_to_eth` SQL function."""
    sql.register_wei_to_eth(spark)
    statement = (
        "SELECT id, price_wei, wei_to_eth(price_wei) AS price_eth FROM {purchases}"
    )
    return spark.sql(statement, purchases=_read_purchases(spark, folder))


def sql_recent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Call the `get_recent_purchases` SQL function with the default limit, 5 and no limit."""
    sql.register_recent_purchases(*_read_purchases_and_products(spark, folder))
    return spark.sql(RECENT_PURCHASES_BY_LIMIT)


def sql_adhoc(
    spark: SparkSession, folder: str, statement: str = DAILY_PEAKS
) -> DataFrame:
    """Run ad hoc SQL on the tables and report views. The default finds each day's peak hour."""
    return sql.run(spark, folder, statement)
