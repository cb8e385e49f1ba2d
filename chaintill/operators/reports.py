"""Sales reports. Revenue is gross: `price_wei` is the full amount sent, before any refund."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    every,
    lit,
    max_by,
    when,
)

from chaintill.functions import times
from chaintill.functions.money import wei_to_eth

RECENT_PURCHASES_LIMIT = 10
LATEST_HOURS_LIMIT = 24


def _sales_aggregates(
    count_col: str, items_col: str, revenue_prefix: str
) -> list[Column]:
    return [
        F.count("*").alias(count_col),
        F.sum("quantity").alias(items_col),
        F.sum("price_wei").alias(f"{revenue_prefix}_wei"),
        wei_to_eth(F.sum("price_wei")).alias(f"{revenue_prefix}_eth"),
    ]


def sale_date() -> Column:
    return times.to_date(col("event_timestamp")).alias("sale_date")


def sale_hour() -> Column:
    return times.hour_of(col("event_timestamp")).alias("hour")


def with_product_name(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_name`, dropping rows whose product is not in the catalog."""
    names = products.select("product_id", col("name").alias("product_name"))
    return rows.join(names, "product_id")


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, items and revenue for each UTC day with sales."""
    totals = _sales_aggregates(
        "total_transactions", "total_items_sold", "total_revenue"
    )
    return purchases.groupBy(sale_date()).agg(*totals)


def hourly_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, items and revenue for each clock hour with sales."""
    totals = _sales_aggregates("transactions", "items_sold", "revenue")
    return purchases.groupBy(sale_hour()).agg(*totals).drop("revenue_wei")


def buyer_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, items, spend, and first and last purchase time per buyer."""
    return purchases.groupBy("buyer_address").agg(
        *_sales_aggregates("purchase_count", "total_items", "total_spent"),
        F.min("event_timestamp").alias("first_purchase"),
        F.max("event_timestamp").alias("last_purchase"),
    )


def product_performance(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases, items, revenue and mean quantity for each catalog product with sales.

    Names are joined after aggregation, so a best-selling product can't skew the join.
    """
    totals = purchases.groupBy("product_id").agg(
        *_sales_aggregates("purchase_count", "total_quantity", "total_revenue"),
        (F.sum("quantity") / F.count("*")).alias("avg_quantity_per_purchase"),
    )
    enriched = with_product_name(totals, products)
    return enriched.select("product_id", "product_name", *totals.columns[1:])


@dataclass(frozen=True)
class Report:
    """Definition of a standard report, shared by batch jobs, streams and SQL views."""

    name: str
    key: str
    # Column names for the purchase count, item count and revenue in ETH.
    totals: tuple[str, str, str]
    # Primary sort column, in descending order.
    leading: str
    build: Callable[..., DataFrame]
    needs_catalog: bool = False

    def rows(
        self, purchases: DataFrame, products: DataFrame | None = None
    ) -> DataFrame:
        """Build the unsorted report from batch or streaming purchases."""
        return (
            self.build(purchases, products)
            if self.needs_catalog
            else self.build(purchases)
        )

    def listed(
        self, purchases: DataFrame, products: DataFrame | None = None
    ) -> DataFrame:
        """Build the report sorted by `leading` descending, breaking ties by `key`."""
        return self.rows(purchases, products).orderBy(desc(self.leading), self.key)


DAILY_SALES = Report(
    name="daily_sales",
    key="sale_date",
    totals=("total_transactions", "total_items_sold", "total_revenue_eth"),
    leading="sale_date",
    build=daily_sales,
)
PRODUCT_PERFORMANCE = Report(
    name="product_performance",
    key="product_id",
    totals=("purchase_count", "total_quantity", "total_revenue_eth"),
    leading="total_revenue_wei",
    build=product_performance,
    needs_catalog=True,
)
BUYER_ACTIVITY = Report(
    name="buyer_activity",
    key="buyer_address",
    totals=("purchase_count", "total_items", "total_spent_eth"),
    leading="total_spent_wei",
    build=buyer_activity,
)
HOURLY_ACTIVITY = Report(
    name="hourly_activity",
    key="hour",
    totals=("transactions", "items_sold", "revenue_eth"),
    leading="hour",
    build=hourly_activity,
)
REPORTS: Mapping[str, Report] = {
    report.name: report
    for report in (DAILY_SALES, PRODUCT_PERFORMANCE, BUYER_ACTIVITY, HOURLY_ACTIVITY)
}


def merge_report(
    report: Report, existing: DataFrame, increment: DataFrame
) -> DataFrame:
    """Return the rows to upsert when merging a report of new purchases into an existing report.

    `outcome` marks each row as inserted or updated.
    """
    count_col, items_col, _ = report.totals
    non_additive_aggs = {
        "product_name": max_by("product_name", "is_new"),
        "first_purchase": F.min("first_purchase"),
        "last_purchase": F.max("last_purchase"),
        "avg_quantity_per_purchase": F.sum(items_col) / F.sum(count_col),
    }
    value_cols = [name for name in increment.columns if name != report.key]
    matched = existing.select(*increment.columns).join(
        increment, report.key, "left_semi"
    )
    combined = increment.withColumn("is_new", lit(True)).unionByName(
        matched.withColumn("is_new", lit(False))
    )
    return combined.groupBy(report.key).agg(
        *[non_additive_aggs.get(name, F.sum(name)).alias(name) for name in value_cols],
        when(every("is_new"), "inserted").otherwise("updated").alias("outcome"),
    )


def control_totals(report: Report, rows: DataFrame) -> DataFrame:
    """Return one row with a report's row count and total purchases, items and revenue."""
    names = ("purchase_count", "item_count", "revenue_eth")
    sums = [
        coalesce(F.sum(column), lit(0)).alias(name)
        for column, name in zip(report.totals, names)
    ]
    return rows.agg(
        lit(report.name).alias("report"), F.count("*").alias("row_count"), *sums
    )


def compute_revenue_by_product(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue by product name (not ID), highest revenue first."""
    return (
        product_performance(purchases, products)
        .groupBy(col("product_name").alias("name"))
        .agg(
            F.sum("purchase_count").alias("purchases"),
            wei_to_eth(F.sum("total_revenue_wei")).alias("total_eth"),
        )
        .orderBy(desc("total_eth"), "name")
    )


def compute_store_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers, items and revenue per `contract_address` and catalog product."""
    count, *amounts = _sales_aggregates(
        "purchase_count", "total_quantity", "total_revenue"
    )
    buyer_count = count_distinct("buyer_address").alias("buyer_count")
    totals = purchases.groupBy("contract_address", "product_id").agg(
        count, buyer_count, *amounts
    )
    enriched = with_product_name(totals, products)
    return enriched.select(
        "contract_address", "product_id", "product_name", *totals.columns[2:]
    )


def count_purchases_per_hour(purchases: DataFrame) -> DataFrame:
    """Count purchases for each hour with sales, newest first."""
    counts = purchases.groupBy(sale_hour()).agg(F.count("*").alias("tx_count"))
    return counts.orderBy(desc("hour"))


def get_latest_hours(
    purchases: DataFrame, hours: int = LATEST_HOURS_LIMIT
) -> DataFrame:
    """Return the latest hourly counts. Empty hours are skipped, so the span may exceed `hours`."""
    return count_purchases_per_hour(purchases).limit(hours)


def enrich_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Format purchases of catalog products for display, with the product name and price in ETH."""
    return with_product_name(purchases, products).select(
        col("id").alias("purchase_id"),
        col("buyer_address").alias("buyer"),
        col("product_name").alias("product"),
        col("quantity").alias("qty"),
        wei_to_eth(col("price_wei")).alias("price_eth"),
        col("event_timestamp").alias("purchase_time"),
    )


def get_recent_purchases(
    purchases: DataFrame,
    products: DataFrame,
    limit: int | None = RECENT_PURCHASES_LIMIT,
) -> DataFrame:
    """Return the latest purchases of catalog products, breaking ties by descending ID.

    A `limit` of None returns all of them.
    """
    if limit is not None:
        if limit < 0:
            raise ValueError("The limit must not be negative")
        matched = purchases.join(products, "product_id", "left_semi")
        purchases = matched.orderBy(desc("event_timestamp"), desc("id")).limit(limit)
    enriched = enrich_purchases(purchases, products)
    return enriched.orderBy(desc("purchase_time"), desc("purchase_id"))
