"""Sales analytics for catalog products: top buyers, revenue trends and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    lead,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from chaintill.functions.baskets import count_together
from chaintill.functions.money import wei
from chaintill.operators.reports import sale_date, with_product_name


def filter_listed_products(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products, "product_id", "left_semi")


def get_top_buyers(
    purchases: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each product's top buyers by spend with their revenue share, breaking ties by address.

    Spark optimizes the rank filter into a per-task top-k, which avoids sorting all of a product's
    buyers in one task. For the same reason, product totals use a join rather than a window.
    """
    total_wei = F.sum("price_wei")
    spend = purchases.groupBy("product_id", "buyer_address").agg(
        total_wei.alias("spent_wei")
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("spent_wei"), "buyer_address"
    )
    ranked = spend.withColumn("buyer_rank", row_number().over(rank_window))
    totals = purchases.groupBy("product_id").agg(total_wei.alias("revenue"))
    share = try_divide(col("spent_wei").cast("double"), col("revenue").cast("double"))
    return (
        ranked.filter(col("buyer_rank") <= top_n)
        .join(with_product_name(totals, products), "product_id")
        .select(
            "product_id",
            "buyer_rank",
            "product_name",
            "buyer_address",
            "spent_wei",
            "revenue",
        )
        .withColumn("revenue_share", share)
        .drop("revenue")
    )


def compute_revenue_trend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily, 7-day and cumulative revenue per product, zero-filling days between sales."""
    daily = purchases.groupBy("product_id", sale_date()).agg(
        F.sum("price_wei").alias("revenue")
    )
    by_day = Window.partitionBy("product_id").orderBy("sale_date")
    fill_end = coalesce(date_sub(lead("sale_date").over(by_day), 1), "sale_date")
    gap_filled = (
        filter_listed_products(daily, products)
        .withColumn("days", sequence("sale_date", fill_end))
        .select(
            "product_id",
            "revenue",
            posexplode("days").alias("days_since_sale", "sale_date"),
        )
    )
    revenue = when(col("days_since_sale") == 0, col("revenue")).otherwise(wei(0))
    cumulative_frame = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return gap_filled.select(
        "product_id",
        "sale_date",
        revenue.alias("revenue_wei"),
        F.sum(revenue).over(by_day.rowsBetween(-6, 0)).alias("trailing_7d_wei"),
        F.sum(revenue).over(cumulative_frame).alias("cumulative_wei"),
    )


def baskets(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each buyer's distinct catalog products. Basket size is bounded by catalog size."""
    buyer_products = filter_listed_products(purchases, products).select(
        "buyer_address", "product_id"
    )
    return buyer_products.groupBy("buyer_address").agg(
        collect_set("product_id").alias("basket")
    )


def shared_buyers(buyer_baskets: DataFrame) -> DataFrame:
    """Count the baskets containing both `product_a` and `product_b`, for pairs with a <= b.

    Each task counts co-occurrences by multiplying 0/1 matrices, which avoids exploding baskets
    into pairs.
    """
    partial = buyer_baskets.select("basket").mapInArrow(
        count_together, "product_a bigint, product_b bigint, baskets bigint"
    )
    return partial.groupBy("product_a", "product_b").agg(
        F.sum("baskets").alias("shared_buyers")
    )


def find_product_pairs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Find product pairs with shared buyers. A `lift` above 1 means above-chance co-occurrence."""
    buyer_baskets = baskets(purchases, products)
    pair_counts = shared_buyers(buyer_baskets)
    buyer_counts = pair_counts.filter("product_a = product_b").select(
        "product_a", "shared_buyers"
    )
    total_buyers = buyer_baskets.agg(count("*").cast("double")).scalar()
    expected_count = col("buyers_a").cast("double") * col("buyers_b") / total_buyers
    return (
        pair_counts.filter("product_a < product_b")
        .join(buyer_counts.toDF("product_a", "buyers_a"), "product_a")
        .join(buyer_counts.toDF("product_b", "buyers_b"), "product_b")
        .select("product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b")
        .withColumn("lift", col("shared_buyers") / expected_count)
    )
