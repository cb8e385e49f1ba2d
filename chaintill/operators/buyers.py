"""Buyer analytics: cohort retention, sessionization and active buyer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    when,
)

from chaintill.functions import times
from chaintill.functions.numeric import floor_div
from chaintill.operators.reports import sale_date

SESSION_GAP_SECONDS = 1800
# 2^14 registers give a standard error of 0.8% in a sketch of about 8 KB.
SKETCH_BITS = 14


def buyer_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for buyer cohorts, defined by week of first purchase.

    Purchases are pre-aggregated per buyer and week to keep the window partitions small.
    """
    week = times.week_of(col("event_timestamp")).alias("week")
    weekly = purchases.groupBy("buyer_address", week).agg(
        F.sum("price_wei").alias("spent")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohorts = (
        weekly.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("buyer_address"))
        )
        .groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_buyers"), F.sum("spent").alias("revenue_wei"))
    )
    # Every buyer is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "revenue_wei",
        (col("active_buyers") / cohort_size).alias("retention"),
    )


def buyer_sessions(
    purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each buyer's purchases into sessions, splitting on gaps longer than `gap_seconds`.

    Purchases in the same `gap_seconds` time bucket always share a session, so they are
    pre-aggregated per bucket and product. This bounds each buyer's window partition by the
    number of buckets and products, regardless of purchase volume.
    """
    gap_micros = gap_seconds * times.MICROS
    time_bucket = floor_div(times.epoch_micros(col("event_timestamp")), gap_micros)
    bucket_totals = purchases.groupBy("buyer_address", time_bucket, "product_id").agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        count("*").alias("purchases"),
        F.sum("price_wei").alias("spent"),
    )
    buyer_window = Window.partitionBy("buyer_address").orderBy("first", "product_id")
    prev_end = F.max("last").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = (
        times.micros_between(prev_end, col("first")) <= gap_micros
    ).eqNullSafe(True)
    session_start = F.max("opening").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucket_totals.withColumn("opening", when(~same_session, col("first")))
        .withColumn("session_start", session_start)
        .groupBy("buyer_address", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("purchases").alias("purchase_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("spent").alias("spent_wei"),
        )
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and a HyperLogLog sketch of buyers for each day."""
    return purchases.groupBy(sale_date()).agg(
        count("*").alias("purchase_count"),
        hll_sketch_agg("buyer_address", SKETCH_BITS).alias("buyers"),
    )


def active_buyers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct buyers from sketches, per day and over a trailing window of `days` days."""
    window_end = explode(sequence("sale_date", date_add("sale_date", days - 1)))
    trailing_counts = (
        sketches.select(window_end.alias("sale_date"), "buyers")
        .groupBy("sale_date")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("trailing_buyers"))
    )
    daily = hll_sketch_estimate("buyers").alias("daily_buyers")
    return sketches.select("sale_date", "purchase_count", daily).join(
        trailing_counts, "sale_date"
    )
