"""Tests for buyer sessions, cohorts, active buyers and product analytics."""

import random
from datetime import date, timedelta

from chaintill.operators import buyers, products
from chaintill.plans import customers
from chaintill.sources.published import read_published
from tests.builders import (
    ANN,
    BO,
    CY,
    PRODUCTS,
    append_parquet_files,
    at,
    listed,
    purchase,
    table,
    values,
    wallet,
)

DAY = 86_400


def make_purchases_df(spark, *rows: tuple):
    """Build a purchases DataFrame from (buyer, product, amount, seconds) tuples."""
    return table(
        spark, "purchases", [purchase(index, *row) for index, row in enumerate(rows)]
    )


def test_session_ends_when_gap_exceeds_30_minutes(spark):
    events = [(1, 100), (1, 100), (9, 1900), (1, 1901), (3, 3701.000001)]
    df = make_purchases_df(
        spark,
        (BO, 1, 5, 2500),
        *[(ANN, product, 2, seconds) for product, seconds in events],
    )
    assert values(buyers.buyer_sessions(df)) == [
        (ANN, at(100), at(1901), 4, 2, 8),
        (ANN, at(3701.000001), at(3701.000001), 1, 1, 2),
        (BO, at(2500), at(2500), 1, 1, 5),
    ]


def test_cohort_starts_on_monday_of_first_purchase_week(spark):
    week = 7 * DAY
    rows = [
        (ANN, 1, 1, 0),
        (BO, 1, 2, week - 1),
        (ANN, 1, 4, 2 * week),
        (CY, 1, 8, week),
    ]
    assert values(buyers.buyer_cohorts(make_purchases_df(spark, *rows))) == [
        (date(2024, 1, 1), 0, 2, 2, 3, 1.0),
        (date(2024, 1, 1), 2, 2, 1, 4, 0.5),
        (date(2024, 1, 8), 0, 1, 1, 8, 1.0),
    ]


def test_active_buyer_estimates_are_within_five_percent_for_any_window(spark, folder):
    rng = random.Random(9)
    daily_counts = {0: 1, 1: 9000, 2: 40, 5: 4000, 8: 3, 30: 700}
    buyers_by_date = {
        at(day * DAY).date(): [wallet(rng.randrange(12_000)) for _ in range(count)]
        for day, count in daily_counts.items()
    }
    rows = [
        purchase(0, buyer, seconds=day * DAY)
        for day, daily_buyers in zip(daily_counts, buyers_by_date.values())
        for buyer in daily_buyers
    ]

    def is_close(estimate: int, end_date: date, days: int) -> bool:
        window = [
            buyers_by_date.get(end_date - timedelta(days=offset), [])
            for offset in range(days)
        ]
        exact = len(set().union(*window))
        return abs(estimate - exact) <= 0.05 * exact

    actual = values(
        customers.active_buyers(
            spark, append_parquet_files(folder, purchases=rows), folder
        )
    )

    assert [row[:2] for row in actual] == list(
        zip(buyers_by_date, daily_counts.values())
    )
    for day, _, daily, weekly in actual:
        assert is_close(daily, day, 1) and is_close(weekly, day, 7)
    monthly_df = buyers.active_buyers(
        read_published(spark, folder, "buyer_sketches"), days=30
    )
    assert all(
        is_close(*row, 30) for row in listed(monthly_df, "trailing_buyers", "sale_date")
    )


def test_top_buyers_break_ties_by_address_and_free_product_has_null_share(spark):
    rows = [
        (CY, 1, 2),
        (BO, 1, 1),
        (BO, 1, 1),
        (ANN, 1, 1),
        (wallet(1), 1, 5),
        (ANN, 7, 0),
    ]
    top_buyers_df = products.get_top_buyers(
        make_purchases_df(spark, *rows), table(spark, "products", PRODUCTS)
    )
    assert values(
        top_buyers_df, "product_id", "buyer_rank", "buyer_address", "revenue_share"
    ) == [
        (1, 1, wallet(1), 0.5),
        (1, 2, CY, 0.2),
        (1, 3, BO, 0.2),
        (7, 1, ANN, None),
    ]


def test_revenue_trend_fills_days_without_sales(spark):
    purchases_df = make_purchases_df(
        spark, (ANN, 1, 5, 0), (ANN, 1, 2, 8 * DAY), (ANN, 9, 1, 0)
    )
    trend = values(
        products.compute_revenue_trend(purchases_df, table(spark, "products", PRODUCTS))
    )
    assert [row[2:] for row in trend] == [
        (5, 5, 5),
        *[(0, 5, 5)] * 6,
        (0, 0, 5),
        (2, 2, 7),
    ]


def test_product_pairs_count_distinct_shared_buyers(spark):
    purchases_df = make_purchases_df(
        spark, (ANN, 1), (ANN, 1), (ANN, 3), (BO, 1), (CY, 5), (wallet(1), 9)
    )
    pairs_df = products.find_product_pairs(
        purchases_df, table(spark, "products", PRODUCTS)
    )
    assert listed(pairs_df) == [(1, 3, 1, 2, 1, 1.5)]
