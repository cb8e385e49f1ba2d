"""Tests for the sales reports: aggregations, publishing, incremental refresh and SQL interface."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException, PySparkException

from chaintill import sql
from chaintill.jobs import reporting
from chaintill.operators import reports
from chaintill.sources.published import publish, read_published
from chaintill.sources.warehouse import Warehouse
from tests.builders import (
    ANN,
    BO,
    CY,
    MILLI_ETH,
    PRODUCTS,
    append_parquet_files,
    at,
    listed,
    purchase,
    table,
    values,
)

PURCHASES = [
    purchase(1, ANN, product=1, amount=2 * MILLI_ETH, seconds=0, quantity=2),
    purchase(2, BO, product=3, amount=10 * MILLI_ETH, seconds=0),
    purchase(3, ANN, product=5, amount=18 * MILLI_ETH + 2, seconds=3599, quantity=3),
    purchase(4, CY, product=1, amount=MILLI_ETH, seconds=3600),
    # The catalog doesn't list this product.
    purchase(5, BO, product=9, amount=7 * MILLI_ETH, seconds=86_400),
]


@pytest.fixture
def purchases(spark):
    return table(spark, "purchases", PURCHASES)


@pytest.fixture
def products(spark):
    return table(spark, "products", PRODUCTS)


@pytest.fixture
def warehouse_folder(spark, folder) -> str:
    return append_parquet_files(
        f"{folder}/warehouse", purchases=PURCHASES, products=PRODUCTS
    )


def test_daily_and_hourly_reports_include_all_purchases_newest_first(purchases):
    assert listed(reports.DAILY_SALES.listed(purchases)) == [
        (date(2024, 1, 2), 1, 1, 7 * MILLI_ETH, Decimal("0.007")),
        (date(2024, 1, 1), 4, 7, 31 * MILLI_ETH + 2, Decimal("0.031000000000000002")),
    ]
    assert listed(reports.HOURLY_ACTIVITY.listed(purchases)) == [
        (at(86_400), 1, 1, Decimal("0.007")),
        (at(3600), 1, 1, Decimal("0.001")),
        (at(0), 3, 6, Decimal("0.030000000000000002")),
    ]
    assert listed(reports.get_latest_hours(purchases, 2)) == [
        (at(86_400), 1),
        (at(3600), 1),
    ]


def test_buyers_are_sorted_by_total_spend(purchases):
    assert listed(reports.BUYER_ACTIVITY.listed(purchases).drop("total_spent_eth")) == [
        (ANN, 2, 5, 20 * MILLI_ETH + 2, at(0), at(3599)),
        (BO, 2, 2, 17 * MILLI_ETH, at(0), at(86_400)),
        (CY, 1, 1, MILLI_ETH, at(3600), at(3600)),
    ]


def test_product_performance_excludes_unknown_and_unsold_products(purchases, products):
    report_df = reports.PRODUCT_PERFORMANCE.listed(purchases, products)
    assert listed(report_df.drop("total_revenue_eth")) == [
        (5, "Salad", 1, 3, 18 * MILLI_ETH + 2, 3.0),
        (3, "Pizza", 1, 1, 10 * MILLI_ETH, 1.0),
        (1, "Coffee", 2, 3, 3 * MILLI_ETH, 1.5),
    ]


def test_revenue_is_grouped_by_exact_product_name(spark, purchases):
    catalog_df = table(
        spark, "products", [(1, "Snack", 0), (3, "Snack", 0), (9, "Snack ", 0)]
    )
    assert listed(reports.compute_revenue_by_product(purchases, catalog_df)) == [
        ("Snack", 3, Decimal("0.013")),
        ("Snack ", 1, Decimal("0.007")),
    ]


def test_recent_purchases_exclude_unknown_products_before_limit(purchases, products):
    def get_ids(limit: int | None) -> list[int]:
        return listed(
            reports.get_recent_purchases(purchases, products, limit), "purchase_id"
        )

    assert (get_ids(3), get_ids(None), get_ids(0)) == ([4, 3, 2], [4, 3, 2, 1], [])
    with pytest.raises(ValueError):
        get_ids(-1)


def test_revenue_overflow_raises_error(spark):
    max_amount_df = table(
        spark, "purchases", [purchase(number, amount=10**38 - 1) for number in (1, 2)]
    )
    with pytest.raises(ArithmeticException):
        reports.daily_sales(max_amount_df).collect()


def test_publishing_replaces_previous_version(spark, warehouse_folder, folder):
    reporting.publish_reports(spark, warehouse_folder, folder)
    append_parquet_files(
        warehouse_folder, purchases=[purchase(6, amount=MILLI_ETH - 2)]
    )

    totals_df = reporting.publish_reports(spark, warehouse_folder, folder)

    assert values(totals_df) == [
        ("buyer_activity", 3, 6, 9, Decimal("0.039")),
        ("daily_sales", 2, 6, 9, Decimal("0.039")),
        ("hourly_activity", 3, 6, 9, Decimal("0.039")),
        ("product_performance", 3, 5, 8, Decimal("0.032")),
    ]
    assert values(
        spark.read.parquet(f"{folder}/daily_sales"), "total_transactions"
    ) == [1, 5]
    assert pq.read_table(f"{folder}/daily_sales").num_rows == 2


def test_totals_mismatch_preserves_previously_published_reports(
    spark, purchases, folder
):
    publish(folder, daily_sales=reports.daily_sales(purchases.filter("id = 5")))
    mismatched_reports = {
        "daily_sales": reports.daily_sales(purchases),
        "buyer_activity": reports.buyer_activity(purchases.filter("id > 1")),
    }
    with pytest.raises(reporting.ReportTotalsMismatchError):
        publish(folder, reporting.checked_totals, **mismatched_reports)
    assert values(
        read_published(spark, folder, "daily_sales"), "total_transactions"
    ) == [1]


def test_refresh_during_partially_visible_append_loses_no_rows(
    spark, purchases, products, folder
):
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    warehouse.products.append(products)

    def refresh_and_count_purchases() -> int:
        totals_df = reporting.refresh_reports(spark, warehouse.folder, folder)
        return totals_df.filter("report = 'daily_sales'").first().purchase_count

    warehouse.purchases.append(purchases.filter("id IN (1, 2, 4)"))
    warehouse.commit(raw_logs=0, purchases=2)
    assert refresh_and_count_purchases() == 2
    warehouse.purchases.append(purchases.filter("id = 3"))
    warehouse.commit()
    assert refresh_and_count_purchases() == 4


@pytest.mark.parametrize(
    ("report", "outcomes"),
    [
        (reports.DAILY_SALES, ["inserted", "updated"]),
        (reports.HOURLY_ACTIVITY, ["inserted", "inserted", "unchanged"]),
        (reports.BUYER_ACTIVITY, ["inserted", "unchanged", "updated"]),
        (reports.PRODUCT_PERFORMANCE, ["unchanged", "unchanged", "updated"]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_incremental_refresh_matches_full_recompute(
    purchases, products, folder, report, outcomes
):
    reporting.refresh_report(report, purchases.filter("id <= 3"), folder, products)

    refreshed_rows = values(
        reporting.refresh_report(report, purchases, folder, products)
    )
    rerun_rows = values(reporting.refresh_report(report, purchases, folder, products))

    recomputed_rows = values(report.rows(purchases, products))
    assert [row[:-1] for row in refreshed_rows] == recomputed_rows
    assert sorted(row[-1] for row in refreshed_rows) == outcomes
    assert rerun_rows == [(*row, "unchanged") for row in recomputed_rows]


def test_sql_exposes_tables_reports_and_functions(spark, warehouse_folder):
    assert listed(sql.run(spark, warehouse_folder), "purchase_id") == [4, 3, 2, 1]
    query = """
        SELECT (SELECT wei_to_eth(sum(price_wei)) FROM purchases),
               (SELECT sum(wei_to_eth(price_wei)) FROM purchases),
               (SELECT sum(revenue_eth) FROM hourly_activity),
               wei_to_eth(-1), wei_to_eth(NULL), (SELECT count(*) FROM raw_logs)
    """
    total = Decimal("0.038000000000000002")
    assert listed(spark.sql(query)) == [
        (total, total, total, Decimal("-1E-18"), None, 0)
    ]


def test_sql_recent_purchases_applies_and_validates_limit(spark, products):
    rows = [purchase(number, seconds=number * 37 % 900) for number in range(1500)]
    newest_first = sorted(
        rows, key=lambda row: (row["event_timestamp"], row["id"]), reverse=True
    )
    sql.register_recent_purchases(table(spark, "purchases", rows), products)

    for limit_arg, count in {
        "": 10,
        "0": 0,
        "1000": 1000,
        "1001": 1001,
        "NULL": 1500,
    }.items():
        result_df = spark.sql(
            f"SELECT purchase_id FROM get_recent_purchases({limit_arg})"
        )
        assert listed(result_df) == [row["id"] for row in newest_first[:count]]
    for input_rows in (rows, []):
        sql.register_recent_purchases(table(spark, "purchases", input_rows), products)
        with pytest.raises(PySparkException, match="must not be negative"):
            spark.sql("SELECT * FROM get_recent_purchases(-1)").collect()
