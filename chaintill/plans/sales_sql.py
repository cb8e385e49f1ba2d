"""DuckDB SQL equivalents of the sales reports."""

from chaintill.plans.common_sql import to_eth

_REVENUE_ETH = to_eth("sum(price_wei)")
_ORDER_BY_NEWEST = "ORDER BY purchase_time DESC, purchase_id DESC"

DAILY_SALES = f"""
    SELECT event_timestamp::DATE AS sale_date, count(*) AS total_transactions,
           sum(quantity)::BIGINT AS total_items_sold, sum(price_wei) AS total_revenue_wei,
           {_REVENUE_ETH} AS total_revenue_eth
    FROM purchases GROUP BY ALL
"""

PRODUCT_PERFORMANCE = f"""
    SELECT product_id, name AS product_name, count(*) AS purchase_count,
           sum(quantity)::BIGINT AS total_quantity, sum(price_wei) AS total_revenue_wei,
           {_REVENUE_ETH} AS total_revenue_eth, avg(quantity) AS avg_quantity_per_purchase
    FROM purchases JOIN products USING (product_id) GROUP BY ALL
"""

BUYER_ACTIVITY = f"""
    SELECT buyer_address, count(*) AS purchase_count, sum(quantity)::BIGINT AS total_items,
           sum(price_wei) AS total_spent_wei, {_REVENUE_ETH} AS total_spent_eth,
           min(event_timestamp) AS first_purchase, max(event_timestamp) AS last_purchase
    FROM purchases GROUP BY ALL
"""

HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS transactions,
           sum(quantity)::BIGINT AS items_sold, {_REVENUE_ETH} AS revenue_eth
    FROM purchases GROUP BY ALL
"""

REVENUE_BY_PRODUCT = f"""
    SELECT name, count(*) AS purchases, {_REVENUE_ETH} AS total_eth
    FROM purchases JOIN products USING (product_id) GROUP BY ALL
"""

PURCHASES_PER_HOUR = f"SELECT hour, transactions AS tx_count FROM ({HOURLY_ACTIVITY})"

LATEST_HOURS = f"{PURCHASES_PER_HOUR} ORDER BY hour DESC LIMIT 24"

PURCHASES_WITH_PRODUCTS = f"""
    SELECT id AS purchase_id, buyer_address AS buyer, name AS product, quantity AS qty,
           {to_eth("price_wei")} AS price_eth, event_timestamp AS purchase_time
    FROM purchases JOIN products USING (product_id)
"""

RECENT_PURCHASES = f"{PURCHASES_WITH_PRODUCTS} {_ORDER_BY_NEWEST} LIMIT 10"

SQL_RECENT_PURCHASES = f"""
    SELECT 'default' AS variant, * FROM ({RECENT_PURCHASES})
    UNION ALL SELECT 'five', * FROM ({PURCHASES_WITH_PRODUCTS} {_ORDER_BY_NEWEST} LIMIT 5)
    UNION ALL SELECT 'all', * FROM ({PURCHASES_WITH_PRODUCTS})
"""

WEI_TO_ETH = f"SELECT id, price_wei, {to_eth('price_wei')} AS price_eth FROM purchases"

SQL_WEI_TO_ETH = WEI_TO_ETH

TIME_BUCKETS = """
    SELECT id, event_timestamp, event_timestamp::DATE AS sale_date,
           date_trunc('hour', event_timestamp) AS hour
    FROM purchases
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(DISTINCT {group_key}) AS row_count, count(*) AS purchase_count,
           coalesce(sum(quantity), 0)::BIGINT AS item_count,
           {to_eth("coalesce(sum(price_wei), 0)")} AS revenue_eth
    FROM {source_sql}
    """
    for report, group_key, source_sql in [
        ("daily_sales", "event_timestamp::DATE", "purchases"),
        (
            "product_performance",
            "product_id",
            "purchases JOIN products USING (product_id)",
        ),
        ("buyer_activity", "buyer_address", "purchases"),
        ("hourly_activity", "date_trunc('hour', event_timestamp)", "purchases"),
    ]
)

SQL_ADHOC = f"""
    SELECT hour::DATE AS sale_date,
           (sum(transactions) OVER (PARTITION BY sale_date))::BIGINT AS total_transactions,
           hour AS peak_hour, transactions AS peak_transactions,
           (SELECT count(*) FROM raw_logs WHERE block_timestamp::DATE = hour::DATE) AS raw_log_count
    FROM ({HOURLY_ACTIVITY})
    QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY transactions DESC, hour) = 1
"""
