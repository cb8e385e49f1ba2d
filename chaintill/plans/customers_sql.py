"""DuckDB reference queries for the buyer and product plans."""

from chaintill.plans.common_sql import WEI_TYPE

BUYER_COHORTS = """
    WITH placed AS (
        SELECT *, date_trunc('week', event_timestamp)::DATE AS week,
               min(week) OVER (PARTITION BY buyer_address) AS cohort_week
        FROM purchases
    ),
    sizes AS (
        SELECT cohort_week, count(DISTINCT buyer_address) AS cohort_size FROM placed GROUP BY ALL
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
           count(DISTINCT buyer_address) AS active_buyers, sum(price_wei) AS revenue_wei,
           active_buyers / cohort_size AS retention
    FROM placed JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""

BUYER_SESSIONS = """
    SELECT buyer_address, min(event_timestamp) AS session_start,
           max(event_timestamp) AS session_end,
           count(*) AS purchase_count, count(DISTINCT product_id) AS product_count,
           sum(price_wei) AS spent_wei
    FROM (
        SELECT *, count(*) FILTER (pause > 1800000000)
                      OVER (PARTITION BY buyer_address ORDER BY event_timestamp) AS visit
        FROM (SELECT *, epoch_us(event_timestamp) - lag(epoch_us(event_timestamp))
                            OVER (PARTITION BY buyer_address ORDER BY event_timestamp) AS pause
              FROM purchases)
    )
    GROUP BY buyer_address, visit
"""

TOP_BUYERS_PER_PRODUCT = """
    SELECT product_id,
           (row_number() OVER (PARTITION BY product_id ORDER BY spent_wei DESC, buyer_address))::INT
               AS buyer_rank,
           name AS product_name, buyer_address, spent_wei,
           spent_wei / nullif(sum(spent_wei) OVER (PARTITION BY product_id), 0) AS revenue_share
    FROM (SELECT product_id, name, buyer_address, sum(price_wei) AS spent_wei
          FROM purchases JOIN products USING (product_id) GROUP BY ALL)
    QUALIFY buyer_rank <= 3
"""

PRODUCT_PAIRS = """
    WITH bought AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
        FROM (SELECT DISTINCT buyer_address, product_id
              FROM purchases JOIN products USING (product_id))
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
           a.buyers AS buyers_a, b.buyers AS buyers_b,
           count(*) * (SELECT count(DISTINCT buyer_address) FROM bought) / (a.buyers * b.buyers)
               AS lift
    FROM bought AS a
    JOIN bought AS b ON a.buyer_address = b.buyer_address AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
"""

REVENUE_TREND = f"""
    WITH sales AS (
        SELECT product_id, event_timestamp::DATE AS sold_on, sum(price_wei) AS wei
        FROM purchases JOIN products USING (product_id) GROUP BY ALL
    ),
    calendar AS (
        SELECT product_id,
               unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE
                   AS sale_date
        FROM sales GROUP BY product_id
    )
    SELECT product_id, sale_date,
           coalesce(sum(wei) FILTER (sold_on = sale_date), 0)::{WEI_TYPE} AS revenue_wei,
           coalesce(sum(wei) FILTER (sold_on >= sale_date - 6), 0)::{WEI_TYPE} AS trailing_7d_wei,
           sum(wei) AS cumulative_wei
    FROM calendar JOIN sales USING (product_id) WHERE sold_on <= sale_date GROUP BY ALL
"""
