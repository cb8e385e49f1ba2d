"""DuckDB SQL equivalents of the indexing plans."""

from chaintill.plans.common_sql import (
    BLOCK_TIMES,
    DECODED_PURCHASES,
    KEY_COLUMNS,
    PURCHASE_COLUMNS,
    RAW_LOG_COLUMNS,
    STORABLE_LOGS,
    WATCHED_LOGS,
    WEI_TYPE,
    to_eth,
    select_first_delivery,
    canonical_hex,
)

_START_BLOCK = (
    "(SELECT if(max(block_number) > 0, max(block_number) + 1, 0) FROM raw_logs)"
)
_HEAD_BLOCK = "(SELECT max(block_number) FROM chain_blocks)"
_NEW_PURCHASES = f"""(
    SELECT * FROM {select_first_delivery(DECODED_PURCHASES, PURCHASE_COLUMNS)} ANTI JOIN purchases USING ({KEY_COLUMNS})
)"""
_ALL_PURCHASES = f"""(
    SELECT {PURCHASE_COLUMNS}, false AS is_new FROM purchases
    UNION ALL SELECT {PURCHASE_COLUMNS}, true FROM {_NEW_PURCHASES}
)"""
_UPSERT_OUTCOME = """
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
         ELSE 'unchanged' END
"""


def _block_ranges(start_block: str) -> str:
    return f"""(
        SELECT from_block, to_block, to_block - from_block + 1 AS blocks_processed,
               (SELECT count(*) FROM {WATCHED_LOGS}
                WHERE block_number BETWEEN from_block AND to_block) AS events_found
        FROM (SELECT from_block, least(from_block + 100, {_HEAD_BLOCK}) AS to_block
              FROM (SELECT unnest(generate_series({start_block}, {_HEAD_BLOCK}, 101)) AS from_block))
    )"""


def _build_append_query(table: str, source_sql: str, value_columns: str) -> str:
    return f"""
        SELECT {KEY_COLUMNS}, {value_columns}, id FROM {table}
        UNION ALL
        SELECT *, (SELECT coalesce(max(id), 0) FROM {table})
                  + row_number() OVER (ORDER BY block_number, log_index, transaction_hash)
        FROM {select_first_delivery(source_sql, value_columns)} ANTI JOIN {table} USING ({KEY_COLUMNS})
    """


INDEX_BATCH = (
    f"SELECT * FROM {select_first_delivery(DECODED_PURCHASES, PURCHASE_COLUMNS)}"
)

INDEX_RESUME = f"""
    SELECT {KEY_COLUMNS}, {PURCHASE_COLUMNS}, false AS is_new FROM purchases
    UNION ALL
    SELECT *, true
    FROM {select_first_delivery(DECODED_PURCHASES, PURCHASE_COLUMNS, f"block_number BETWEEN {_START_BLOCK} AND {_HEAD_BLOCK}")}
    ANTI JOIN purchases USING ({KEY_COLUMNS})
"""

BACKFILL_RANGES = f"""
    WITH new_keys AS MATERIALIZED (
        SELECT min(block_number) AS first_block
        FROM {DECODED_PURCHASES} ANTI JOIN purchases USING ({KEY_COLUMNS})
        GROUP BY {KEY_COLUMNS}
    )
    SELECT *, (SELECT count(*) FROM new_keys
               WHERE first_block BETWEEN from_block AND to_block) AS rows_inserted
    FROM {_block_ranges(_START_BLOCK)}
"""

BATCH_STATS = (
    f"SELECT * FROM {_block_ranges('(SELECT min(block_number) FROM chain_blocks)')}"
)

APPEND_RAW_LOGS = _build_append_query("raw_logs", STORABLE_LOGS, RAW_LOG_COLUMNS)

APPEND_PURCHASES = _build_append_query("purchases", DECODED_PURCHASES, PURCHASE_COLUMNS)

NEW_ROWS_ONLY = f"SELECT * FROM {_NEW_PURCHASES}"

ASSIGN_IDS = """
    SELECT id AS stored_id, block_number, log_index, transaction_hash,
           row_number() OVER (ORDER BY block_number, log_index, transaction_hash, purchases.id)
               AS id
    FROM purchases
"""

CHAIN_HEAD = f"""
    SELECT max(block_number) AS chain_head,
           arg_max_null(block_timestamp, block_number) AS head_timestamp
    FROM {BLOCK_TIMES}
"""

RESUME_BLOCK = f"""
    SELECT *, CASE WHEN last_indexed_block > 0 THEN last_indexed_block + 1 ELSE 0 END AS next_block,
           {_HEAD_BLOCK} AS chain_head, {_HEAD_BLOCK} - next_block AS lag_blocks
    FROM (
        SELECT 'contract' AS scope, lower(contract_address) AS contract_address,
               max(block_number) AS last_indexed_block
        FROM raw_logs GROUP BY 2
        UNION ALL SELECT 'all', '', coalesce(max(block_number), 0) FROM raw_logs
    )
"""

INIT_WAREHOUSE = f"""
    SELECT *, false AS is_new FROM products
    UNION ALL
    SELECT product_id, name, price_wei::{WEI_TYPE}, true
    FROM (
        -- The default catalog: id, name and unit price in wei.
        VALUES (1, 'Coffee', 1000000000000000),
               (2, 'Sandwich', 5000000000000000),
               (3, 'Pizza', 10000000000000000),
               (4, 'Burger', 8000000000000000),
               (5, 'Salad', 6000000000000000)
    ) AS defaults (product_id, name, price_wei)
    ANTI JOIN products USING (product_id)
"""

SEED_PRODUCTS = f"""
    SELECT product_id, name, base_price_wei, count(id) AS purchase_count
    FROM ({INIT_WAREHOUSE}) LEFT JOIN purchases USING (product_id)
    GROUP BY ALL
"""

_SALES_BY_STORE = select_first_delivery(
    f"(SELECT *, {canonical_hex('address')} AS contract_address FROM {DECODED_PURCHASES})",
    f"{PURCHASE_COLUMNS}, contract_address",
)

STORE_SALES_FROM_LOGS = f"""
    SELECT contract_address, product_id, name AS product_name, count(*) AS purchase_count,
           count(DISTINCT buyer_address) AS buyer_count, sum(quantity)::BIGINT AS total_quantity,
           sum(price_wei) AS total_revenue_wei, {to_eth("sum(price_wei)")} AS total_revenue_eth
    FROM {_SALES_BY_STORE} JOIN products USING (product_id)
    GROUP BY ALL
"""

REFRESH_DAILY_SALES = f"""
    SELECT event_timestamp::DATE AS sale_date, count(*) AS total_transactions,
           sum(quantity)::BIGINT AS total_items_sold, sum(price_wei) AS total_revenue_wei,
           {to_eth("sum(price_wei)")} AS total_revenue_eth, {_UPSERT_OUTCOME} AS outcome
    FROM {_ALL_PURCHASES}
    GROUP BY ALL
"""

REFRESH_BUYER_ACTIVITY = f"""
    SELECT buyer_address, count(*) AS purchase_count, sum(quantity)::BIGINT AS total_items,
           sum(price_wei) AS total_spent_wei, {to_eth("sum(price_wei)")} AS total_spent_eth,
           min(event_timestamp) AS first_purchase, max(event_timestamp) AS last_purchase,
           {_UPSERT_OUTCOME} AS outcome
    FROM {_ALL_PURCHASES}
    GROUP BY ALL
"""
