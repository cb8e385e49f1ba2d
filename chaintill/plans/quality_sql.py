"""DuckDB SQL equivalents of the lookup, audit and repair plans."""

from chaintill.plans.common_sql import (
    ACCEPTED_PURCHASES,
    HAS_VALID_KEY,
    KEY_COLUMNS,
    PURCHASE_COLUMNS,
    RAW_LOG_COLUMNS,
    bare,
    decode_purchase_logs,
    canonical_hex,
)


def _build_lookup_query(table: str, value_columns: str, **conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS lookup, id, {KEY_COLUMNS}, {value_columns} FROM {table} WHERE {condition}"
        for name, condition in conditions.items()
    )


def _purchase_struct(table: str, buyer_expr: str) -> str:
    return f"""(
        {table}.block_number, {buyer_expr}, {table}.product_id, {table}.price_wei, {table}.quantity,
        {table}.event_timestamp
    )"""


_DECODED_RAW_LOGS = f"""(
    SELECT written_hash AS transaction_hash, log_index, {PURCHASE_COLUMNS} FROM {decode_purchase_logs("raw_logs")}
)"""

LOOKUP_RAW_LOGS = _build_lookup_query(
    "raw_logs",
    RAW_LOG_COLUMNS,
    blocks="block_number >= (SELECT max(block_number) - 100 FROM raw_logs)",
    contract="""
        lower(contract_address) = (SELECT lower(arg_min(contract_address, id)) FROM raw_logs)
    """,
    time="block_timestamp >= '2025-04-08' AND block_timestamp < '2025-04-10'",
    key=f"({KEY_COLUMNS}) = (SELECT arg_max(({KEY_COLUMNS}), id) FROM raw_logs)",
)

LOOKUP_PURCHASES = _build_lookup_query(
    "purchases",
    PURCHASE_COLUMNS,
    buyer="lower(buyer_address) = (SELECT lower(arg_max(buyer_address, id)) FROM purchases)",
    product="product_id = 3",
    time="event_timestamp >= '2025-03-10' AND event_timestamp < '2025-03-12'",
    blocks="block_number >= (SELECT max(block_number) - 100 FROM purchases)",
    key=f"({KEY_COLUMNS}) = (SELECT arg_min(({KEY_COLUMNS}), id) FROM purchases)",
)

RECONCILE_CALLS_LOGS = f"""
    SELECT transaction_hash, count(DISTINCT log_index) AS log_count, CASE
        WHEN count(sender) = 0 THEN 'no_call'
        WHEN log_count = 0 THEN 'no_log'
        WHEN log_count > 1 THEN 'several_logs'
        WHEN bool_or(sender = lower(buyer_address) AND calls.product_id = logs.product_id
                     AND calls.quantity = logs.quantity AND value_wei = price_wei) THEN 'matched'
        ELSE 'mismatch'
    END AS status
    FROM (SELECT * REPLACE (lower(transaction_hash) AS transaction_hash) FROM {ACCEPTED_PURCHASES})
        AS calls
    FULL JOIN {decode_purchase_logs("chain_logs")} AS logs USING (transaction_hash)
    GROUP BY transaction_hash
"""

RECONCILE_WAREHOUSE = f"""
    SELECT {KEY_COLUMNS}, coalesce(raw_logs.block_number, purchases.block_number) AS block_number, CASE
        WHEN raw_logs.id IS NULL THEN
            CASE WHEN purchases.block_number >= oldest THEN 'missing_raw' END
        WHEN again.price_wei IS NULL THEN 'undecodable'
        WHEN purchases.id IS NULL THEN 'missing_purchase'
        WHEN {_purchase_struct("again", "lower(again.buyer_address)")}
          <> {_purchase_struct("purchases", "lower(purchases.buyer_address)")} THEN 'differs'
    END AS problem
    FROM raw_logs LEFT JOIN {_DECODED_RAW_LOGS} AS again USING ({KEY_COLUMNS})
    FULL JOIN (SELECT *, (SELECT min(block_number) FROM raw_logs) AS oldest FROM purchases)
        AS purchases
    USING ({KEY_COLUMNS})
    WHERE problem IS NOT NULL
"""

REPAIR_PURCHASES = f"""
    WITH again AS MATERIALIZED {_DECODED_RAW_LOGS}
    SELECT {KEY_COLUMNS}, {PURCHASE_COLUMNS}, 'unchanged' AS outcome FROM purchases ANTI JOIN again USING ({KEY_COLUMNS})
    UNION ALL
    SELECT again.*, CASE
        WHEN id IS NULL THEN 'inserted'
        WHEN {_purchase_struct("again", "again.buyer_address")}
          <> {_purchase_struct("purchases", "purchases.buyer_address")} THEN 'updated'
        ELSE 'unchanged'
    END
    FROM again LEFT JOIN purchases USING ({KEY_COLUMNS})
"""

COMPACT_WAREHOUSE = """
    SELECT table_name, floor(block_number / 100000)::BIGINT AS block_bucket, count(*) AS row_count,
           min(block_number) AS first_block, max(block_number) AS last_block
    FROM (
        SELECT 'raw_logs' AS table_name, block_number FROM raw_logs
        UNION ALL SELECT 'purchases', block_number FROM purchases
    )
    GROUP BY ALL
"""

BLOCK_GAPS = """
    SELECT *, to_block - from_block + 1 AS missing_blocks,
           (SELECT count(*) FROM chain_logs
            WHERE block_number BETWEEN from_block AND to_block) AS waiting_logs
    FROM (SELECT block_number + 1 AS from_block,
                 lead(block_number) OVER (ORDER BY block_number) - 1 AS to_block
          FROM chain_blocks)
    WHERE from_block <= to_block
"""

REDELIVERY_AUDIT = f"""
    SELECT {canonical_hex("transaction_hash")} AS transaction_hash, log_index, count(*) AS deliveries,
           min(received_at) AS first_received, max(received_at) AS last_received, CASE
        WHEN count(DISTINCT block_number) > 1 THEN 'moved'
        WHEN count(DISTINCT (
            {bare("address")}, list_transform(topics, lambda t: {bare("t")}), {bare("data")}
        )) > 1 THEN 'changed'
        ELSE 'same'
    END AS kind
    FROM chain_logs WHERE {HAS_VALID_KEY}
    GROUP BY 1, 2 HAVING count(*) > 1
"""

INGEST_FRESHNESS = """
    SELECT event_timestamp::DATE AS sale_date, count(*) AS purchase_count,
           count(*) - count(delay) AS unknown_count, count(*) FILTER (delay > 60) AS late_count,
           list_sort(list(delay))[(count(delay) + 1) // 2] AS p50_seconds,
           list_sort(list(delay))[(95 * count(delay) + 99) // 100] AS p95_seconds,
           max(delay) AS max_seconds
    FROM (SELECT *, (epoch_us(indexed_at) - epoch_us(event_timestamp)) / 1e6 AS delay
          FROM purchases)
    GROUP BY ALL
"""
