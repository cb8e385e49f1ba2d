"""DuckDB SQL for the expected output of each streaming job after a full replay."""

from chaintill.plans import sales_sql, stores_sql
from chaintill.plans.common_sql import (
    DECODED_PURCHASES,
    HAS_VALID_KEY,
    IS_PURCHASE_LOG,
    KEY_COLUMNS,
    PURCHASE_COLUMNS,
    RAW_LOG_COLUMNS,
    STORABLE_LOGS,
    bare,
    select_first_delivery,
    severity,
    canonical_hex,
)

STREAM_DAILY_SALES = sales_sql.DAILY_SALES
STREAM_HOURLY_ACTIVITY = sales_sql.HOURLY_ACTIVITY
STREAM_PRODUCT_PERFORMANCE = sales_sql.PRODUCT_PERFORMANCE
STREAM_BUYER_ACTIVITY = sales_sql.BUYER_ACTIVITY
STREAM_REPORTS = sales_sql.PUBLISH_REPORTS

STREAM_INDEX = f"""
    SELECT raw.*, price_wei
    FROM {select_first_delivery(STORABLE_LOGS, RAW_LOG_COLUMNS)} AS raw
    LEFT JOIN {select_first_delivery(DECODED_PURCHASES, PURCHASE_COLUMNS)} USING ({KEY_COLUMNS})
"""

_KEYED_LOGS = f"""(
    SELECT * REPLACE ({canonical_hex("transaction_hash")} AS transaction_hash) FROM chain_logs
    WHERE {HAS_VALID_KEY}
)"""

STREAM_DEDUP = f"SELECT * FROM {select_first_delivery(_KEYED_LOGS, 'received_at, block_number, data')}"

STREAM_INDEXER_LAG = f"""
    SELECT instance, run_id, ts, chain_head, next_block, chain_head - next_block AS lag_blocks,
           {severity("lag_blocks")} AS severity,
           max(lag_blocks) OVER (PARTITION BY instance) AS max_lag_blocks
    FROM indexer_polls WHERE chain_head IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ts DESC, run_id DESC) = 1
"""

STREAM_EVENT_RATE = """
    SELECT instance, window_start, count(*) AS poll_count, count(error) AS failed_polls,
           coalesce(sum(events_seen), 0)::BIGINT AS events_per_minute
    FROM (SELECT *, time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(unnest([0, 15, 30, 45]))
                        AS window_start
          FROM (SELECT DISTINCT * FROM indexer_polls))
    GROUP BY ALL
"""

STREAM_CONTRACT_BALANCE = f"""
    SELECT * EXCLUDE (rejected_calls, refunded_wei) FROM ({stores_sql.CONTRACT_LEDGER})
"""

STREAM_CALL_LOG_MATCH = f"""
    SELECT DISTINCT calls.transaction_hash, log_index, block_timestamp, value_wei
    FROM contract_calls AS calls JOIN chain_logs AS logs
      ON {bare("calls.transaction_hash")} = {bare("logs.transaction_hash")}
    WHERE method = 'purchase' AND log_index IS NOT NULL AND {IS_PURCHASE_LOG}
      AND received_at BETWEEN block_timestamp AND block_timestamp + INTERVAL 600 SECOND
"""
