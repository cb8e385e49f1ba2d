"""DuckDB SQL equivalents of the store ledger plans."""

from chaintill.plans.common_sql import ACCEPTED_PURCHASES, WEI_TYPE
from chaintill.schemas import PURCHASE_TOPIC

_CALL_ORDER_BY = "ORDER BY block_number, tx_index, transaction_hash"

_CALLS = """(
    SELECT DISTINCT * REPLACE (lower(contract_address) AS contract_address,
                               lower(sender) AS sender),
           lower(contract_address) IN (SELECT lower(contract_address) FROM contract_owners)
               AS is_known,
           (lower(contract_address), lower(sender))
               IN (SELECT (lower(contract_address), lower(owner)) FROM contract_owners) AS by_owner
    FROM contract_calls
)"""

# Each authorized withdrawal closes a period and withdraws the balance accumulated during it.
_LEDGER_ENTRIES = f"""(
    SELECT *, CASE WHEN empties THEN held ELSE 0 END::{WEI_TYPE} AS withdrawn_wei,
           CASE WHEN empties THEN 0 ELSE held END::{WEI_TYPE} AS balance_wei
    FROM (
        SELECT *, sum(kept_wei) OVER (PARTITION BY contract_address, period {_CALL_ORDER_BY}) AS held
        FROM (
            SELECT calls.*, due, coalesce(due, 0)::{WEI_TYPE} AS kept_wei,
                   coalesce(calls.method = 'withdraw' AND by_owner, false) AS empties,
                   sum(empties::INT) OVER (PARTITION BY contract_address {_CALL_ORDER_BY}) - empties::INT
                       AS period
            FROM {_CALLS} AS calls
            LEFT JOIN (SELECT transaction_hash, due FROM {ACCEPTED_PURCHASES})
            USING (transaction_hash)
        )
    )
)"""

CONTRACT_LEDGER = f"""
    SELECT contract_address, count(due) AS total_purchases,
           coalesce(sum(value_wei) FILTER (due IS NOT NULL), 0)::{WEI_TYPE} AS total_revenue_wei,
           count(*) FILTER (method IN ('purchase', 'withdraw') AND due IS NULL AND NOT empties)
               AS rejected_calls,
           coalesce(sum(value_wei - due), 0)::{WEI_TYPE} AS refunded_wei,
           sum(withdrawn_wei) AS withdrawn_wei,
           last(balance_wei {_CALL_ORDER_BY}) AS balance_wei
    FROM {_LEDGER_ENTRIES} GROUP BY ALL
"""

CONTRACT_BALANCE = f"""
    SELECT transaction_hash, contract_address, kept_wei, withdrawn_wei, balance_wei FROM {_LEDGER_ENTRIES}
"""

VALIDATE_CALLS = """
    SELECT DISTINCT transaction_hash, product_id, quantity, value_wei, CASE
        WHEN name IS NULL THEN 'invalid_product'
        WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
        WHEN value_wei < base_price_wei * quantity THEN 'insufficient_payment'
        ELSE 'accepted'
    END AS status
    FROM contract_calls LEFT JOIN products USING (product_id) WHERE method = 'purchase'
"""

PRICE_LOOKUP = f"""
    SELECT DISTINCT transaction_hash, product_id, name IS NOT NULL AS is_valid,
           coalesce(base_price_wei, 0)::{WEI_TYPE} AS unit_price_wei
    FROM contract_calls LEFT JOIN products USING (product_id) WHERE product_id IS NOT NULL
"""

SETTLE_PURCHASES = f"""
    SELECT transaction_hash, contract_address, sender AS buyer, due AS expected_wei,
           value_wei AS paid_wei, value_wei - due AS refund_wei
    FROM {ACCEPTED_PURCHASES}
"""

PURCHASE_EVENTS = f"""
    SELECT transaction_hash, block_number, contract_address AS address,
           ['{PURCHASE_TOPIC}', '0x' || lpad(sender[3:], 64, '0'), printf('0x%064x', product_id)]
               AS topics,
           '0x' || lpad(lower(hex(value_wei::HUGEINT)), 64, '0')
                || printf('%064x%064x', quantity, epoch_us(block_timestamp) // 1000000) AS data
    FROM {ACCEPTED_PURCHASES}
    WHERE product_id >= 0 AND value_wei >= 0 AND epoch_us(block_timestamp) >= 0
      AND transaction_hash IN (
        SELECT transaction_hash FROM contract_calls
        WHERE regexp_full_match(sender, '0x[0-9a-fA-F]{{40}}'))
"""

AUTHORIZE_WITHDRAWALS = f"""
    SELECT transaction_hash, contract_address, sender,
           CASE WHEN by_owner THEN 'accepted' WHEN is_known THEN 'not_owner'
                ELSE 'unknown_contract' END AS status
    FROM {_CALLS} WHERE method = 'withdraw'
"""

CONTRACT_TOTALS = f"""
    SELECT contract_address, count(*) AS total_purchases, sum(value_wei) AS total_revenue_wei
    FROM {ACCEPTED_PURCHASES} GROUP BY ALL
"""

RUNNING_TOTALS = f"""
    SELECT transaction_hash, contract_address, block_number,
           count(*) OVER so_far AS total_purchases,
           sum(value_wei) OVER so_far AS total_revenue_wei
    FROM {ACCEPTED_PURCHASES}
    WINDOW so_far AS (PARTITION BY contract_address {_CALL_ORDER_BY})
"""

NET_REVENUE_DAILY = f"""
    SELECT contract_address, block_timestamp::DATE AS sale_date, count(due) AS accepted_calls,
           count(*) - count(due) AS rejected_calls, coalesce(sum(paid), 0)::{WEI_TYPE} AS gross_wei,
           coalesce(sum(paid - due), 0)::{WEI_TYPE} AS refund_wei,
           coalesce(sum(due), 0)::{WEI_TYPE} AS net_wei
    FROM {_CALLS}
    LEFT JOIN (SELECT transaction_hash, due, value_wei AS paid FROM {ACCEPTED_PURCHASES})
    USING (transaction_hash)
    WHERE method = 'purchase' GROUP BY ALL
"""
