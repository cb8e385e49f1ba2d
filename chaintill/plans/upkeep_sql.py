"""DuckDB SQL equivalents of the warehouse maintenance plans."""

from chaintill.plans.common_sql import (
    DECODED_PURCHASES,
    KEY_COLUMNS,
    PURCHASE_COLUMNS,
    RAW_LOG_COLUMNS,
    STORABLE_LOGS,
    WEI_TYPE,
    to_eth,
    to_wei,
    select_first_delivery,
)
from chaintill.plans.indexing_sql import APPEND_PURCHASES, APPEND_RAW_LOGS

_REVENUE = to_eth(f"coalesce(sum(price_wei), 0)::{WEI_TYPE}")


def _build_totals_query(source: str, relation: str, distinct_key: str) -> str:
    return f"""
        UNION ALL
        SELECT stage, '{source}', count(DISTINCT {distinct_key}), coalesce(sum(quantity), 0)::BIGINT,
               {_REVENUE}
        FROM stages LEFT JOIN {relation} USING (stage) GROUP BY stage
    """


LIVE_VIEWS = f"""
    WITH stages (stage, step) AS (
        VALUES ('empty', 0), ('restored', 1), ('indexed', 2), ('listed', 3)
    ),
    raw AS (SELECT if(id IN (SELECT id FROM raw_logs), 1, 2) AS since FROM ({APPEND_RAW_LOGS})),
    sold AS MATERIALIZED (
        FROM (SELECT *, if(id IN (SELECT id FROM purchases), 1, 2) AS since
              FROM ({APPEND_PURCHASES}))
        JOIN stages ON since <= step
    ),
    catalog AS (
        SELECT stage, unnest([1, 2, 3, 4, 5]) AS product_id FROM stages
        UNION SELECT 'listed', product_id FROM products
    ),
    named AS (FROM sold JOIN catalog USING (stage, product_id)),
    recent AS (
        FROM named
        QUALIFY row_number() OVER (PARTITION BY stage ORDER BY event_timestamp DESC, id DESC) <= 5
    )
    SELECT stage, 'raw_logs' AS source, count(since) AS row_count, NULL::BIGINT AS item_count,
           NULL::DECIMAL(38,18) AS revenue_eth
    FROM stages LEFT JOIN raw ON since <= step GROUP BY stage
    UNION ALL SELECT stage, 'products', count(*), NULL, NULL FROM catalog GROUP BY stage
    {_build_totals_query("purchases", "sold", "id")}
    {_build_totals_query("daily_sales", "sold", "event_timestamp::DATE")}
    {_build_totals_query("buyer_activity", "sold", "buyer_address")}
    {_build_totals_query("hourly_activity", "sold", "date_trunc('hour', event_timestamp)")}
    {_build_totals_query("product_performance", "named", "product_id")}
    {_build_totals_query("get_recent_purchases", "recent", "id")}
"""

ADDRESS_HISTORY = f"""
    WITH calls AS (SELECT DISTINCT * FROM contract_calls),
    transfers AS (SELECT DISTINCT *, {to_wei("amount_eth")} AS paid FROM wallet_transfers),
    entries (party, role, block_number, transaction_hash, log_index, amount_wei) AS (
        SELECT buyer_address, 'buyer', block_number, {KEY_COLUMNS}, price_wei FROM purchases
        UNION ALL SELECT contract_address, 'contract', block_number, {KEY_COLUMNS}, NULL FROM raw_logs
        UNION ALL
        SELECT unnest([sender, contract_address]), unnest(['caller', 'callee']), block_number,
               transaction_hash, NULL, value_wei
        FROM calls
        UNION ALL
        SELECT unnest([sender, recipient]), unnest(['payer', 'payee']), block_number,
               transaction_hash, NULL, paid
        FROM transfers
    )
    SELECT lower(party) AS address,
           row_number() OVER (
               PARTITION BY lower(party)
               ORDER BY block_number, transaction_hash, role, log_index, amount_wei
           ) AS entry_number,
           * EXCLUDE (party)
    FROM entries WHERE party IS NOT NULL
"""


def _build_rewind_query(table: str, candidates: str, value_columns: str) -> str:
    retained = f"""(
        FROM {table} WHERE (block_number >= (SELECT min(block_number) FROM chain_logs)) IS NOT TRUE
    )"""
    return f"""(
        SELECT {KEY_COLUMNS}, {value_columns} FROM {retained}
        UNION ALL FROM {select_first_delivery(candidates, value_columns)} ANTI JOIN {retained} USING ({KEY_COLUMNS})
    )"""


REWIND_WAREHOUSE = f"""
    SELECT {KEY_COLUMNS}, unnest(coalesce(later, earlier)), raw_block_number,
           CASE WHEN later IS NULL THEN 'deleted' WHEN earlier IS NULL THEN 'inserted'
                WHEN later = earlier THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM (SELECT {KEY_COLUMNS}, struct_pack({PURCHASE_COLUMNS}) AS earlier FROM purchases)
    FULL JOIN (
        SELECT {KEY_COLUMNS}, struct_pack({PURCHASE_COLUMNS}) AS later
        FROM {_build_rewind_query("purchases", DECODED_PURCHASES, PURCHASE_COLUMNS)}
    ) USING ({KEY_COLUMNS})
    LEFT JOIN (
        SELECT {KEY_COLUMNS}, block_number AS raw_block_number
        FROM {_build_rewind_query("raw_logs", STORABLE_LOGS, RAW_LOG_COLUMNS)}
    ) USING ({KEY_COLUMNS})
"""
