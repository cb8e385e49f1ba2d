"""Input table schemas and the constants that define a purchase log.

All timestamps are TIMESTAMP_NTZ in UTC. All wei amounts are DECIMAL(38,0).
"""

# The signature of a store's purchase event and its Keccak-256 hash.
PURCHASE_SIGNATURE = "PurchaseMade(address,uint256,uint256,uint256,uint256)"
PURCHASE_TOPIC = "0xbc12ce2188d8f4f5697747bab005ce3b352429cbfea162e69b15c06eadcc3cbf"

# Number of blocks the indexer fetches per node request, including both ends of the range.
BLOCKS_PER_RANGE = 101

LOG_KEY = ["transaction_hash", "log_index"]
# Derived warehouse column holding the lowercase buyer or contract address.
ADDRESS_KEY = "address_key"
CHAIN_ORDER = ["block_number", "log_index", "transaction_hash"]
RAW_LOG_VALUE_COLUMNS = [
    "block_number",
    "contract_address",
    "topics",
    "data",
    "block_timestamp",
]
PURCHASE_VALUE_COLUMNS = [
    "block_number",
    "buyer_address",
    "product_id",
    "price_wei",
    "quantity",
    "event_timestamp",
]

LOG = """
    block_number bigint, transaction_hash string, log_index int, address string,
    topics array<string>, data string
"""

TABLES = {
    "chain_logs": f"{LOG}, received_at timestamp_ntz",
    "chain_blocks": "block_number bigint, block_epoch bigint",
    "late_blocks": "block_number bigint, block_epoch bigint, fetched_at timestamp_ntz",
    "contract_calls": """
        transaction_hash string, block_number bigint, tx_index int, contract_address string,
        sender string, method string, product_id bigint, quantity int, value_wei decimal(38,0),
        block_timestamp timestamp_ntz
    """,
    "wallet_transfers": """
        transaction_hash string, block_number bigint, sender string, recipient string,
        amount_eth decimal(38,18)
    """,
    "contract_manifests": "file_path string, manifest string",
    "contract_owners": "contract_address string, owner string",
    "products": "product_id bigint, name string, base_price_wei decimal(38,0)",
    "raw_logs": """
        id bigint, block_number bigint, transaction_hash string, log_index int,
        contract_address string, topics array<string>, data string,
        block_timestamp timestamp_ntz, indexed_at timestamp_ntz
    """,
    "purchases": """
        id bigint, buyer_address string, product_id bigint, price_wei decimal(38,0), quantity int,
        event_timestamp timestamp_ntz, block_number bigint, transaction_hash string,
        log_index int, indexed_at timestamp_ntz
    """,
    "quarantine": f"{LOG}, received_at timestamp_ntz, reason string, storable boolean",
    "indexer_polls": """
        run_id string, instance string, ts timestamp_ntz, chain_head bigint, next_block bigint,
        events_seen int, fetch_seconds double, write_seconds double, error string
    """,
    "metric_samples": """
        metric string, job string, instance string, labels string, ts timestamp_ntz, value double
    """,
    "metric_scrapes": "target string, ts timestamp_ntz, job string, instance string, body string",
}
