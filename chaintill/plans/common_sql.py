"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour readability over performance and share only constants with the Spark
code. They expect each table to be registered as a view with the same name.
"""

from chaintill.functions.keccak import IOTA, LANE_SOURCES, LANE_TURNS
from chaintill.schemas import PURCHASE_TOPIC

WEI_TYPE = "DECIMAL(38,0)"
KEY_COLUMNS = "transaction_hash, log_index"
RAW_LOG_COLUMNS = "block_number, contract_address, topics, data, block_timestamp"
PURCHASE_COLUMNS = (
    "block_number, buyer_address, product_id, price_wei, quantity, event_timestamp"
)


def bare(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^0x', '')"


def canonical_hex(expr: str) -> str:
    return f"('0x' || {bare(expr)})"


def is_hex(expr: str, quantifier: str = "*") -> str:
    return f"coalesce(regexp_full_match({bare(expr)}, '[0-9a-f]{quantifier}'), false)"


def to_eth(amount: str) -> str:
    return f"({amount} * 0.000000000000000001)::DECIMAL(38,18)"


def to_wei(amount: str) -> str:
    return f"replace({amount}::VARCHAR, '.', '')::{WEI_TYPE}"


def word_to_hugeint(word: str) -> str:
    """Build an expression that converts a hex word to HUGEINT, or null if it is 10^38 or more."""
    high, low = [
        f"TRY_CAST('0x' || substr({word}, {start}, 16) AS UBIGINT)::HUGEINT"
        for start in (33, 49)
    ]
    return (
        f"CASE WHEN {word} < '{10**38:064x}' THEN {high} * {2**64}::HUGEINT + {low} END"
    )


def severity(lag: str) -> str:
    return f"""
        CASE WHEN {lag} >= 10 THEN 'red' WHEN {lag} >= 5 THEN 'yellow'
             WHEN {lag} < 5 THEN 'green' END
    """


def keccak(messages_query: str) -> str:
    """Build a subquery with the Keccak-256 `digest` of each `message` (must be under 135 bytes)."""

    def rotate_left(lane: str, bits: int) -> str:
        low_bits = f"({lane} & {2 ** (64 - bits) - 1}::UBIGINT)"
        return f"(({low_bits} << {bits}) | ({lane} >> {(64 - bits) % 64}))"

    def load_lane(index: int) -> str:
        lane_hex = " || ".join(
            f"substr(block, {16 * index + 15 - 2 * byte}, 2)" for byte in range(8)
        )
        return f"('0x' || {lane_hex})::UBIGINT" if index < 17 else "0::UBIGINT"

    def apply_chi_iota(index: int) -> str:
        row_start = index - index % 5
        value = f"xor(b{index}, (~b{row_start + (index + 1) % 5}) & b{row_start + (index + 2) % 5})"
        return (
            value if index else f"xor({value}, ({IOTA.tolist()}::UBIGINT[])[step + 1])"
        )

    parities = [
        f"xor(xor(xor(xor(a{x}, a{x + 5}), a{x + 10}), a{x + 15}), a{x + 20}) AS c{x}"
        for x in range(5)
    ]
    theta_effects = [
        f"xor(c{(x + 4) % 5}, {rotate_left(f'c{(x + 1) % 5}', 1)}) AS d{x}"
        for x in range(5)
    ]
    rho_pi_lanes = [
        f"{rotate_left(f'xor(a{source}, d{source % 5})', int(bits))} AS b{i}"
        for i, (source, (bits,)) in enumerate(zip(LANE_SOURCES, LANE_TURNS))
    ]
    digest = " || ".join(
        f"printf('%02x', (a{i // 8} >> {i % 8 * 8}) & 255)" for i in range(32)
    )
    return f"""(
        WITH RECURSIVE sponge AS (
            SELECT message, 0 AS step, {", ".join(f"{load_lane(i)} AS a{i}" for i in range(25))}
            FROM (SELECT DISTINCT message,
                         rpad(hex(encode(message)) || '01', 270, '0') || '80' AS block
                  FROM ({messages_query}) AS texts (message))
            UNION ALL
            SELECT message, step + 1, {", ".join(map(apply_chi_iota, range(25)))}
            FROM (SELECT message, step, {", ".join(rho_pi_lanes)}
                  FROM (SELECT *, {", ".join(theta_effects)}
                        FROM (SELECT *, {", ".join(parities)} FROM sponge WHERE step < 24)))
        )
        SELECT message, {digest} AS digest FROM sponge WHERE step = 24
    )"""


def checksums(addresses_query: str) -> str:
    """Build a subquery with the EIP-55 `checksum` of each `message` (40 lowercase hex digits)."""
    case_lambda = "lambda i: CASE WHEN digest[i] >= '8' THEN upper(message[i]) ELSE message[i] END"
    return f"""(
        SELECT message,
               '0x' || array_to_string(list_transform(range(1, 41), {case_lambda}), '') AS checksum
        FROM {keccak(addresses_query)}
    )"""


IS_PURCHASE_LOG = f"{canonical_hex('topics[1]')} = '{PURCHASE_TOPIC}'"
HAS_VALID_KEY = f"log_index IS NOT NULL AND {is_hex('transaction_hash', '{64}')}"
IS_VALID_HEX = f"""
    len(list_filter(topics, lambda t: NOT {is_hex("t", "{64}")})) = 0
      AND (data IS NULL OR {is_hex("data")})
"""
NORMALIZED_TOPICS = f"list_transform(topics, lambda t: {canonical_hex('t')})"
NORMALIZED_DATA = (
    f"CASE WHEN {bare('data')} <> '' THEN {canonical_hex('data')} ELSE '' END"
)

BLOCK_TIMES = """(
    SELECT DISTINCT block_number,
           CASE WHEN block_epoch BETWEEN 0 AND 253402300799
                THEN make_timestamp(block_epoch * 1000000) END AS block_timestamp
    FROM chain_blocks
)"""

VALID_MANIFESTS = f"""(
    SELECT file_path, body, {canonical_hex("body ->> 'contract_address'")} AS contract_address
    FROM (SELECT file_path, CASE WHEN json_valid(manifest) THEN manifest::JSON END AS body
          FROM contract_manifests)
    WHERE {is_hex("body ->> 'contract_address'", "{40}")}
)"""

WATCHED_LOGS = f"""(
    SELECT * FROM chain_logs
    WHERE {IS_PURCHASE_LOG}
      AND {canonical_hex("address")} IN (SELECT contract_address FROM {VALID_MANIFESTS})
)"""


def parse_purchase_logs(logs: str) -> str:
    """Build a subquery with parsed purchase logs and their `fault`, without a block lookup."""
    payload = bare("data")
    return f"""(
        SELECT *, CASE
            WHEN block_number IS NULL OR NOT ({HAS_VALID_KEY}) THEN 'bad_key'
            WHEN NOT ({IS_VALID_HEX}) THEN 'bad_hex'
            WHEN len(topics) < 3 THEN 'few_topics'
            WHEN data IS NULL OR length({payload}) < 192 THEN 'short_data'
            WHEN (product < 2147483648 AND amount >= 0 AND items < 2147483648
                  AND seconds <= 253402300799) IS NOT TRUE THEN 'out_of_range'
        END AS fault
        FROM (
            SELECT *, right(lower(topics[2]), 40) AS buyer,
                   {word_to_hugeint(bare("topics[3]"))} AS product,
                   {word_to_hugeint(f"substr({payload}, 1, 64)")} AS amount,
                   {word_to_hugeint(f"substr({payload}, 65, 64)")} AS items,
                   {word_to_hugeint(f"substr({payload}, 129, 64)")} AS seconds
            FROM {logs} WHERE {IS_PURCHASE_LOG}
        )
    )"""


def decode_purchase_logs(logs: str) -> str:
    """Build a subquery that decodes valid logs as purchases. `written_hash` holds the raw hash."""
    return f"""(
        WITH sound AS MATERIALIZED (SELECT * FROM {parse_purchase_logs(logs)} WHERE fault IS NULL)
        SELECT * EXCLUDE (transaction_hash), transaction_hash AS written_hash,
               {canonical_hex("transaction_hash")} AS transaction_hash, checksum AS buyer_address,
               product::BIGINT AS product_id, amount::{WEI_TYPE} AS price_wei, items::INT AS quantity,
               make_timestamp(seconds::BIGINT * 1000000) AS event_timestamp
        FROM sound JOIN {checksums("SELECT buyer FROM sound")} ON message = buyer
    )"""


_LOGS_WITH_BLOCK_TIME = f"""(
    SELECT * FROM {WATCHED_LOGS} JOIN {BLOCK_TIMES} USING (block_number)
    WHERE block_timestamp IS NOT NULL
)"""

DECODED_PURCHASES = decode_purchase_logs(_LOGS_WITH_BLOCK_TIME)

STORABLE_LOGS = f"""(
    SELECT {canonical_hex("transaction_hash")} AS transaction_hash, log_index, block_number,
           {canonical_hex("address")} AS contract_address, {NORMALIZED_TOPICS} AS topics,
           {NORMALIZED_DATA} AS data,
           block_timestamp, received_at
    FROM {_LOGS_WITH_BLOCK_TIME} WHERE {HAS_VALID_KEY} AND {IS_VALID_HEX}
)"""


def select_first_delivery(
    relation: str, value_columns: str, where: str = "true"
) -> str:
    """Build a subquery with the key and `value_columns` of the earliest delivery per log key."""
    return f"""(
        SELECT {KEY_COLUMNS}, {value_columns} FROM {relation} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY received_at, {value_columns}) = 1
    )"""


ACCEPTED_PURCHASES = f"""(
    SELECT DISTINCT * REPLACE (lower(contract_address) AS contract_address,
                               lower(sender) AS sender),
           (base_price_wei * quantity)::{WEI_TYPE} AS due
    FROM contract_calls JOIN products USING (product_id)
    WHERE method = 'purchase' AND quantity > 0 AND value_wei >= base_price_wei * quantity
)"""
