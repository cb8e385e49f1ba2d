"""DuckDB reference queries for the log feed plans."""

from chaintill.plans.common_sql import (
    BLOCK_TIMES,
    HAS_VALID_KEY,
    IS_VALID_HEX,
    KEY_COLUMNS,
    PURCHASE_COLUMNS,
    NORMALIZED_DATA,
    NORMALIZED_TOPICS,
    VALID_MANIFESTS,
    WATCHED_LOGS,
    WEI_TYPE,
    bare,
    checksums,
    decode_purchase_logs,
    is_hex,
    keccak,
    parse_purchase_logs,
    word_to_hugeint,
    canonical_hex,
)


def _words_to_decimal(words_query: str) -> str:
    """Build a subquery converting `word` to decimal `value_text` by base-10^27 multiplication."""
    base = f"{10**27}::HUGEINT"
    return f"""(
        WITH RECURSIVE reading AS (
            SELECT DISTINCT word, 0 AS done, 0::HUGEINT AS high, 0::HUGEINT AS middle,
                   0::HUGEINT AS low
            FROM ({words_query}) WHERE regexp_full_match(word, '[0-9a-f]{{64}}')
            UNION ALL
            SELECT word, done + 8, high * 4294967296 + m // {base}, m % {base}, l % {base}
            FROM (SELECT *, low * 4294967296 + ('0x' || substr(word, done + 1, 8))::BIGINT AS l,
                         middle * 4294967296 + l // {base} AS m
                  FROM reading WHERE done < 64)
        )
        SELECT word, regexp_replace(
            high::VARCHAR || lpad(middle::VARCHAR, 27, '0') || lpad(low::VARCHAR, 27, '0'),
            '^0+(.)', '\\1'
        ) AS value_text
        FROM reading WHERE done = 64
    )"""


_ABI_ENTRIES = f"""(
    WITH newest AS (
        SELECT *, CASE WHEN json_type(body, '$.deployed_at') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(body ->> 'deployed_at' AS BIGINT) END AS deployed_at
        FROM {VALID_MANIFESTS}
        QUALIFY row_number() OVER (
            PARTITION BY contract_address ORDER BY deployed_at DESC NULLS LAST, file_path) = 1
    )
    SELECT contract_address, (position - 1)::INT AS entry_index, entry ->> 'type' AS entry_type,
           entry ->> 'name' AS entry_name,
           entry_name || '('
               || coalesce(array_to_string(entry ->> '$.inputs[*].type', ','), '') || ')'
               AS signature,
           deployed_at, entry -> '$.inputs[*]' AS inputs
    FROM newest, unnest(body -> '$.abi[*]') WITH ORDINALITY AS listed (entry, position)
)"""

_EVENTS = f"""(
    WITH events AS MATERIALIZED (
        SELECT * FROM {_ABI_ENTRIES} WHERE entry_type = 'event' AND signature IS NOT NULL
        QUALIFY entry_index = min(entry_index) OVER (PARTITION BY contract_address, signature)
    )
    SELECT events.*, '0x' || digest AS topic0
    FROM events JOIN {keccak("SELECT signature FROM events")} ON message = signature
)"""

_EVENT_JOIN_CONDITION = f"{canonical_hex('address')} = contract_address AND {canonical_hex('topics[1]')} = topic0"

CONTRACT_REGISTRY = f"SELECT * EXCLUDE (inputs) FROM {_ABI_ENTRIES}"

FILTER_LOGS = f"SELECT * FROM {WATCHED_LOGS}"

ATTACH_BLOCK_TIME = f"""
    SELECT block_number, {KEY_COLUMNS}, received_at, block_timestamp
    FROM chain_logs LEFT JOIN {BLOCK_TIMES} USING (block_number)
"""

EPOCH_TO_TIMESTAMP = f"SELECT * FROM {BLOCK_TIMES}"

QUARANTINE_LOGS = f"""
    SELECT block_number, {KEY_COLUMNS}, received_at,
           CASE WHEN fault IN ('bad_key', 'bad_hex') THEN fault
                WHEN block_timestamp IS NULL THEN 'missing_block' ELSE fault END AS reason,
           reason IN ('few_topics', 'short_data', 'out_of_range') AS storable
    FROM {parse_purchase_logs(WATCHED_LOGS)} LEFT JOIN {BLOCK_TIMES} USING (block_number)
    WHERE reason IS NOT NULL
"""

NORMALIZE_LOGS = f"""
    SELECT block_number, {canonical_hex("transaction_hash")} AS transaction_hash, log_index,
           {canonical_hex("address")} AS contract_address,
           to_json({NORMALIZED_TOPICS})::VARCHAR AS topics_json,
           {NORMALIZED_DATA} AS data, block_timestamp
    FROM chain_logs LEFT JOIN {BLOCK_TIMES} USING (block_number)
    WHERE block_number IS NOT NULL AND {HAS_VALID_KEY} AND {is_hex("address", "{40}")} AND {IS_VALID_HEX}
"""

TOPICS_JSON = """
    SELECT id, to_json(topics)::VARCHAR AS topics_json,
           topics[1] AS topic0, topics[2] AS topic1, topics[3] AS topic2, topics[4] AS topic3
    FROM raw_logs
"""

DECODE_PURCHASES = f"SELECT {KEY_COLUMNS}, {PURCHASE_COLUMNS} FROM {decode_purchase_logs('chain_logs')}"

DECODE_WORDS = f"""
    WITH words AS MATERIALIZED (
        SELECT {KEY_COLUMNS}, (position - 1)::INT AS word_index, word
        FROM chain_logs,
             unnest(regexp_extract_all({bare("data")}, '.{{64}}')) WITH ORDINALITY
                 AS cut (word, position)
        WHERE {is_hex("data")}
    )
    SELECT {KEY_COLUMNS}, word_index, value_text, ({word_to_hugeint("word")})::{WEI_TYPE} AS value_number
    FROM words JOIN {_words_to_decimal("SELECT word FROM words")} USING (word)
"""

CHECKSUM_ADDRESSES = f"""
    WITH written AS (
        SELECT right(address, 40) AS digits FROM chain_logs WHERE {is_hex("address", "{40}")}
    )
    SELECT '0x' || message AS address, checksum AS checksum_address, count(*) AS deliveries,
           count(*) FILTER (regexp_matches(digits, '[a-f]') AND regexp_matches(digits, '[A-F]')
                            AND '0x' || digits <> checksum) AS bad_checksums
    FROM written JOIN {checksums("SELECT lower(digits) FROM written")} ON message = lower(digits)
    GROUP BY ALL
"""

HOT_CONTRACTS = f"""
    SELECT {canonical_hex("address")} AS address, count(*) AS deliveries
    FROM chain_logs WHERE {is_hex("address", "{40}")}
    GROUP BY 1
    QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""

EVENT_TOPICS = f"""
    SELECT contract_address, signature, topic0, count(received_at) AS deliveries,
           min(block_number) AS first_block, max(block_number) AS last_block
    FROM {_EVENTS} LEFT JOIN chain_logs ON {_EVENT_JOIN_CONDITION}
    GROUP BY ALL
"""

DECODE_ABI_EVENTS = f"""
    WITH arguments AS (
        SELECT contract_address, topic0, entry_name AS event_name, (position - 1)::INT AS arg_index,
               input ->> 'name' AS arg_name, input ->> 'type' AS arg_type,
               coalesce((input ->> 'indexed') = 'true', false) AS in_topics,
               row_number() OVER (
                   PARTITION BY contract_address, topic0, in_topics ORDER BY position) AS nth
        FROM {_EVENTS}, unnest(inputs) WITH ORDINALITY AS listed (input, position)
    ),
    words AS MATERIALIZED (
        SELECT *, CASE WHEN in_topics THEN {bare("topics[nth + 1]")}
                       ELSE substr({bare("data")}, 64 * nth - 63, 64) END AS word
        FROM chain_logs JOIN arguments ON {_EVENT_JOIN_CONDITION}
    )
    SELECT {KEY_COLUMNS}, event_name, arg_index, arg_name, CASE
        WHEN value_text IS NULL THEN NULL
        WHEN arg_type = 'address' THEN '0x' || right(word, 40)
        WHEN regexp_full_match(arg_type, 'uint[0-9]*') THEN value_text
        WHEN arg_type = 'bool' THEN (value_text <> '0')::VARCHAR
        ELSE '0x' || word
    END AS arg_value
    FROM words LEFT JOIN {_words_to_decimal("SELECT word FROM words")} USING (word)
"""
