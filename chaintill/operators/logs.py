"""Row-level filtering, validation, normalization and decoding of event logs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
)

from chaintill.functions import hexadecimal as hx
from chaintill.functions import times, words
from chaintill.functions.keccak import checksum_address
from chaintill.functions.money import WEI, WEI_LIMIT
from chaintill.operators.blocks import filter_block_range
from chaintill.operators.joins import salted_join
from chaintill.schemas import LOG_KEY, PURCHASE_TOPIC

# Rejection reasons that exclude a log from every table, and those that only affect `purchases`.
UNSTORABLE_REASONS = ("bad_key", "bad_hex", "missing_block")
UNDECODABLE_REASONS = ("few_topics", "short_data", "out_of_range")

_INT_LIMIT = 2**31
# There are few contracts and any may be skewed, so salt them all in case they aren't broadcast.
_CONTRACT_SALT_BUCKETS = 64


# Cached because building these expressions takes hundreds of JVM calls, and streaming queries
# need them in every micro-batch.
@cache
def _purchase_words() -> tuple[Column, ...]:
    """Extract the ABI words for buyer and product (topics) and amount, quantity and time (data)."""
    indexed = [hx.digits(get("topics", position)) for position in (1, 2)]
    return (*indexed, *[words.word_at("data", position) for position in range(3)])


@cache
def _validation_rules() -> dict[str, Column]:
    """Return purchase log checks keyed by rejection reason. Each assumes earlier checks passed."""
    _, product, amount, quantity, seconds = _purchase_words()
    return {
        "bad_key": col("block_number").isNotNull() & has_key(),
        "bad_hex": hx.is_valid_topic_list("topics")
        & (col("data").isNull() | hx.is_hex("data")),
        "few_topics": size("topics") >= 3,
        "short_data": col("data").isNotNull()
        & (hx.digit_count("data") >= 3 * hx.WORD_DIGITS),
        "out_of_range": words.is_below(product, _INT_LIMIT)
        & words.is_below(amount, WEI_LIMIT)
        & words.is_below(quantity, _INT_LIMIT)
        & words.is_below(seconds, times.MAX_EPOCH_SECONDS + 1),
    }


@cache
def _purchase_columns() -> dict[str, Column]:
    buyer, product, amount, quantity, seconds = _purchase_words()
    return {
        "buyer_address": words.to_address(buyer),
        "product_id": words.to_long(product),
        "price_wei": words.to_wei(amount),
        "quantity": words.to_long(quantity).cast("int"),
        "event_timestamp": times.after(times.EPOCH, words.to_long(seconds)),
    }


@cache
def _raw_columns() -> dict[str, Column]:
    return {
        "transaction_hash": hx.canonical("transaction_hash"),
        "contract_address": hx.canonical("address"),
        "topics": hx.normalize_topics("topics"),
        "data": hx.canonical_payload("data"),
    }


def _first_rejection_reason(checks: dict[str, Column]) -> Column:
    reasons = [
        reason
        for reason in UNSTORABLE_REASONS + UNDECODABLE_REASONS
        if reason in checks
    ]
    return coalesce(*[when(~checks[reason], reason) for reason in reasons])


@cache
def has_key() -> Column:
    """Return whether a log has a well-formed transaction hash and a non-null log index."""
    return col("log_index").isNotNull() & hx.is_hex("transaction_hash", hx.WORD_DIGITS)


@cache
def has_topic(topic: str = PURCHASE_TOPIC) -> Column:
    return hx.equals(get("topics", 0), topic)


def is_decodable() -> Column:
    """Return whether a log can be decoded as a purchase, regardless of its contract or block."""
    return when(
        has_topic(), _first_rejection_reason(_validation_rules()).isNull()
    ).otherwise(False)


def filter_logs(
    logs: DataFrame,
    contracts: DataFrame,
    from_block: int | None = None,
    to_block: int | None = None,
    topic: str = PURCHASE_TOPIC,
) -> DataFrame:
    """Filter logs by emitting contract, inclusive block range and event topic."""
    events = filter_block_range(logs, from_block, to_block).filter(has_topic(topic))
    with_emitter = events.withColumn("emitter", _raw_columns()["contract_address"])
    allowlist = contracts.select(col("contract_address").alias("emitter"))
    matched = salted_join(
        with_emitter,
        allowlist,
        "emitter",
        lit(_CONTRACT_SALT_BUCKETS),
        LOG_KEY,
        "left_semi",
    )
    return matched.select(*logs.columns)


def validate_logs(logs: DataFrame) -> DataFrame:
    """Add each purchase log's first rejection `reason` (null if valid) and a `storable` flag.

    Requires a `block_timestamp` column, null where the block is unknown.
    """
    checks = {
        **_validation_rules(),
        "missing_block": col("block_timestamp").isNotNull(),
    }
    storable = is_accepted() | col("reason").isin(*UNDECODABLE_REASONS)
    return logs.withColumn("reason", _first_rejection_reason(checks)).withColumn(
        "storable", storable
    )


def is_accepted() -> Column:
    """Return whether a validated log passed all checks."""
    return col("reason").isNull()


def to_raw_logs(logs: DataFrame) -> DataFrame:
    """Normalize logs to the storage format (lowercase, 0x-prefixed hex), keeping other columns."""
    return logs.withColumns(_raw_columns()).drop("address")


def with_purchase_columns(logs: DataFrame, checksum: bool = True) -> DataFrame:
    """Add the purchase columns to logs that are known to be decodable.

    `price_wei` is the total amount sent, not a unit price. If `checksum` is false, the buyer
    address stays lowercase and all processing remains in the JVM.
    """
    decoded = logs.withColumns(
        {"transaction_hash": _raw_columns()["transaction_hash"], **_purchase_columns()}
    )
    return _with_checksum(decoded) if checksum else decoded


def prepare_candidates(validated: DataFrame) -> DataFrame:
    """Prepare validated logs for all output tables in one pass.

    All logs are normalized to the raw log format. Accepted logs gain the purchase columns, and
    rejected logs keep their original values in `delivered`.
    """
    decoded = {
        name: when(is_accepted(), value) for name, value in _purchase_columns().items()
    }
    original = when(
        ~is_accepted(), struct("transaction_hash", "address", "topics", "data")
    )
    candidates = validated.withColumns(
        {**_raw_columns(), **decoded, "delivered": original}
    )
    return _with_checksum(candidates.drop("address"))


def _with_checksum(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("buyer_address", checksum_address("buyer_address"))


def decode_purchases(logs: DataFrame, checksum: bool = True) -> DataFrame:
    """Decode valid purchase logs and drop the rest, without deduplicating."""
    return with_purchase_columns(logs.filter(is_decodable()), checksum)


def normalize_logs(logs: DataFrame) -> DataFrame:
    """Return well-formed logs from any contract and event, normalized to the storage format."""
    checks = _validation_rules()
    well_formed = (
        checks["bad_key"] & hx.is_hex("address", hx.ADDRESS_DIGITS) & checks["bad_hex"]
    )
    return to_raw_logs(logs.filter(well_formed))


def render_bytes(logs: DataFrame) -> DataFrame:
    """Hex-encode the binary hash, topics and payload. A null or empty payload becomes ''."""
    return logs.withColumns(
        {
            "transaction_hash": hx.from_bytes("transaction_hash"),
            "topics": transform("topics", lambda topic: hx.from_bytes(topic)),
            "data": when(length("data") > 0, hx.from_bytes("data")).otherwise(""),
        }
    )


def decode_words(logs: DataFrame) -> DataFrame:
    """Return one row per complete payload word, as a decimal string and, if it fits, a number."""
    # Cast to binary once to avoid copying a long payload for each word.
    payloads = logs.filter(hx.is_hex("data")).select(
        "transaction_hash",
        "log_index",
        hx.digits("data").cast("binary").alias("payload"),
    )
    num_words = (length("payload") / hx.WORD_DIGITS).cast("int")
    word = hx.part("payload", col("word_index") * hx.WORD_DIGITS, hx.WORD_DIGITS)
    indexes = when(num_words > 0, sequence(lit(0), num_words - 1))
    fits_decimal = octet_length("value_text") < len(str(WEI_LIMIT))
    return (
        payloads.withColumn("word_index", explode(indexes))
        .withColumn("word", word)
        .withColumn("value_text", words.to_decimal_text(col("word")))
        .withColumn("value_number", when(fits_decimal, col("value_text").cast(WEI)))
        .drop("payload", "word")
    )
