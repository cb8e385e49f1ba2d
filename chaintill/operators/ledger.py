"""Apply store contract rules to calls to derive statuses, refunds, totals and balances.

A store retains the unit price times the quantity of each purchase and refunds the rest. Its owner
may withdraw, which takes the whole balance. Calls are deduplicated, and addresses are compared
and returned in lowercase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    lower,
    struct,
    try_multiply,
    when,
)

from chaintill.functions import hexadecimal as hx
from chaintill.functions import times, words
from chaintill.functions.money import total_wei, wei
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.joins import prepare_lookup
from chaintill.operators.ordered import LastNonNull, Ordering, RunningSum
from chaintill.schemas import PURCHASE_TOPIC

CALL_ORDER = ["block_number", "tx_index", "transaction_hash"]
_CALL_ARGUMENT_COLUMNS = ["method", "product_id", "quantity", "value_wei"]


def _deduplicate_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate calls, keeping only the transaction hash and the given columns."""
    names = dict.fromkeys(["transaction_hash", *columns])
    addresses = {
        name: lower(name) for name in ("contract_address", "sender") if name in names
    }
    return select_distinct(calls.withColumns(addresses), *names)


def _purchase_status() -> Column:
    """Return a purchase's first failed check, or "accepted". Requires `base_price_wei`."""
    amount_due = try_multiply("base_price_wei", "quantity")
    # No payment can cover an amount that overflows its type.
    is_underpaid = coalesce(col("value_wei") < amount_due, col("base_price_wei") > 0)
    return (
        when(col("base_price_wei").isNull(), "invalid_product")
        .when(coalesce("quantity", lit(0)) <= 0, "invalid_quantity")
        .when(is_underpaid, "insufficient_payment")
        .otherwise("accepted")
    )


def _withdrawal_status() -> Column:
    return (
        when(col("owners").isNull(), "unknown_contract")
        .when(array_contains("owners", col("sender")), "accepted")
        .otherwise("not_owner")
    )


def _with_price(calls: DataFrame, products: DataFrame) -> DataFrame:
    return calls.join(
        products.select("product_id", "base_price_wei"), "product_id", "left"
    )


def _with_owners(calls: DataFrame, owners: DataFrame) -> DataFrame:
    # A contract may appear more than once, with different address casing.
    grouped = owners.groupBy(lower("contract_address").alias("contract_address"))
    return calls.join(
        grouped.agg(collect_set(lower("owner")).alias("owners")),
        "contract_address",
        "left",
    )


def is_accepted(method: str) -> Column:
    """Return whether a classified call is an accepted call to `method`."""
    return col("method").eqNullSafe(method) & col("status").eqNullSafe("accepted")


def _purchase_amount_or_zero(amount: Column) -> Column:
    return when(is_accepted("purchase"), amount).otherwise(wei(0))


def _amount_due() -> Column:
    return col("base_price_wei") * col("quantity")


def lookup_prices(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Look up the unit price of each call's product. Unknown products are invalid, with price 0."""
    product_calls = _deduplicate_calls(
        calls.filter(col("product_id").isNotNull()), "product_id"
    )
    return _with_price(product_calls, products).select(
        "transaction_hash",
        "product_id",
        col("base_price_wei").isNotNull().alias("is_valid"),
        coalesce("base_price_wei", wei(0)).alias("unit_price_wei"),
    )


def validate_purchases(
    calls: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each purchase call with its arguments, `extra_cols`, unit price and `status`."""
    purchases = _deduplicate_calls(
        calls.filter(col("method") == "purchase"), *_CALL_ARGUMENT_COLUMNS, *extra_cols
    )
    return _with_price(purchases, products).withColumn("status", _purchase_status())


def get_accepted_purchases(
    calls: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return accepted purchases, with the amount due as `expected_wei`."""
    accepted = validate_purchases(calls, products, *extra_cols).filter(
        is_accepted("purchase")
    )
    return accepted.withColumn("expected_wei", _amount_due())


def filter_accepted_purchase_calls(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Return accepted purchases without the deduplication shuffle, for duplicate-tolerant uses."""
    purchases = _with_price(calls.filter(col("method") == "purchase"), products)
    return purchases.filter(_purchase_status() == "accepted")


def authorize_withdrawals(calls: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each withdrawal with its `status`: accepted, not_owner or unknown_contract."""
    address_cols = ["contract_address", "sender"]
    withdrawals = _deduplicate_calls(
        calls.filter(col("method") == "withdraw"), *address_cols
    )
    return _with_owners(withdrawals, owners).select(
        "transaction_hash", *address_cols, _withdrawal_status().alias("status")
    )


def classify_calls(
    calls: DataFrame, products: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return each call with its `status`, plus `paid_wei` and `kept_wei` for accepted purchases.

    The status is null for methods other than purchase and withdraw.
    """
    deduped = _deduplicate_calls(
        calls, "contract_address", "sender", *CALL_ORDER, *_CALL_ARGUMENT_COLUMNS
    )
    status = when(col("method") == "purchase", _purchase_status()).when(
        col("method") == "withdraw", _withdrawal_status()
    )
    classified = _with_owners(_with_price(deduped, products), owners).withColumn(
        "status", status
    )
    return classified.select(
        *deduped.columns,
        "status",
        _purchase_amount_or_zero(col("value_wei")).alias("paid_wei"),
        _purchase_amount_or_zero(_amount_due()).alias("kept_wei"),
    )


def compute_settlements(accepted: DataFrame) -> DataFrame:
    """Compute the amount due, amount paid and refund for each accepted purchase."""
    return accepted.select(
        "transaction_hash",
        "contract_address",
        col("sender").alias("buyer"),
        "expected_wei",
        col("value_wei").alias("paid_wei"),
        (col("value_wei") - col("expected_wei")).alias("refund_wei"),
    )


def build_purchase_events(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Encode the expected event log for each accepted purchase. This is the inverse of decoding."""
    extra_cols = ("block_number", "contract_address", "sender", "block_timestamp")
    seconds = times.epoch_seconds(col("block_timestamp"))
    encodable = calls.filter(
        col("sender").startswith("0x")
        & hx.is_hex("sender", hx.ADDRESS_DIGITS)
        & (col("product_id") >= 0)
        & (col("value_wei") >= 0)
        & (col("block_timestamp") >= times.timestamp_literal(times.EPOCH))
    )
    indexed = [words.pad_to_word(hx.digits("sender")), words.from_long("product_id")]
    topics = array(lit(PURCHASE_TOPIC), *[concat(lit("0x"), word) for word in indexed])
    payload = [
        words.from_wei(col("value_wei")),
        *map(words.from_long, ["quantity", seconds]),
    ]
    return get_accepted_purchases(encodable, products, *extra_cols).select(
        "transaction_hash",
        "block_number",
        col("contract_address").alias("address"),
        topics.alias("topics"),
        concat(lit("0x"), *payload).alias("data"),
    )


def contract_totals(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the purchase count and gross revenue of each store with accepted purchases."""
    accepted = get_accepted_purchases(calls, products, "contract_address")
    return accepted.groupBy("contract_address").agg(
        count("*").alias("total_purchases"),
        F.sum("value_wei").alias("total_revenue_wei"),
    )


def compute_daily_net_revenue(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Compute purchase call counts, gross revenue, refunds and net revenue per store and day."""
    dated = calls.withColumn("sale_date", times.to_date(col("block_timestamp")))
    gross = total_wei(_purchase_amount_or_zero(col("value_wei")))
    net = total_wei(_purchase_amount_or_zero(_amount_due()))
    return (
        validate_purchases(dated, products, "contract_address", "sale_date")
        .groupBy("contract_address", "sale_date")
        .agg(
            count_if(is_accepted("purchase")).alias("accepted_calls"),
            count_if(~is_accepted("purchase")).alias("rejected_calls"),
            gross.alias("gross_wei"),
            (gross - net).alias("refund_wei"),
            net.alias("net_wei"),
        )
    )


def call_ordering(calls: DataFrame) -> Ordering:
    """Build an `Ordering` of each contract's calls in execution order."""
    normalized = calls.withColumn("contract_address", lower("contract_address"))
    return Ordering.fit(normalized, ["contract_address"], CALL_ORDER)


def compute_running_totals(calls: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's running purchase count and gross revenue over accepted purchases."""
    accepted = get_accepted_purchases(calls, products, "contract_address", *CALL_ORDER)
    counters = {
        "total_purchases": RunningSum(lit(1)),
        "total_revenue_wei": RunningSum(col("value_wei")),
    }
    history = call_ordering(calls).running(accepted, counters)
    return history.select(
        "transaction_hash", "contract_address", "block_number", *counters
    )


def balances(classified: DataFrame, ordering: Ordering) -> DataFrame:
    """Return each classified call with its `kept_wei`, `withdrawn_wei` and running `balance_wei`.

    A withdrawal resets the balance to zero, so a store's balance is the net revenue accumulated
    since its latest withdrawal.
    """
    entries = classified.select(
        "contract_address",
        *CALL_ORDER,
        "kept_wei",
        is_accepted("withdraw").alias("withdraws"),
    )
    is_withdrawal = col("withdraws")
    history = ordering.running(
        entries,
        {"kept_so_far": RunningSum(col("kept_wei"))},
        {"paid_out": LastNonNull(when(is_withdrawal, col("kept_so_far")), before=True)},
    )
    available_balance = col("kept_so_far") - coalesce("paid_out", wei(0))
    return history.select(
        *entries.columns,
        when(is_withdrawal, available_balance).otherwise(wei(0)).alias("withdrawn_wei"),
        when(is_withdrawal, wei(0)).otherwise(available_balance).alias("balance_wei"),
    )


def compute_closing_balances(
    classified: DataFrame, store_count: int | None = None
) -> DataFrame:
    """Compute each contract's totals, withdrawals and closing balance from classified calls.

    Only the last withdrawal affects the closing balance, so the calls don't need sorting.
    `emptied` marks contracts with an accepted withdrawal. Withdrawals require an owner, so
    `store_count`, the row count of the owners table, bounds the size of the withdrawal lookup.
    """
    position = struct(*CALL_ORDER)
    last_withdrawals = (
        classified.filter(is_accepted("withdraw"))
        .groupBy("contract_address")
        .agg(F.max(position).alias("last_withdrawal"))
    )
    is_withdrawn = coalesce(position < col("last_withdrawal"), lit(False))
    return (
        classified.join(
            prepare_lookup(last_withdrawals, store_count), "contract_address", "left"
        )
        .groupBy("contract_address")
        .agg(
            count_if(is_accepted("purchase")).alias("total_purchases"),
            total_wei("paid_wei").alias("total_revenue_wei"),
            count_if(col("status") != "accepted").alias("rejected_calls"),
            total_wei(col("paid_wei") - col("kept_wei")).alias("refunded_wei"),
            total_wei(when(is_withdrawn, col("kept_wei"))).alias("withdrawn_wei"),
            total_wei(when(~is_withdrawn, col("kept_wei"))).alias("balance_wei"),
            bool_or(is_accepted("withdraw")).alias("emptied"),
            F.max("block_number").alias("last_block"),
        )
    )
