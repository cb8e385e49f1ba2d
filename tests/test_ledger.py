"""Tests for the store contract rules against a sequential reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chaintill.jobs import settlement
from chaintill.operators import ledger
from chaintill.operators.logs import decode_purchases
from chaintill.sources.published import read_published
from chaintill.streaming.balances import ContractBalances
from tests.builders import (
    ANN,
    BO,
    MILLI_ETH,
    OTHER_STORE,
    OWNER,
    OWNERS,
    PRODUCTS,
    STORE,
    append_parquet_files,
    at,
    call,
    listed,
    log,
    table,
    values,
)

PRICES = {row["product_id"]: row["base_price_wei"] for row in PRODUCTS}
TOTAL_COLUMNS = ("total_purchases", "total_revenue_wei", "withdrawn_wei", "balance_wei")


def random_calls() -> list[dict]:
    rng = random.Random(5)
    calls = [
        call(
            index,
            method=rng.choice([*["purchase"] * 8, "withdraw", "Purchase", None]),
            product=rng.choice([*PRICES, 2, None]),
            quantity=rng.choice([1, 1, 2, 3, 0, -1, None]),
            value=rng.choice([0, MILLI_ETH, 30 * MILLI_ETH, 2**80]),
            contract_address=rng.choice([STORE, STORE.upper(), OTHER_STORE]),
            sender=rng.choice([OWNER, OWNER.upper(), ANN]),
            block_number=rng.choice([5, rng.randrange(12)]),
            tx_index=rng.randrange(4),
        )
        for index in range(400)
    ]
    return calls + calls[:40]


def apply_calls_sequentially(
    calls: list[dict],
) -> tuple[list[tuple], dict[str, Counter]]:
    """Return (hash, retained, withdrawn, running balance) per call, and totals per contract."""
    history = []
    totals_by_contract = defaultdict(Counter)
    unique_calls = {row["transaction_hash"]: row for row in calls}.values()
    for row in sorted(
        unique_calls, key=lambda row: [row[column] for column in ledger.CALL_ORDER]
    ):
        contract = row["contract_address"].lower()
        retained = 0
        withdrawn = 0
        totals = totals_by_contract[contract]
        if row["method"] == "purchase":
            is_valid = row["product_id"] in PRICES and (row["quantity"] or 0) > 0
            if (
                is_valid
                and row["value_wei"] >= PRICES[row["product_id"]] * row["quantity"]
            ):
                retained = PRICES[row["product_id"]] * row["quantity"]
                totals.update(total_purchases=1, total_revenue_wei=row["value_wei"])
            else:
                totals.update(rejected_calls=1)
        elif row["method"] == "withdraw":
            if (contract, row["sender"].lower()) == (STORE, OWNER):
                withdrawn = totals["balance_wei"]
            else:
                totals.update(rejected_calls=1)
        totals.update(withdrawn_wei=withdrawn, balance_wei=retained - withdrawn)
        history.append(
            (row["transaction_hash"], retained, withdrawn, totals["balance_wei"])
        )
    return sorted(history), totals_by_contract


def get_contract_totals(
    totals_by_contract: dict[str, Counter], *columns: str
) -> list[tuple]:
    return sorted(
        (contract, *[totals[col] for col in columns])
        for contract, totals in totals_by_contract.items()
    )


@pytest.fixture
def products(spark):
    return table(spark, "products", PRODUCTS)


@pytest.fixture
def owners(spark):
    return table(spark, "contract_owners", OWNERS)


def test_purchase_status_reports_first_failed_validation_rule(spark):
    products_df = table(spark, "products", [*PRODUCTS, (8, "Yacht", 10**37)])
    cases = [
        ("invalid_product", {"product": 2, "quantity": 0}),
        ("invalid_product", {"product": None}),
        ("invalid_quantity", {"quantity": None}),
        ("invalid_quantity", {"quantity": -1, "value": 0}),
        ("insufficient_payment", {"quantity": 2, "value": 2 * MILLI_ETH - 1}),
        ("insufficient_payment", {"product": 8, "quantity": 100, "value": 10**38 - 1}),
        ("accepted", {"quantity": 2, "value": 2 * MILLI_ETH}),
        ("accepted", {"product": 7, "value": 0}),
    ]
    calls = [call(index, **overrides) for index, (_, overrides) in enumerate(cases)]
    result_df = ledger.validate_purchases(
        table(spark, "contract_calls", calls * 2), products_df
    )
    assert listed(result_df.orderBy("transaction_hash"), "status") == [
        status for status, _ in cases
    ]


def test_only_contract_owner_can_withdraw(spark, owners):
    calls = [
        call(1, "withdraw", sender=OWNER.upper()),
        call(2, "withdraw", sender=ANN),
        call(3, "withdraw", contract_address=OTHER_STORE),
    ]
    result_df = ledger.authorize_withdrawals(
        table(spark, "contract_calls", calls), owners
    )
    statuses = listed(result_df.orderBy("transaction_hash"), "status")
    assert statuses == ["accepted", "not_owner", "unknown_contract"]


@pytest.mark.usefixtures("tiny_slices")
def test_running_balances_match_sequential_reference(spark, products, owners):
    calls_df = table(spark, "contract_calls", random_calls())
    classified_df = ledger.classify_calls(calls_df, products, owners)
    history_df = ledger.balances(classified_df, ledger.call_ordering(calls_df))
    actual = values(
        history_df, "transaction_hash", "kept_wei", "withdrawn_wei", "balance_wei"
    )
    assert actual == apply_calls_sequentially(random_calls())[0]


@pytest.mark.parametrize("store_count", [1, None])
def test_closing_balances_are_independent_of_join_strategy(
    spark, products, owners, store_count
):
    classified_df = ledger.classify_calls(
        table(spark, "contract_calls", random_calls()), products, owners
    )
    actual = values(
        ledger.compute_closing_balances(classified_df, store_count),
        "contract_address",
        *TOTAL_COLUMNS,
    )
    assert actual == get_contract_totals(
        apply_calls_sequentially(random_calls())[1], *TOTAL_COLUMNS
    )


def test_settlement_detail_tables_reconcile_with_totals(spark, folder):
    append_parquet_files(
        folder, contract_calls=random_calls(), products=PRODUCTS, contract_owners=OWNERS
    )
    _, totals_by_contract = apply_calls_sequentially(random_calls())

    totals_df = settlement.settle(spark, folder, f"{folder}/out")

    columns = (*TOTAL_COLUMNS, "rejected_calls")
    assert values(totals_df, "contract_address", *columns) == get_contract_totals(
        totals_by_contract, *columns
    )
    settled_df, rejected_df, withdrawals_df = [
        read_published(spark, f"{folder}/out", name)
        for name in ("settled_purchases", "rejected_calls", "withdrawals")
    ]
    grand_totals = sum(totals_by_contract.values(), Counter())
    assert settled_df.count() == grand_totals["total_purchases"]
    assert rejected_df.dropna(subset="reason").count() == grand_totals["rejected_calls"]
    assert (
        sum(listed(withdrawals_df, "withdrawn_wei"))
        == grand_totals["withdrawn_wei"]
        > 0
    )
    mismatched_df = totals_df.withColumn("balance_wei", F.col("balance_wei") + 1)
    with pytest.raises(settlement.BalanceMismatchError):
        settlement.require_reconciled_balances(
            settled_df, withdrawals_df, mismatched_df
        )


def test_streaming_balances_handle_restarts_replays_and_late_calls(
    spark, products, owners, folder
):
    calls = random_calls()
    late_call = call(999, block_number=0)
    batches = [
        [row for row in calls if row["block_number"] // 5 == index]
        for index in range(3)
    ]
    batches[2] += [late_call, batches[0][0]]

    for batch_id in (0, 1, 1, 2):
        balances = ContractBalances(spark, folder, products, owners)
        balances.apply(table(spark, "contract_calls", batches[batch_id]), batch_id)

    expected = get_contract_totals(
        apply_calls_sequentially([*calls, late_call])[1], *TOTAL_COLUMNS
    )
    assert values(balances.read(), "contract_address", *TOTAL_COLUMNS) == expected


def test_purchase_event_encoding_round_trips(spark, products):
    amounts = [3 * MILLI_ETH, 2**63, 10**38 - 1]
    calls = [
        call(n, quantity=3, value=amount, sender=BO) for n, amount in enumerate(amounts)
    ]
    unencodable = [
        call(7, sender="0x12"),
        call(8, block_timestamp=at(-(10**10))),
        call(9, value=0),
    ]
    events_df = ledger.build_purchase_events(
        table(spark, "contract_calls", calls + unencodable), products
    )
    decoded_df = decode_purchases(events_df.withColumn("log_index", lit(0)))
    assert events_df.count() == 3
    assert values(
        decoded_df, "price_wei", "buyer_address", "quantity", "event_timestamp"
    ) == [(amount, BO, 3, at(index)) for index, amount in enumerate(amounts)]
