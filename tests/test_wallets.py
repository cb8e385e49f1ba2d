"""Tests for funding graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from chaintill.operators import wallets
from chaintill.session import overridden
from chaintill.storage import Scratch
from tests.builders import (
    ANN,
    BO,
    MILLI_ETH,
    PRODUCTS,
    call,
    listed,
    purchase,
    table,
    transfer,
    values,
    wallet,
)

OWNERS = [wallet(1), wallet(2), wallet(999)]


def random_edges(chain_length: int) -> list[tuple[str, str]]:
    """Generate a sparse graph with a hub, a long chain, a cycle, duplicate edges and self-loops."""
    rng = random.Random(8)
    chain = [2, *rng.sample(range(1000, 2000), chain_length)]
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(100)]
    pairs += [(1, spoke) for spoke in range(0, 120, 3)] + list(zip(chain, chain[1:]))
    pairs += [(500, 501), (501, 502), (502, 500), (600, 600), (2, 3), *pairs[:10]]
    return [(wallet(source), wallet(target)) for source, target in pairs]


def make_transfers_df(spark, edges: list[tuple[str, str]]):
    rows = [
        transfer(n, source.upper(), target) for n, (source, target) in enumerate(edges)
    ]
    return table(spark, "wallet_transfers", [*rows, transfer(9999, wallet(700), None)])


@pytest.fixture
def owners(spark):
    return table(
        spark, "contract_owners", [(f"store of {owner}", owner) for owner in OWNERS]
    )


def test_funding_hops_match_breadth_first_search(spark, owners):
    edges = random_edges(chain_length=7)
    expected = {owner: (0, owner) for owner in OWNERS}
    for _ in edges:
        for source, target in edges:
            if source in expected:
                candidate = (expected[source][0] + 1, expected[source][1])
                expected[target] = min(candidate, expected.get(target, candidate))
    hops_df = wallets.compute_funding_hops(make_transfers_df(spark, edges), owners)
    assert values(hops_df) == sorted(
        (address, *nearest) for address, nearest in expected.items()
    )


def test_funding_hops_avoid_broadcast_joins(spark, owners, monkeypatch):
    plans, original_keep = [], Scratch.keep

    def capture_plan(scratch, df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", capture_plan)
    edges = [(wallet(1), wallet(5)), (wallet(5), wallet(6))]
    hops_df = wallets.compute_funding_hops(make_transfers_df(spark, edges), owners)

    assert values(hops_df, "hops") == [0, 0, 0, 1, 2]
    assert sum("Join" in plan for plan in plans) == 3
    assert not any("Broadcast" in plan for plan in plans)


def test_wallet_clusters_match_connected_components(spark, owners):
    edges = random_edges(chain_length=400)
    spent = {wallet(500): 5, wallet(501): 2**70, wallet(800): 1, wallet(1): 9}
    nodes = {wallet(700), *spent, *[node for edge in edges for node in edge]} - set(
        OWNERS
    )
    components = {address: {address} for address in nodes}
    for source, target in edges:
        if {source, target} <= nodes:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    purchases_df = table(
        spark, "purchases", [purchase(0, buyer, amount=spent[buyer]) for buyer in spent]
    )

    # With tiny Arrow batches no task sees a whole cluster, so merging takes several iterations.
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        clusters_df = wallets.cluster_wallets(
            make_transfers_df(spark, edges), owners, purchases_df
        )

    assert values(clusters_df) == sorted(
        (
            address,
            min(members),
            len(members),
            sum(spent.get(member, 0) for member in members),
        )
        for address, members in components.items()
    )


def test_pagerank_matches_twenty_power_iterations(spark):
    edges = random_edges(chain_length=30)
    recipients = defaultdict(set)
    for source, target in edges:
        if source != target:
            recipients[source].add(target)
    nodes = set(recipients).union(*recipients.values())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for node in nodes:
            targets = recipients.get(node, nodes)
            contributions.update(dict.fromkeys(targets, scores[node] / len(targets)))
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual = dict(
        listed(wallets.compute_wallet_pagerank(make_transfers_df(spark, edges)))
    )
    assert actual == pytest.approx(scores, rel=1e-10)


def test_wallet_balance_is_inflows_minus_outflows_and_purchases(spark):
    rows = [
        *[transfer(1, ANN, BO, Decimal("1.000000000000000001"))] * 2,
        transfer(2, BO.lower(), BO, 2),
        transfer(3, BO, None, 1),
        transfer(4, ANN, BO, None),
    ]
    calls_df = table(
        spark, "contract_calls", [call(1, value=9 * MILLI_ETH), call(2, value=1)]
    )
    balances_df = wallets.compute_wallet_balances(
        table(spark, "wallet_transfers", rows),
        calls_df,
        table(spark, "products", PRODUCTS),
    )
    assert values(balances_df) == [
        (ANN.lower(), 0, 10**18 + 1, MILLI_ETH, -(10**18) - 1 - MILLI_ETH),
        (BO.lower(), 3 * 10**18 + 1, 3 * 10**18, 0, 1),
    ]
