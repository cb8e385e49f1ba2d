"""Wallet and funding transfer analytics. Addresses are compared and returned in lowercase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, lower, when

from chaintill.functions.money import eth_to_wei, total_wei
from chaintill.operators import graph
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.joins import prepare_lookup
from chaintill.operators.ledger import get_accepted_purchases


def _build_edges(transfers: DataFrame) -> DataFrame:
    with_recipient = transfers.dropna(subset="recipient")
    return with_recipient.select(
        lower("sender").alias("source"), lower("recipient").alias("target")
    )


def convert_transfers_to_wei(transfers: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate transfers and add the exact wei equivalent of each ETH amount."""
    deduplicated = select_distinct(
        transfers, "transaction_hash", *extra_columns, "amount_eth"
    )
    return deduplicated.withColumn("amount_wei", eth_to_wei(col("amount_eth")))


def compute_wallet_balances(
    transfers: DataFrame, calls: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each wallet's received, sent and spent (after refunds) totals and net balance."""
    transfer_entries = convert_transfers_to_wei(
        transfers, "sender", "recipient"
    ).unpivot("amount_wei", ["sender", "recipient"], "role", "address")
    purchases = get_accepted_purchases(calls, products, "sender")
    purchase_entries = purchases.select("expected_wei", lit("buyer"), "sender").toDF(
        *transfer_entries.columns
    )
    received, sent, spent = [
        total_wei(when(col("role") == role, col("amount_wei")))
        for role in ("recipient", "sender", "buyer")
    ]
    return (
        transfer_entries.dropna(subset="address")
        .union(purchase_entries)
        .groupBy(lower("address").alias("address"))
        .agg(
            received.alias("received_wei"),
            sent.alias("sent_wei"),
            spent.alias("spent_wei"),
            (received - sent - spent).alias("net_wei"),
        )
    )


def compute_funding_hops(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Find each wallet's nearest store owner in the transfer graph and its distance in hops."""
    sources = owners.select(lower("owner").alias("node"))
    distances = graph.nearest_sources(_build_edges(transfers), sources)
    return distances.withColumnsRenamed({"node": "address", "origin": "nearest_owner"})


def compute_wallet_pagerank(transfers: DataFrame) -> DataFrame:
    """Compute each wallet's PageRank centrality in the directed transfer graph."""
    return graph.page_rank(_build_edges(transfers)).withColumnRenamed("node", "address")


def cluster_wallets(
    transfers: DataFrame, owners: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Cluster wallets by connected component, adding each cluster's size and total spend.

    Owners are excluded because they fund unrelated wallets and would merge separate clusters.
    """
    owner_addresses = owners.select(lower("owner"))
    edges = _build_edges(transfers)
    for endpoint in edges.columns:
        edges = edges.join(owner_addresses.toDF(endpoint), endpoint, "left_anti")
    transfer_addresses = transfers.select(
        explode(array("sender", "recipient")), lit(None)
    )
    wallets = (
        purchases.select("buyer_address", "price_wei")
        .union(transfer_addresses)
        .dropna(subset="buyer_address")
        .groupBy(lower("buyer_address").alias("node"))
        .agg(total_wei("price_wei").alias("spent"))
        .join(owner_addresses.toDF("node"), "node", "left_anti")
        .join(graph.connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = wallets.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("spent").alias("cluster_spent_wei"),
    )
    members = wallets.select(col("node").alias("address"), "component")
    return members.join(prepare_lookup(clusters), "component").drop("component")
