"""Queries for wallet balances, funding sources and clusters."""

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators import wallets
from chaintill.sources.tables import read_table, read_tables


def eth_to_wei(spark: SparkSession, folder: str) -> DataFrame:
    """Return each funding transfer's ETH amount and its exact wei equivalent."""
    return wallets.convert_transfers_to_wei(
        read_table(spark, folder, "wallet_transfers")
    )


def wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wallet funding net of outgoing transfers and purchases, to identify low balances."""
    tables = read_tables(
        spark, folder, "wallet_transfers", "contract_calls", "products"
    )
    return wallets.compute_wallet_balances(*tables)


def funding_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transfer hops to each wallet from the nearest owner that funded it."""
    return wallets.compute_funding_hops(
        *read_tables(spark, folder, "wallet_transfers", "contract_owners")
    )


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets linked by transfers so a customer with multiple wallets is reported once."""
    tables = read_tables(
        spark, folder, "wallet_transfers", "contract_owners", "purchases"
    )
    return wallets.cluster_wallets(*tables)


def wallet_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's PageRank in the transfer graph."""
    return wallets.compute_wallet_pagerank(
        read_table(spark, folder, "wallet_transfers")
    )
