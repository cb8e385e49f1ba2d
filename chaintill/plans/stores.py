"""Query plans that derive store ledgers from contract calls."""

from pyspark.sql import DataFrame, SparkSession

from chaintill.jobs.settlement import settle
from chaintill.operators import ledger
from chaintill.sources.tables import read_table, read_tables
from chaintill.storage import Scratch


def _read_calls_and_products(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "contract_calls", "products")


def contract_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's settled purchases, revenue, refunds, withdrawals and balance."""
    return settle(spark, folder, Scratch(spark, "ledger").path)


def validate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Label each purchase call as accepted or with the first validation rule it fails."""
    validated = ledger.validate_purchases(*_read_calls_and_products(spark, folder))
    return validated.select(
        "transaction_hash", "product_id", "quantity", "value_wei", "status"
    )


def price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the unit price of the product referenced by each call."""
    return ledger.lookup_prices(*_read_calls_and_products(spark, folder))


def settle_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amount due, amount paid and refund for each accepted purchase."""
    calls, products = _read_calls_and_products(spark, folder)
    accepted = ledger.get_accepted_purchases(
        calls, products, "contract_address", "sender"
    )
    return ledger.compute_settlements(accepted)


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the expected event log for each accepted purchase."""
    return ledger.build_purchase_events(*_read_calls_and_products(spark, folder))


def authorize_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each withdrawal was sent by the contract's owner."""
    calls, owners = read_tables(spark, folder, "contract_calls", "contract_owners")
    return ledger.authorize_withdrawals(calls, owners)


def contract_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the purchase count and gross revenue for each store with at least one sale."""
    return ledger.contract_totals(*_read_calls_and_products(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's running purchase count and gross revenue per accepted purchase."""
    return ledger.compute_running_totals(*_read_calls_and_products(spark, folder))


def contract_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's balance after every call, with the amount retained or withdrawn."""
    calls, products = _read_calls_and_products(spark, folder)
    classified = ledger.classify_calls(
        calls, products, read_table(spark, folder, "contract_owners")
    )
    return ledger.balances(classified, ledger.call_ordering(calls)).select(
        "transaction_hash",
        "contract_address",
        "kept_wei",
        "withdrawn_wei",
        "balance_wei",
    )


def net_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's daily gross revenue, split into refunds and net revenue."""
    return ledger.compute_daily_net_revenue(*_read_calls_and_products(spark, folder))
