"""Settle all store contract calls into a ledger and reconcile its balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chaintill.functions.money import negated
from chaintill.operators import ledger
from chaintill.session import run_concurrently
from chaintill.sources.tables import read_tables
from chaintill.sources.published import publish
from chaintill.storage import Scratch


class BalanceMismatchError(ValueError):
    """Raised when a contract's receipts don't equal its refunds plus withdrawals plus balance."""


def settle(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Settle all store contract calls and return the totals per contract.

    Publishes `settled_purchases`, `rejected_calls`, `withdrawals` and `contract_totals` only if
    the balances reconcile.
    """
    table_names = ("contract_calls", "products", "contract_owners")
    calls, products, owners = read_tables(spark, input_folder, *table_names)
    with Scratch(spark, "ledger") as scratch:
        classified_calls, ordering, store_count = run_concurrently(
            spark,
            lambda: scratch.keep(ledger.classify_calls(calls, products, owners)),
            lambda: ledger.call_ordering(calls),
            owners.count,
        )
        accepted = classified_calls.filter(ledger.is_accepted("purchase"))
        rejected = classified_calls.filter(col("status") != "accepted").drop(
            "paid_wei", "kept_wei"
        )
        withdrawals = ledger.balances(classified_calls, ordering).filter("withdraws")
        totals = ledger.compute_closing_balances(classified_calls, store_count)
        published = publish(
            output_folder,
            lambda staged: require_reconciled_balances(
                staged["settled_purchases"],
                staged["withdrawals"],
                staged["contract_totals"],
            ),
            settled_purchases=ledger.compute_settlements(
                accepted.withColumnRenamed("kept_wei", "expected_wei")
            ),
            rejected_calls=rejected.withColumnRenamed("status", "reason"),
            withdrawals=withdrawals.select(
                "contract_address", *ledger.CALL_ORDER, "withdrawn_wei"
            ),
            contract_totals=totals.drop("emptied", "last_block"),
        )
    return published["contract_totals"]


def require_reconciled_balances(
    settled: DataFrame, withdrawals: DataFrame, totals: DataFrame
) -> None:
    """Raise unless each contract's revenue minus its refunds and withdrawals equals its balance."""
    expected_outflow = (col("total_revenue_wei") - col("balance_wei")).alias("wei")
    discrepancies = (
        totals.select("contract_address", expected_outflow)
        .union(settled.select("contract_address", negated(col("refund_wei"))))
        .union(withdrawals.select("contract_address", negated(col("withdrawn_wei"))))
        .groupBy("contract_address")
        .agg(F.sum("wei").alias("wei"))
    )
    if mismatch := discrepancies.filter("wei != 0").first():
        raise BalanceMismatchError(
            f"{mismatch.contract_address} is off by {mismatch.wei} wei"
        )
