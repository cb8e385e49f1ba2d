"""Incrementally maintain each store's counters and balance from a stream of contract calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chaintill.functions.money import wei
from chaintill.operators.ledger import compute_closing_balances, classify_calls
from chaintill.schemas import TABLES
from chaintill.sources.tables import AppendTable, empty_table
from chaintill.sources.published import PublishedTable
from chaintill.storage import Scratch
from chaintill.streaming.sinks import POLL_SECONDS, writer

STATE_SCHEMA = """
    contract_address string, total_purchases bigint, total_revenue_wei decimal(38,0),
    withdrawn_wei decimal(38,0), balance_wei decimal(38,0), last_block bigint
"""


def update_state(state: DataFrame, batch_balances: DataFrame) -> DataFrame:
    """Merge one batch's closing balances with the state, returning only the affected contracts.

    If the batch emptied a contract, its first withdrawal also includes the previous balance.
    """
    joined = batch_balances.join(
        state.select("contract_address", struct("*").alias("before")),
        "contract_address",
        "left",
    )

    def running_total(name: str) -> Column:
        return col(name) + coalesce(f"before.{name}", lit(0))

    withdrawn_balance = coalesce(
        when(col("emptied"), col("before.balance_wei")), wei(0)
    )
    return joined.select(
        "contract_address",
        running_total("total_purchases").alias("total_purchases"),
        running_total("total_revenue_wei").alias("total_revenue_wei"),
        (running_total("withdrawn_wei") + withdrawn_balance).alias("withdrawn_wei"),
        (running_total("balance_wei") - withdrawn_balance).alias("balance_wei"),
        "last_block",
    )


class ContractBalances:
    """Maintains the per-contract `state` table and publishes it after every micro-batch.

    Each batch is aggregated per contract in parallel and then merged into the state, so a
    high-volume store doesn't bottleneck on one stateful task. All calls are also appended to
    `applied_calls`. If a late or duplicate call arrives at or before its contract's last processed
    block, that contract is recomputed from this history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, owners: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self.products = products
        self.owners = owners
        self._store_count = owners.count()
        self.state = PublishedTable(spark, folder, "state", ["contract_address"])
        self.applied_calls = AppendTable(
            spark, folder, "applied_calls", TABLES["contract_calls"]
        )

    def read(self) -> DataFrame:
        if not self.state.exists():
            return empty_table(self.spark, StructType.fromDDL(STATE_SCHEMA))
        return self.state.read()

    def follow(
        self, calls: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        stream_writer = writer(calls, f"{self.folder}/_checkpoint", poll_seconds)
        return stream_writer.foreachBatch(self.apply).start()

    def apply(self, calls: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state, skipping it if it was already committed."""
        if self.state.covers(batch_id):
            return
        # A failed attempt may have appended these calls already, but duplicates count only once.
        self.applied_calls.append(calls)
        state = self.read()
        with Scratch(self.spark, "late") as scratch:
            late_contracts, stats = scratch.keep_measured(
                _contracts_with_late_calls(calls, state)
            )
            if stats["count"]:
                same_contract = lower("contract_address") == col("contract")
                history = self.applied_calls.read().join(
                    late_contracts, same_contract, "left_semi"
                )
                calls = history.unionByName(calls.select(*history.columns))
                state = state.join(late_contracts, same_contract, "left_anti")
            classified = classify_calls(calls, self.products, self.owners)
            self.state.upsert(
                update_state(
                    state, compute_closing_balances(classified, self._store_count)
                ),
                batch_id,
            )


def _contracts_with_late_calls(calls: DataFrame, state: DataFrame) -> DataFrame:
    first_blocks = calls.groupBy(lower("contract_address").alias("contract")).agg(
        F.min("block_number").alias("first_block")
    )
    joined = first_blocks.join(state, col("contract") == col("contract_address"))
    return joined.filter("first_block <= last_block").select("contract")
