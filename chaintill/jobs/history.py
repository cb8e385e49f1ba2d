"""Publish and query the address history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators import history
from chaintill.sources.published import PublishedTable, read_published
from chaintill.sources.tables import read_tables
from chaintill.sources.warehouse import Warehouse
from chaintill.storage import Scratch

_TABLE_NAME = "address_history"


def build_history(
    spark: SparkSession, input_folder: str, warehouse_folder: str, output_folder: str
) -> DataFrame:
    """Rebuild the history of every address's purchases, logs, calls and transfers."""
    tables = Warehouse(spark, warehouse_folder).committed()
    calls, transfers = read_tables(
        spark, input_folder, "contract_calls", "wallet_transfers"
    )
    with Scratch(spark, "history") as scratch:
        entries, stats = scratch.keep_measured(
            history.history_entries(
                tables["purchases"], tables["raw_logs"], calls, transfers
            )
        )
        numbered_entries = history.assign_entry_numbers(entries, stats["count"])
        return PublishedTable(spark, output_folder, _TABLE_NAME).replace(
            numbered_entries
        )


def show_history(
    spark: SparkSession,
    output_folder: str,
    addresses: Sequence[str],
    role: str | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Return the entries for the given addresses from the published history table."""
    entries = read_published(spark, output_folder, _TABLE_NAME)
    matching_entries = history.filter_history(
        entries, addresses, role, from_block, to_block
    )
    return matching_entries.orderBy("address", "entry_number")
