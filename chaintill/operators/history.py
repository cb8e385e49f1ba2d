"""Per-address activity history across purchases, logs, calls and transfers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, lower, nvl, struct

from chaintill.functions.money import WEI, eth_to_wei, wei
from chaintill.operators.blocks import filter_block_range
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.ordered import Ordering, RunningSum

ROLES = ("buyer", "contract", "caller", "callee", "payer", "payee")
_LOCATION_COLUMNS = ["block_number", "transaction_hash"]
_ENTRY_COLUMNS = ["role", *_LOCATION_COLUMNS, "log_index", "amount_wei"]


def _explode_roles(df: DataFrame, amount: Column, **role_cols: str) -> DataFrame:
    """Explode each row into one entry per role. `role_cols` maps roles to address columns."""
    role_structs = [
        struct(lower(column), lit(role)) for role, column in role_cols.items()
    ]
    log_index = col("log_index") if "log_index" in df.columns else lit(None).cast("int")
    exploded = df.select(
        inline(array(*role_structs)), *_LOCATION_COLUMNS, log_index, amount
    )
    return exploded.toDF("address", *_ENTRY_COLUMNS).filter("address IS NOT NULL")


def history_entries(
    purchases: DataFrame, raw_logs: DataFrame, calls: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return one row per event and `role`, with the participant's lowercase `address`."""
    calls = select_distinct(
        calls, *_LOCATION_COLUMNS, "sender", "contract_address", "value_wei"
    )
    transfers = select_distinct(
        transfers, *_LOCATION_COLUMNS, "sender", "recipient", "amount_eth"
    )
    entry_dfs = [
        _explode_roles(purchases, col("price_wei"), buyer="buyer_address"),
        _explode_roles(raw_logs, lit(None).cast(WEI), contract="contract_address"),
        _explode_roles(
            calls, col("value_wei"), caller="sender", callee="contract_address"
        ),
        _explode_roles(
            transfers, eth_to_wei(col("amount_eth")), payer="sender", payee="recipient"
        ),
    ]
    return reduce(DataFrame.union, entry_dfs)


def assign_entry_numbers(entries: DataFrame, count: int | None = None) -> DataFrame:
    """Add a 1-based `entry_number` per address, splitting skewed addresses across tasks.

    Partitions are sorted by address so that each stored page covers a narrow address range.
    """
    # Entries that tie on location and role have nulls in the same columns, so filling is safe.
    tiebreakers = {
        "position": nvl("log_index", lit(0)),
        "amount": nvl("amount_wei", wei(0)),
    }
    sortable = entries.withColumns(tiebreakers)
    ordering = Ordering.fit(
        sortable, ["address"], [*_LOCATION_COLUMNS, "role", *tiebreakers], count
    )
    numbered = ordering.running(sortable, {"entry_number": RunningSum(lit(1))})
    sort_cols = ["address", "entry_number"]
    return numbered.select(*sort_cols, *_ENTRY_COLUMNS).sortWithinPartitions(*sort_cols)


def filter_history(
    history: DataFrame,
    addresses: Sequence[str],
    role: str | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Filter history by address, ignoring case. Predicate pushdown skips non-matching pages."""
    matches_address = col("address").isin([address.lower() for address in addresses])
    filtered = filter_block_range(history.filter(matches_address), from_block, to_block)
    return filtered if role is None else filtered.filter(col("role") == role)
