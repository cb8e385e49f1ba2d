"""Lookups on stored rows. Each criterion is a simple predicate that Spark applies at scan time.

- `contract` and `buyer` are case-insensitive. In warehouse tables they are compared with a
  lowercase column, whose Bloom filters let Parquet skip row groups without the address.
- `blocks` is inclusive and `time` is end-exclusive. Either bound of each may be None.
- `transaction` is a transaction hash as stored, and `key` is a (hash, log index) pair.
"""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from chaintill.functions.times import timestamp_literal
from chaintill.operators.blocks import is_in_block_range
from chaintill.schemas import ADDRESS_KEY

BlockRange = tuple[int | None, int | None]
TimeRange = tuple[datetime | None, datetime | None]
LogKey = tuple[str, int]


def matches_log_criteria(
    raw_logs: DataFrame, *, contract: str | None = None, **criteria
) -> Column:
    """Return a predicate for raw logs that match all given criteria."""
    return _build_predicate(
        raw_logs, ("contract_address", contract), "block_timestamp", **criteria
    )


def matches_purchase_criteria(
    purchases: DataFrame,
    *,
    buyer: str | None = None,
    product: int | None = None,
    **criteria,
) -> Column:
    """Return a predicate for purchases that match all given criteria."""
    predicate = _build_predicate(
        purchases, ("buyer_address", buyer), "event_timestamp", **criteria
    )
    return predicate if product is None else predicate & (col("product_id") == product)


def lookup_raw_logs(raw_logs: DataFrame, **criteria) -> DataFrame:
    """Filter raw logs by optional `contract`, `blocks`, `time`, `transaction` and `key`."""
    return raw_logs.filter(matches_log_criteria(raw_logs, **criteria))


def lookup_purchases(purchases: DataFrame, **criteria) -> DataFrame:
    """Filter purchases by `buyer`, `product`, `blocks`, `time`, `transaction` and `key`."""
    return purchases.filter(matches_purchase_criteria(purchases, **criteria))


def _build_predicate(
    df: DataFrame,
    address: tuple[str, str | None],
    clock: str,
    *,
    blocks: BlockRange | None = None,
    time: TimeRange | None = None,
    transaction: str | None = None,
    key: LogKey | None = None,
) -> Column:
    conditions = [is_in_block_range(df, *(blocks or ()))]
    address_col, address_value = address
    if address_value is not None:
        lower_address = (
            col(ADDRESS_KEY) if ADDRESS_KEY in df.columns else lower(address_col)
        )
        conditions.append(lower_address == address_value.lower())
    start, end = time or (None, None)
    if start is not None:
        conditions.append(col(clock) >= timestamp_literal(start))
    if end is not None:
        conditions.append(col(clock) < timestamp_literal(end))
    if transaction is not None:
        conditions.append(col("transaction_hash") == transaction)
    if key is not None:
        conditions += [col("transaction_hash") == key[0], col("log_index") == key[1]]
    return reduce(and_, conditions)
