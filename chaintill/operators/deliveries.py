"""Deduplicate log deliveries to one row per log and assign sequential IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from chaintill.functions import hexadecimal as hx
from chaintill.operators.dedupe import first_per_key
from chaintill.operators.ordered import Ordering, RunningSum
from chaintill.schemas import LOG_KEY


def pack_keys(df: DataFrame) -> DataFrame:
    """Convert the transaction hash to binary, since hex strings compress poorly in a shuffle."""
    return df.withColumn("transaction_hash", hx.pack_hex("transaction_hash"))


def unpack_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("transaction_hash", hx.unpack_hex("transaction_hash"))


def first_deliveries(
    deliveries: DataFrame,
    value_cols: Sequence[Column | str],
    priority_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return each log's first delivery, ordered by `priority_cols`, `received_at`, `value_cols`."""
    return first_per_key(
        deliveries, LOG_KEY, [*priority_cols, "received_at", *value_cols]
    )


def assign_ids(df: DataFrame, ordering: Ordering, after: int = 0) -> DataFrame:
    """Assign consecutive IDs according to `ordering`, starting at `after + 1`."""
    numbered = ordering.running(df.drop("id"), {"id": RunningSum(lit(1))})
    return numbered.withColumn("id", col("id") + after)
