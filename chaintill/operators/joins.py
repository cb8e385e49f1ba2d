"""Shared join helpers and the library's broadcast threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

# About 30 MB for narrow rows, such as keys or totals.
MAX_BROADCAST_ROWS = 200_000
# Config key for the maximum rows per join key that a salted join sends to one task.
ROWS_PER_SALT = "spark.chaintill.rowsPerSalt"
# Any remaining key has under 1/128 of the rows and is left to adaptive query execution (AQE).
_MAX_SALTED_KEYS = 128


def anti_join(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return rows whose key is not in `existing`. If `nullable`, use null-safe equality."""
    if not nullable:
        return df.join(existing.select(*key_cols), list(key_cols), "left_anti")
    existing_keys = existing.select(
        [col(name).alias(f"stored_{name}") for name in key_cols]
    )
    join_condition = [col(name).eqNullSafe(col(f"stored_{name}")) for name in key_cols]
    return df.join(existing_keys.distinct(), join_condition, "left_anti")


def prepare_lookup(totals: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Prepare per-key totals for a join back to a potentially skewed DataFrame.

    Broadcast the totals if `max_rows` is within the broadcast threshold. Otherwise rebalance them,
    because AQE only splits a skewed partition if both join sides come directly from a shuffle.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        return broadcast(totals)
    return totals.hint("rebalance")


def salts_per_key(df: DataFrame, key: str) -> Column:
    """Return the number of salt buckets per `key` based on its row count; 1 unless skewed."""
    rows_per_salt = int(df.sparkSession.conf.get(ROWS_PER_SALT, "10000"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    skewed_keys = counts.filter(col("count") > rows_per_salt).orderBy(
        desc("count"), key
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(4 * num_partitions)).cast(
        "int"
    )
    entries = collect_list(struct(key, num_salts))
    salt_map = skewed_keys.limit(_MAX_SALTED_KEYS).agg(map_from_entries(entries))
    return coalesce(try_element_at(salt_map.scalar(), col(key)), lit(1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    num_salts: Column,
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform an inner, left or semi join, salting `df` with a hash of `salt_cols`.

    Each `lookup` row is replicated across its key's `num_salts` salt buckets.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated = lookup.withColumn("_salt", num_salts).withColumn(
        "_salt", explode(sequence(lit(0), col("_salt") - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
