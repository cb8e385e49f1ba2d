"""Block timestamps, block ranges and indexing progress."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    max_by,
    when,
)

from chaintill.functions import times
from chaintill.functions.numeric import floor_div
from chaintill.operators.dedupe import select_distinct
from chaintill.operators.joins import salted_join, salts_per_key
from chaintill.operators.ordered import LastNonNull, Ordering
from chaintill.schemas import LOG_KEY, BLOCKS_PER_RANGE

# Number of blocks per partition in stored tables.
BUCKET_BLOCKS = 100_000

# Each range may require a request, so keep tasks small enough to retry cheaply.
_RANGES_PER_TASK = 400
_MAX_RANGE_TASKS = 5000


def block_bucket() -> Column:
    return floor_div(col("block_number"), BUCKET_BLOCKS).alias("block_bucket")


def is_in_block_range(
    df: DataFrame, from_block: int | None = None, to_block: int | None = None
) -> Column:
    """Build a predicate for an inclusive block range. Both bounds are optional.

    Also filters on `block_bucket`, if present, to enable partition pruning.
    """
    condition = lit(True)
    has_bucket = "block_bucket" in df.columns
    if from_block is not None:
        condition &= col("block_number") >= from_block
        if has_bucket:
            condition &= col("block_bucket") >= from_block // BUCKET_BLOCKS
    if to_block is not None:
        condition &= col("block_number") <= to_block
        if has_bucket:
            condition &= col("block_bucket") <= to_block // BUCKET_BLOCKS
    return condition


def filter_block_range(
    df: DataFrame, from_block: int | None = None, to_block: int | None = None
) -> DataFrame:
    return df.filter(is_in_block_range(df, from_block, to_block))


def block_span(df: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum block numbers, or (None, None) if there are none."""
    return tuple(df.agg(F.min("block_number"), F.max("block_number")).first())


def block_times(blocks: DataFrame) -> DataFrame:
    """Return one row per block with its `block_timestamp`, null if the epoch is invalid."""
    return select_distinct(blocks, "block_number", "block_epoch").select(
        "block_number", times.from_epoch(col("block_epoch")).alias("block_timestamp")
    )


def attach_block_time(
    logs: DataFrame, blocks: DataFrame, source_logs: DataFrame | None = None
) -> DataFrame:
    """Add `block_timestamp` to each log, null where its block is missing.

    The blocks table grows with the chain, so it has no broadcast hint. Skewed blocks are salted
    instead. If `logs` was filtered from another DataFrame, pass that as `source_logs` so that
    skew detection scans only one column.
    """
    num_salts = salts_per_key(
        logs if source_logs is None else source_logs, "block_number"
    )
    salt_cols = [
        name for name in (*LOG_KEY, "received_at") if name in logs.columns
    ] or logs.columns
    return salted_join(
        logs, block_times(blocks), "block_number", num_salts, salt_cols, "left"
    )


def chain_head(blocks: DataFrame) -> DataFrame:
    """Return one row with the latest block number and timestamp, both null for empty input."""
    return blocks.agg(
        F.max("block_number").alias("chain_head"),
        times.from_epoch(max_by("block_epoch", "block_number")).alias("head_timestamp"),
    )


def next_block(last_indexed: Column) -> Column:
    """Return the next block to index, or 0 if no block above 0 has been indexed."""
    return when(last_indexed > 0, last_indexed + 1).otherwise(0)


def resume_points(raw_logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the next block to index and its lag behind the head, per contract and overall."""
    max_block = coalesce(F.max("block_number"), lit(0)).alias("block_number")
    contracts = raw_logs.groupBy("contract_address").agg(max_block)
    contracts = contracts.groupBy(
        lower("contract_address").alias("contract_address")
    ).agg(max_block)
    overall = raw_logs.agg(lit("all"), lit(""), max_block)
    scopes = contracts.select(lit("contract").alias("scope"), "*").union(overall)
    return scopes.select(
        "scope",
        "contract_address",
        col("block_number").alias("last_indexed_block"),
        next_block(col("block_number")).alias("next_block"),
        chain_head(blocks).select("chain_head").scalar().alias("chain_head"),
    ).withColumn("lag_blocks", col("chain_head") - col("next_block"))


def block_ranges(
    spark: SparkSession, start: int, head: int | None, size: int = BLOCKS_PER_RANGE
) -> DataFrame:
    """Split `start` through `head` into consecutive inclusive ranges (`from_block`, `to_block`)."""
    if size < 1:
        raise ValueError("A range must hold at least one block")
    head = start - 1 if head is None else head
    num_ranges = len(range(start, head + 1, size))
    num_tasks = max(
        num_ranges // _RANGES_PER_TASK,
        min(num_ranges, spark.sparkContext.defaultParallelism),
        1,
    )
    return spark.range(
        start, max(start, head + 1), size, min(num_tasks, _MAX_RANGE_TASKS)
    ).select(
        col("id").alias("from_block"),
        least(col("id") + (size - 1), lit(head)).alias("to_block"),
    )


def range_start(start: int, size: int = BLOCKS_PER_RANGE) -> Column:
    """Return the `from_block` of the range containing each row's block."""
    return (floor_div(col("block_number") - start, size) * size + start).alias(
        "from_block"
    )


def count_per_range(
    start: int, head: int | None, size: int = BLOCKS_PER_RANGE, **tables: DataFrame
) -> DataFrame:
    """Count each table's rows per block range from `start` to `head`, including empty ranges."""
    spark = next(iter(tables.values())).sparkSession
    ranges = block_ranges(spark, start, head, size).withColumn(
        "blocks_processed", col("to_block") - col("from_block") + 1
    )
    for name, df in tables.items():
        grouped = filter_block_range(df, start, head).groupBy(range_start(start, size))
        ranges = ranges.join(grouped.agg(count("*").alias(name)), "from_block", "left")
    return ranges.fillna(0, list(tables))


def find_block_gaps(blocks: DataFrame, logs: DataFrame) -> DataFrame:
    """Find gaps between fetched blocks and count the logs in each gap.

    Fetched blocks and blocks referenced by logs are sorted together, and the previous fetched
    block number is forward-filled. This identifies each gap without a range join or enumerating
    the missing block numbers, regardless of the gap's size.
    """
    block_refs = blocks.select("block_number", lit(True).alias("fetched")).union(
        logs.filter(col("block_number").isNotNull()).select("block_number", lit(False))
    )
    block_stats = block_refs.groupBy("block_number").agg(
        F.max("fetched").alias("fetched"), count_if(~col("fetched")).alias("logs")
    )
    fetched_number = when(col("fetched"), col("block_number"))
    with_previous = Ordering.fit(block_refs, [], ["block_number"]).running(
        block_stats, {"fetched_before": LastNonNull(fetched_number, before=True)}
    )
    gaps = (
        with_previous.withColumn("from_block", col("fetched_before") + 1)
        .filter(~col("from_block").eqNullSafe(fetched_number))
        .groupBy("from_block")
        .agg(
            (F.max(fetched_number) - 1).alias("to_block"),
            F.sum(when(col("fetched"), 0).otherwise(col("logs"))).alias("waiting_logs"),
        )
    )
    gap_size = (col("to_block") - col("from_block") + 1).alias("missing_blocks")
    return gaps.dropna().select("from_block", "to_block", gap_size, "waiting_logs")
