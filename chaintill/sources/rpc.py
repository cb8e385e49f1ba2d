"""Read logs from a node over JSON-RPC.

Block ranges are rows of a DataFrame, so Spark distributes the requests across executors and
retries them if a task is lost.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from chaintill.operators.blocks import block_ranges
from chaintill.schemas import PURCHASE_TOPIC, BLOCKS_PER_RANGE
from chaintill.sources.node import FETCHED_BLOCKS_SCHEMA, FETCHED_LOGS_SCHEMA, Node


def fetch_logs(
    ranges_df: DataFrame,
    node: Node,
    topic: str = PURCHASE_TOPIC,
    addresses: Sequence[str] | None = None,
) -> DataFrame:
    """Fetch one event's logs for each block range, optionally limited to contract `addresses`.

    Each log includes `block_epoch`, which is null if the node doesn't have its block. The filter is
    pushed down with every request, so the node returns only matching logs.
    """
    log_filter = {"topics": [topic]}
    if addresses is not None:
        log_filter["address"] = sorted({address.lower() for address in addresses})
        # A node would treat an empty address list as no filter.
        ranges_df = ranges_df if addresses else ranges_df.limit(0)
    requests_df = ranges_df.select("from_block", "to_block").coalesce(node.connections)
    return requests_df.mapInArrow(
        partial(node.fetch_logs, wanted=log_filter),
        from_arrow_schema(FETCHED_LOGS_SCHEMA),
    )


def fetch_blocks(df: DataFrame, node: Node) -> DataFrame:
    """Fetch the header of each distinct block in `df`, skipping blocks the node doesn't have."""
    requests_df = df.select("block_number").distinct().coalesce(node.connections)
    return requests_df.mapInArrow(
        node.fetch_blocks, from_arrow_schema(FETCHED_BLOCKS_SCHEMA)
    )


def scan_node(
    spark: SparkSession,
    node: Node,
    from_block: int = 0,
    to_block: int | None = None,
    topic: str = PURCHASE_TOPIC,
    addresses: Sequence[str] | None = None,
    range_blocks: int = BLOCKS_PER_RANGE,
) -> DataFrame:
    """Fetch logs from `from_block` through `to_block`, which defaults to the node's head block."""
    end_block = node.head() if to_block is None else to_block
    return fetch_logs(
        block_ranges(spark, from_block, end_block, range_blocks), node, topic, addresses
    )
