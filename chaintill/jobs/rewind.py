"""Recover from a chain reorg or a bad run by rolling back to a block and reindexing.

No data is lost: the affected partitions are moved to an archive under `rewound/`, and any rows
before the rollback block are then restored from it.
"""

import json
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from chaintill import storage
from chaintill.jobs import indexer
from chaintill.jobs.storing import PassSummary
from chaintill.schemas import LOG_KEY, PURCHASE_VALUE_COLUMNS
from chaintill.session import run_concurrently
from chaintill.sources.warehouse import CHAIN_TABLES, Warehouse


def rewind(
    spark: SparkSession, input_folder: str, warehouse_folder: str, from_block: int
) -> PassSummary:
    """Roll back all warehouse rows at or after a block, then reindex from that block.

    Stop the warehouse's indexer first, and republish its reports in full afterwards.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    marker_path = f"{warehouse_folder}/unfinished_rewind"
    if pending_plan := storage.read_text(spark, marker_path):
        _delete_from_block(warehouse, **json.loads(pending_plan))
    plan = {"from_block": from_block, "name": f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"}
    with warehouse.indexing_from(from_block):
        storage.write_text(spark, marker_path, json.dumps(plan))
        _delete_from_block(warehouse, **plan)
        storage.write_text(spark, marker_path, "")
        return indexer.index(spark, input_folder, warehouse_folder, from_block)


def _delete_from_block(warehouse: Warehouse, from_block: int, name: str) -> None:
    spark = warehouse.spark
    archive = f"{warehouse.folder}/rewound/{name}"
    storage.make_folder(spark, archive)
    # Archive the stream's deduplication keys, or it would drop the rolled-back logs as duplicates.
    if storage.exists(spark, warehouse.keys_folder):
        storage.move(spark, warehouse.keys_folder, f"{archive}/keys")
    tasks = [
        partial(warehouse.table(table).cut_back, from_block, archive)
        for table in CHAIN_TABLES
    ]
    run_concurrently(spark, *tasks)
    warehouse.commit()


def diff_purchases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each key's latest values and `outcome`: deleted, inserted, updated or unchanged."""
    values = struct(*PURCHASE_VALUE_COLUMNS)
    old = col("old")
    new = col("new")
    joined = before.select(*LOG_KEY, values.alias("old")).join(
        after.select(*LOG_KEY, values.alias("new")), LOG_KEY, "full"
    )
    outcome = (
        when(new.isNull(), "deleted")
        .when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    latest_values = [
        coalesce(new, old)[name].alias(name) for name in PURCHASE_VALUE_COLUMNS
    ]
    return joined.select(*LOG_KEY, *latest_values, outcome.alias("outcome"))
