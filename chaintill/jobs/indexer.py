"""Batch indexer: write deduplicated purchase logs, raw and decoded, and quarantine invalid ones.

The input folder contains `chain_logs`, `chain_blocks` and `contract_manifests`. Every job here is
idempotent: it can be retried after a failure, and rerunning a completed job adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintill.jobs.quarantine import require_no_rejected_logs, waiting_logs
from chaintill.jobs.storing import LogBatch, PassSummary, store_logs
from chaintill.operators.blocks import attach_block_time, count_per_range, range_start
from chaintill.operators.logs import validate_logs
from chaintill.schemas import BLOCKS_PER_RANGE
from chaintill.session import run_concurrently
from chaintill.sources.chain import Chain
from chaintill.sources.tables import read_table
from chaintill.sources.warehouse import Warehouse


def index(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    from_block: int | None = None,
    to_block: int | None = None,
    strict: bool = False,
) -> PassSummary:
    """Index all logs, or those in an inclusive block range, into a warehouse.

    With `strict`, a single rejected log fails the pass before anything is written.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    classified_logs = Chain.read(spark, input_folder).judged(from_block, to_block)
    with LogBatch.staged(classified_logs) as batch:
        if strict:
            require_no_rejected_logs(batch.candidates)
        with warehouse.indexing_from(from_block or 0, to_head=to_block is None):
            return batch.store(warehouse)


def resume(
    spark: SparkSession, input_folder: str, warehouse_folder: str
) -> PassSummary:
    """Index incrementally from the warehouse's resume block to the chain head."""
    chain = Chain.read(spark, input_folder)
    warehouse = Warehouse(spark, warehouse_folder)
    start, head = run_concurrently(spark, warehouse.resume_block, chain.head)
    if head is None or start > head:
        return PassSummary()
    with warehouse.indexing_from(start):
        return store_logs(warehouse, chain.judged(start, head))


def backfill(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    range_blocks: int = BLOCKS_PER_RANGE,
    ranges_per_pass: int | None = None,
) -> DataFrame:
    """Backfill by block range and return per-range counts of logs found and purchases inserted.

    Ranges are processed in parallel. Duplicate keys resolve to the earliest range, as they would
    in a sequential run. With `ranges_per_pass`, results are committed after that many ranges at a
    time, so an interrupted backfill reprocesses only its last pass.
    """
    if range_blocks < 1 or (ranges_per_pass is not None and ranges_per_pass < 1):
        raise ValueError(
            "A range must hold at least one block, and a pass at least one range"
        )
    chain = Chain.read(spark, input_folder)
    warehouse = Warehouse(spark, warehouse_folder)
    start, head, previous_max_id = run_concurrently(
        spark,
        warehouse.resume_block,
        chain.head,
        lambda: warehouse.purchases.highest("id"),
    )
    if head is not None and start <= head:
        pass_size = (
            range_blocks * ranges_per_pass if ranges_per_pass else head - start + 1
        )
        dedup_order = [range_start(start, range_blocks)]
        with warehouse.indexing_from(start):
            for pass_start in range(start, head + 1, pass_size):
                warehouse.note_unfinished(pass_start)
                classified_logs = chain.judged(
                    pass_start, min(pass_start + pass_size - 1, head)
                )
                store_logs(warehouse, classified_logs, priority=dedup_order)
    inserted = warehouse.purchases.read().filter(col("id") > previous_max_id)
    return count_per_range(
        start, head, range_blocks, events_found=chain.watched(), rows_inserted=inserted
    )


def retry_quarantine(
    spark: SparkSession, input_folder: str, warehouse_folder: str
) -> PassSummary:
    """Reprocess the quarantined logs whose missing block has since been fetched.

    The quarantine table is append-only, so reprocessed logs are not removed from it.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    blocks = read_table(spark, input_folder, "chain_blocks")
    logs = attach_block_time(waiting_logs(warehouse.quarantine), blocks)
    return store_logs(
        warehouse, validate_logs(logs.filter(col("block_timestamp").isNotNull()))
    )
