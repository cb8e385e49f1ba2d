"""Streaming indexers that consume a log stream or poll a node.

Each micro-batch is stored as in the batch indexer, using idempotent writes. Deduplication keys
never expire and late logs are never dropped, but each batch looks up only its own keys.
"""

import logging
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chaintill.functions import times
from chaintill.jobs.quarantine import waiting_logs
from chaintill.jobs.storing import LogBatch
from chaintill.operators.blocks import attach_block_time, block_span, filter_block_range
from chaintill.operators.joins import anti_join
from chaintill.operators.logs import filter_logs, validate_logs
from chaintill.schemas import BLOCKS_PER_RANGE, TABLES
from chaintill.session import run_concurrently
from chaintill.sources.chain import Chain
from chaintill.sources.keys import IndexedKeys
from chaintill.sources.node import Node
from chaintill.sources.rpc import fetch_blocks, scan_node
from chaintill.sources.tables import AppendTable
from chaintill.sources.warehouse import CHAIN_TABLES, Warehouse
from chaintill.storage import Scratch
from chaintill.streaming.progress import ProgressLog, PollProgress
from chaintill.streaming.sinks import POLL_SECONDS, writer

log = logging.getLogger(__name__)

# A long backfill is split into passes so that a failure retries only one. The first pass covers
# RANGES_PER_PASS block ranges. Each write has seconds of fixed overhead, so later passes target
# LOGS_PER_PASS logs. Growth is capped because a sparse range is a poor predictor of the next.
RANGES_PER_PASS = 10_000
LOGS_PER_PASS = 2_000_000
_MAX_GROWTH_FACTOR = 8


def _next_pass_ranges(num_ranges: int, num_logs: int) -> int:
    """Return the number of ranges for the next pass, based on the previous pass's log density."""
    target_ranges = num_ranges * LOGS_PER_PASS // max(num_logs, 1)
    return max(min(target_ranges, num_ranges * _MAX_GROWTH_FACTOR), RANGES_PER_PASS)


def _snapshot_contracts(contracts: DataFrame) -> DataFrame:
    """Materialize the contracts at startup to avoid reparsing their manifests in every batch."""
    return Scratch(contracts.sparkSession, "contracts").keep(contracts.distinct())


def _build_key_indexes(warehouse: Warehouse) -> dict[str, IndexedKeys]:
    folder = warehouse.keys_folder
    return {
        name: IndexedKeys(warehouse.table(name), f"{folder}/{name}")
        for name in CHAIN_TABLES
    }


class LogFollower:
    """Indexes a stream of logs. `read_blocks` is called for every batch to pick up new blocks."""

    def __init__(
        self,
        read_blocks: Callable[[], DataFrame],
        contracts: DataFrame,
        warehouse: Warehouse,
    ):
        self.read_blocks = read_blocks
        self.contracts = _snapshot_contracts(contracts)
        self.warehouse = warehouse
        self.progress = ProgressLog(warehouse)
        self.next_block = warehouse.resume_block()
        self._keys = _build_key_indexes(warehouse)
        self._head: int | None = None

    def follow(
        self, logs: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        stream_writer = writer(
            logs, f"{self.warehouse.folder}/_checkpoint", poll_seconds
        )
        return stream_writer.foreachBatch(lambda batch, _: self.store(batch)).start()

    def store(self, logs: DataFrame) -> None:
        """Store one micro-batch and record its progress. Late logs never rewind `next_block`."""
        with self.progress.turn(self.next_block) as progress:
            blocks = self.read_blocks()
            # Read only the batch's block range and the blocks from the last known head onward.
            block_range, (_, self._head) = run_concurrently(
                self.warehouse.spark,
                lambda: block_span(logs),
                lambda: block_span(filter_block_range(blocks, self._head)),
            )
            progress.chain_head = self._head
            chain = Chain(
                logs, filter_block_range(blocks, *block_range), self.contracts
            )
            with LogBatch.staged(chain.judged()) as batch:
                progress.summary = batch.seen()
                progress.summary = batch.store(self.warehouse, self._keys)
            if progress.summary.last_block is not None:
                self.next_block = max(self.next_block, progress.summary.last_block + 1)
            progress.current_block = self.next_block - 1


class NodeFollower:
    """Indexes a node's new blocks as they appear, resuming from the warehouse's last position.

    Logs whose block header is unavailable are quarantined without blocking later blocks. Every
    poll retries those headers and appends them to `late_headers` once their logs are stored.

    Backfills run in passes that grow where logs are sparse, unless `ranges_per_pass` is set.
    """

    def __init__(
        self,
        node: Node,
        contracts: DataFrame,
        warehouse: Warehouse,
        range_blocks: int = BLOCKS_PER_RANGE,
        ranges_per_pass: int | None = None,
    ):
        self.node = node
        self.contracts = _snapshot_contracts(contracts)
        self.warehouse = warehouse
        self.range_blocks = range_blocks
        self.ranges_per_pass = ranges_per_pass
        self.progress = ProgressLog(warehouse)
        self.next_block = warehouse.resume_block()
        self.late_headers = AppendTable(
            warehouse.spark, warehouse.folder, "late_headers", TABLES["chain_blocks"]
        )
        self._keys = _build_key_indexes(warehouse)
        self._addresses = [address for (address,) in self.contracts.collect()]
        self._may_have_waiting = warehouse.quarantine.exists()

    def follow(self, poll_seconds: float | None = POLL_SECONDS) -> StreamingQuery:
        """Poll the node on each Spark trigger. Failed polls are recorded and retried on the next.

        If `poll_seconds` is None, only one poll runs and a failure terminates the query.
        """

        def run_poll(*_) -> None:
            try:
                self.poll()
            except (OSError, PySparkException, Py4JJavaError) as error:
                if poll_seconds is None:
                    raise
                log.warning("The poll from block %d failed: %s", self.next_block, error)

        spark = self.warehouse.spark
        ticks = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return (
            writer(ticks, Scratch(spark, "ticks").path, poll_seconds)
            .foreachBatch(run_poll)
            .start()
        )

    def poll(self) -> None:
        """Index up to the chain head, fetching the block ranges of each pass in parallel."""
        is_behind = True
        num_ranges = self.ranges_per_pass or RANGES_PER_PASS
        while is_behind:
            try:
                with self.progress.turn(self.next_block) as progress:
                    progress.chain_head = head = self.node.head()
                    if head is None or head < self.next_block:
                        self._store([], progress)
                        return
                    last_block = min(
                        head, self.next_block + num_ranges * self.range_blocks - 1
                    )
                    self.warehouse.note_unfinished(self.next_block)
                    self._store([self._fetch_until(last_block)], progress)
                    progress.current_block, is_behind = last_block, last_block < head
                # Clear the marker only at the head, as a failed pass may have left a later gap.
                if not is_behind:
                    self.warehouse.note_unfinished(None)
            finally:
                # Advance `next_block` last, so a caller that stops based on it interrupts no write.
                self.next_block = progress.current_block + 1
            num_ranges = self.ranges_per_pass or _next_pass_ranges(
                num_ranges, progress.summary.logs_seen
            )

    def _fetch_until(self, last_block: int) -> DataFrame:
        logs = scan_node(
            self.warehouse.spark,
            self.node,
            self.next_block,
            last_block,
            addresses=self._addresses,
            range_blocks=self.range_blocks,
        )
        timestamp_columns = {
            "block_timestamp": times.from_epoch(col("block_epoch")),
            "received_at": times.now(),
        }
        return (
            filter_logs(logs, self.contracts)
            .withColumns(timestamp_columns)
            .drop("block_epoch")
        )

    def _store(self, log_dfs: list[DataFrame], progress: PollProgress) -> None:
        """Store fetched logs and quarantined logs whose headers have arrived as a single batch."""
        with Scratch(self.warehouse.spark, "headers") as scratch:
            if (headers := self._awaited_headers(scratch)) is not None:
                pending_logs = attach_block_time(
                    waiting_logs(self.warehouse.quarantine), headers
                )
                log_dfs = [
                    *log_dfs,
                    pending_logs.filter(col("block_timestamp").isNotNull()),
                ]
            if not log_dfs:
                return
            validated = validate_logs(reduce(DataFrame.unionByName, log_dfs))
            with LogBatch.staged(
                validated, [col("block_number").alias("lowest_block")]
            ) as batch:
                self._may_have_waiting |= batch.waiting > 0
                progress.summary = batch.seen()
                progress.summary = batch.store(
                    self.warehouse, self._keys, refetched=True
                )
            if headers is not None:
                self.late_headers.append(headers)

    def _awaited_headers(self, scratch: Scratch) -> DataFrame | None:
        """Fetch newly available headers for quarantined logs, or return None if there are none."""
        if not self._may_have_waiting:
            return None
        pending_blocks = waiting_logs(self.warehouse.quarantine).select("block_number")
        missing_blocks = anti_join(
            pending_blocks, self.late_headers.read(), ["block_number"]
        )
        if missing_blocks.isEmpty():
            self._may_have_waiting = False
            return None
        is_valid = times.from_epoch(col("block_epoch")).isNotNull()
        headers, stats = scratch.keep_measured(
            fetch_blocks(missing_blocks, self.node).filter(is_valid)
        )
        return headers if stats["count"] else None
