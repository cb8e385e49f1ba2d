"""Write validated logs to the warehouse. This is the final step of every indexer mode.

Parquet has no multi-table transactions. Instead, each write appends only the rows missing from its
target table, so retrying a pass after any failure is idempotent. Readers see a pass only once it is
committed.
"""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from chaintill import storage
from chaintill.functions import times
from chaintill.jobs.quarantine import quarantine_logs
from chaintill.operators.deliveries import (
    assign_ids,
    first_deliveries,
    pack_keys,
    unpack_keys,
)
from chaintill.operators.joins import anti_join
from chaintill.operators.logs import prepare_candidates, is_accepted
from chaintill.operators.ordered import Ordering
from chaintill.schemas import (
    CHAIN_ORDER,
    LOG_KEY,
    PURCHASE_VALUE_COLUMNS,
    RAW_LOG_VALUE_COLUMNS,
)
from chaintill.session import run_concurrently
from chaintill.sources.keys import StoredKeys
from chaintill.sources.tables import HEX_CODEC, AppendTable
from chaintill.sources.warehouse import CHAIN_TABLES, ChainTable, Warehouse

log = logging.getLogger(__name__)

_VALUE_COLUMNS = {
    "raw_logs": RAW_LOG_VALUE_COLUMNS,
    "purchases": PURCHASE_VALUE_COLUMNS,
}


@dataclass(frozen=True)
class PassSummary:
    """Row counts and timings for one pass. Input counts include duplicate and invalid logs."""

    logs_seen: int = 0
    logs_accepted: int = 0
    logs_rejected: int = 0
    raw_logs_inserted: int = 0
    purchases_inserted: int = 0
    last_block: int | None = None
    fetch_seconds: float | None = None
    write_seconds: float | None = None


@dataclass(frozen=True)
class LogBatch:
    """Validated logs, decoded and staged in scratch space once for all target tables.

    Staging ensures that all tables see the same logs, even if an executor is lost and the RPC node
    would now return different results. Deduplication keeps the delivery of each key that sorts
    first by the `priority` columns, breaking ties by earliest arrival. `waiting` counts the logs
    without a block timestamp, and `last_block` is the highest block among the storable logs.
    `chain_order` applies to rows with packed keys.
    """

    candidates: DataFrame
    priority: Sequence[Column]
    chain_order: Ordering
    fetch_seconds: float
    count: int
    accepted: int
    rejected: int
    storable: int
    waiting: int
    last_block: int | None

    @classmethod
    @contextmanager
    def staged(
        cls, validated_df: DataFrame, priority: Sequence[Column] = ()
    ) -> Iterator["LogBatch"]:
        start_time = time.monotonic()
        with storage.Scratch(validated_df.sparkSession, "logs", HEX_CODEC) as scratch:
            candidates_df, metrics = scratch.keep_measured(
                prepare_candidates(validated_df),
                accepted=count_if(is_accepted()),
                rejected=F.count("reason"),
                storable=count_if("storable"),
                waiting=count_if(col("reason") == "missing_block"),
                last_block=F.max(when(col("storable"), col("block_number"))),
            )
            storable_df = pack_keys(candidates_df.filter("storable"))
            ordering = Ordering.fit(storable_df, [], CHAIN_ORDER, metrics["storable"])
            yield cls(
                candidates_df,
                priority,
                ordering,
                time.monotonic() - start_time,
                **metrics
            )

    def seen(self) -> PassSummary:
        """Return a summary with only the fetch metrics, before anything is written."""
        counts = (self.count, self.accepted, self.rejected)
        return PassSummary(
            *counts, last_block=self.last_block, fetch_seconds=self.fetch_seconds
        )

    def store(
        self,
        warehouse: Warehouse,
        keys: Mapping[str, StoredKeys] | None = None,
        refetched: bool = False,
    ) -> PassSummary:
        """Write the logs to the warehouse and commit them. Existing keys are never overwritten.

        `keys` provides each table's existing keys; by default the tables are scanned. Set
        `refetched` if retrying the pass would give the same logs a different arrival timestamp.
        """
        if not self.count:
            return self.seen()
        start_time = time.monotonic()
        spark = warehouse.spark
        keys = keys or {
            name: StoredKeys(warehouse.table(name)) for name in CHAIN_TABLES
        }
        max_ids = dict(
            zip(
                keys,
                run_concurrently(spark, *[stored.begin for stored in keys.values()]),
            )
        )
        if not warehouse.has_commits():
            warehouse.commit(**max_ids)
        append_tasks = [
            partial(self._append, keys[name], max_ids[name]) for name in keys
        ]
        quarantine_task = partial(self._store_rejected, warehouse.quarantine, refetched)
        inserted_counts = dict(
            zip(keys, run_concurrently(spark, *append_tasks, quarantine_task))
        )
        warehouse.commit(
            **{name: max_ids[name] + inserted_counts[name] for name in keys}
        )
        summary = replace(
            self.seen(),
            raw_logs_inserted=inserted_counts["raw_logs"],
            purchases_inserted=inserted_counts["purchases"],
            write_seconds=time.monotonic() - start_time,
        )
        log.info("Indexed into %s: %s", warehouse.folder, summary)
        return summary

    def new_rows(self, table: ChainTable) -> DataFrame:
        """Return the first delivery of each key not in `table`, with its `id` and `indexed_at`."""
        return self._new_rows(StoredKeys(table), table.highest("id"))

    def _fit_for(self, table: ChainTable) -> tuple[DataFrame, int]:
        """Return the logs eligible for `table` and their row count."""
        if table.name == "purchases":
            return self.candidates.filter(is_accepted()), self.accepted
        return self.candidates.filter("storable"), self.storable

    def _new_rows(self, stored: StoredKeys, max_id: int) -> DataFrame:
        df, count = self._fit_for(stored.table)
        deduped_df = first_deliveries(
            pack_keys(df), _VALUE_COLUMNS[stored.table.name], self.priority
        )
        new_df = anti_join(
            deduped_df, pack_keys(stored.among(df.select(*LOG_KEY), count)), LOG_KEY
        )
        with_ids_df = unpack_keys(assign_ids(new_df, self.chain_order, after=max_id))
        return with_ids_df.withColumn("indexed_at", times.now()).select(
            *stored.table.schema.names
        )

    def _append(self, stored: StoredKeys, max_id: int) -> int:
        df, count = self._fit_for(stored.table)
        inserted_count = (
            stored.table.append(self._new_rows(stored, max_id)) if count else 0
        )
        stored.finish(df.select(*LOG_KEY), count, max_id + inserted_count)
        return inserted_count

    def _store_rejected(self, table: AppendTable, refetched: bool) -> int:
        rejected_df = self.candidates.filter(~is_accepted()).select(
            "delivered.*",
            "block_number",
            "log_index",
            "received_at",
            "reason",
            "storable",
        )
        return quarantine_logs(rejected_df, table, refetched) if self.rejected else 0


def store_logs(
    warehouse: Warehouse, validated_df: DataFrame, priority: Sequence[Column] = ()
) -> PassSummary:
    """Write validated logs to the warehouse and commit them."""
    with LogBatch.staged(validated_df, priority) as batch:
        return batch.store(warehouse)
