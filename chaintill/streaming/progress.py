"""Per-poll progress logging for a running indexer.

The schema extends `indexer_polls`, so the poll operators for lag, counters and latency histograms
work on it unchanged.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chaintill import storage
from chaintill.jobs.storing import PassSummary
from chaintill.schemas import TABLES
from chaintill.sources.warehouse import Warehouse

PROGRESS_SCHEMA = f"""{TABLES["indexer_polls"]},
    logs_accepted bigint, logs_rejected bigint, raw_logs_inserted bigint,
    purchases_inserted bigint, current_block bigint, lag_blocks bigint, remaining_blocks bigint
"""
_POLLS_PER_FILE = 1000


@dataclass
class PollProgress:
    """Progress of a single poll. `current_block` is the indexer's position after the poll."""

    next_block: int
    current_block: int
    chain_head: int | None = None
    summary: PassSummary = field(default_factory=PassSummary)


class ProgressLog:
    """Records the polls of one indexer run as JSON Lines, with one directory per day.

    `lag_blocks` is the chain head minus the first unread block before the poll, or -1 when idle.
    `remaining_blocks` is the number of blocks still unread after the poll.
    """

    def __init__(self, warehouse: Warehouse, instance: str = "indexer"):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.folder}/progress"
        self.instance = instance
        self.run_id = uuid.uuid4().hex
        self._file, self._lines = "", []

    def read(self) -> DataFrame:
        """Read the progress records of all runs."""
        return self.spark.read.schema(PROGRESS_SCHEMA).json(
            self.folder, recursiveFileLookup=True
        )

    @contextmanager
    def turn(self, next_block: int) -> Iterator[PollProgress]:
        """Track a poll starting at `next_block`, and record its progress and any error on exit."""
        progress = PollProgress(next_block, current_block=next_block - 1)
        error = None
        started_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            yield progress
        except Exception as exc:
            error = str(exc)
            raise
        finally:
            self._write(progress, started_at, error)

    def _write(
        self, progress: PollProgress, started_at: datetime, error: str | None
    ) -> None:
        head = progress.chain_head
        record = {
            "run_id": self.run_id,
            "instance": self.instance,
            "ts": started_at.isoformat(),
            "chain_head": head,
            "next_block": progress.next_block,
            "current_block": progress.current_block,
            "lag_blocks": None if head is None else head - progress.next_block,
            "remaining_blocks": None if head is None else head - progress.current_block,
            "events_seen": progress.summary.logs_seen,
            "error": error,
            **asdict(progress.summary),
        }
        if len(self._lines) % _POLLS_PER_FILE == 0:
            self._file, self._lines = (
                f"{self.folder}/{started_at:%Y-%m-%d/%H%M%S.%f}.json",
                [],
            )
        self._lines.append(json.dumps(record) + "\n")
        storage.write_text(self.spark, self._file, "".join(self._lines))
