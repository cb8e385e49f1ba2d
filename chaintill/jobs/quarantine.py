"""Quarantine rejected logs in full, with their rejection reason, so that they can be retried."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from chaintill.operators.joins import anti_join
from chaintill.operators.logs import is_accepted
from chaintill.sources.tables import AppendTable
from chaintill.storage import Scratch

log = logging.getLogger(__name__)

_CONTENT_COLUMNS = [
    "block_number",
    "transaction_hash",
    "log_index",
    "address",
    "topics",
    "data",
]


class RejectedLogsError(ValueError):
    """Raised in strict mode for logs that would otherwise be quarantined."""


@dataclass(frozen=True)
class ValidationCounts:
    """Log counts from a validation run. Every checked log is either accepted or rejected."""

    checked: int
    accepted: int
    rejected: int


def require_no_rejected_logs(logs: DataFrame) -> None:
    """Raise `RejectedLogsError` with counts per reason if any log was rejected."""
    if (
        reason_counts := logs.groupBy("reason")
        .count()
        .dropna()
        .orderBy("reason")
        .collect()
    ):
        raise RejectedLogsError(f"Rejected logs by reason: {dict(reason_counts)}")


def quarantine_logs(
    rejected: DataFrame, quarantine: AppendTable, refetched: bool = False
) -> int:
    """Append the rejected logs that are not already quarantined and return the number added.

    With `refetched`, logs are matched on content and reason, regardless of `received_at`.
    """
    if refetched:
        min_block = rejected.agg(F.min("block_number")).scalar()
        existing_logs = quarantine.read().filter(col("block_number") >= min_block)
        new_logs = anti_join(
            rejected, existing_logs, [*_CONTENT_COLUMNS, "reason"], nullable=True
        )
    else:
        new_logs = quarantine.absent(rejected, clock="received_at")
    # Rejected logs are rare, so rebalance to avoid writing one small file per task.
    return quarantine.append(new_logs.hint("rebalance"))


def waiting_logs(quarantine: AppendTable) -> DataFrame:
    """Return the logs quarantined for a missing block, as originally received."""
    return (
        quarantine.read()
        .filter(col("reason") == "missing_block")
        .drop("reason", "storable")
    )


def validate_logs(
    logs: DataFrame, quarantine: AppendTable, strict: bool = False
) -> ValidationCounts:
    """Quarantine rejected logs without indexing the accepted ones. With `strict`, raise instead."""
    observation = Observation()
    observed_logs = logs.observe(
        observation,
        count("*").alias("checked"),
        count_if(is_accepted()).alias("accepted"),
    )
    with Scratch(logs.sparkSession, "rejects") as scratch:
        rejected, rejected_stats = scratch.keep_measured(
            observed_logs.filter(~is_accepted())
        )
        if strict:
            require_no_rejected_logs(rejected)
        quarantine_logs(rejected, quarantine)
    counts = ValidationCounts(**observation.get, rejected=rejected_stats["count"])
    log.info("Checked logs for %s: %s", quarantine.path, counts)
    return counts
