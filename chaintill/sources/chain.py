"""Indexer inputs: a node's logs and blocks, and the watched contracts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators.blocks import attach_block_time, block_span, filter_block_range
from chaintill.operators.logs import decode_purchases, filter_logs, validate_logs
from chaintill.sources.manifests import read_manifests, get_watched_contracts
from chaintill.sources.tables import read_tables


@dataclass(frozen=True)
class Chain:
    logs: DataFrame
    blocks: DataFrame
    contracts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Chain":
        """Read `chain_logs`, `chain_blocks` and the manifests from `folder`."""
        logs, blocks = read_tables(spark, folder, "chain_logs", "chain_blocks")
        return cls(logs, blocks, get_watched_contracts(read_manifests(spark, folder)))

    def head(self) -> int | None:
        return block_span(self.blocks)[1]

    def watched(
        self, from_block: int | None = None, to_block: int | None = None
    ) -> DataFrame:
        """Return the watched contracts' purchase logs in an inclusive block range."""
        return filter_logs(self.logs, self.contracts, from_block, to_block)

    def judged(
        self, from_block: int | None = None, to_block: int | None = None
    ) -> DataFrame:
        """Return the logs from `watched` with their block timestamp and validation result."""
        blocks, logs = [
            filter_block_range(df, from_block, to_block)
            for df in (self.blocks, self.logs)
        ]
        return validate_logs(
            attach_block_time(self.watched(from_block, to_block), blocks, logs)
        )

    def purchases(self) -> DataFrame:
        """Return the deliveries that `judged` accepts, decoded first to avoid shuffling payloads."""
        timestamped = attach_block_time(
            decode_purchases(self.watched()), self.blocks, self.logs
        )
        return timestamped.filter("block_timestamp IS NOT NULL")
