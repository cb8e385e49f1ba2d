"""Deduplicate redelivered logs in a stream, no matter how late they arrive.

`dropDuplicates` would keep an arbitrary delivery within a batch. Instead, the streaming state only
counts deliveries per key. A key is new if all its deliveries are in the current batch, in which
case the earliest is kept. The state holds no payloads, and this check reads no earlier output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chaintill import storage
from chaintill.functions import hexadecimal as hx
from chaintill.operators.logs import has_key
from chaintill.schemas import LOG_KEY
from chaintill.sources.tables import AppendTable, table_path
from chaintill.streaming.sinks import POLL_SECONDS, writer


def with_delivery_counts(logs: DataFrame) -> DataFrame:
    """Return logs that have a key, plus a row per duplicate key with its `total` delivery count."""
    keyed = logs.filter(has_key()).withColumn(
        "transaction_hash", hx.canonical("transaction_hash")
    )
    delivery_counts = keyed.groupBy(*LOG_KEY).agg(count("*").alias("total"))
    return keyed.unionByName(
        delivery_counts.filter("total > 1"), allowMissingColumns=True
    )


def deduplicate_deliveries(logs_with_counts: DataFrame) -> DataFrame:
    """Keep each new key's first delivery, ordered by arrival, block and payload, nulls last."""
    sort_key = struct(
        "received_at",
        isnull("block_number"),
        "block_number",
        isnull("data"),
        "data",
        "address",
        "topics",
    )
    is_delivery = col("total").isNull()
    return (
        logs_with_counts.groupBy(*LOG_KEY)
        .agg(
            F.min(when(is_delivery, sort_key)).alias("first"),
            (count_if(is_delivery) == coalesce(F.max("total"), lit(1))).alias("is_new"),
        )
        .filter("is_new")
        .select(*LOG_KEY, "first.*")
    )


class LogDeduplicator:
    """Writes deduplicated logs to `chain_logs` and logs without a key to `keyless_logs`.

    Each table is written by a separate streaming query over the same input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.logs = AppendTable(spark, folder, "chain_logs")

    def follow(
        self, logs: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        logs_with_counts = with_delivery_counts(logs)
        stream_writer = writer(
            logs_with_counts, f"{self.folder}/_checkpoint/keyed", poll_seconds
        )
        return stream_writer.outputMode("update").foreachBatch(self._add).start()

    def follow_keyless(
        self, logs: DataFrame, poll_seconds: float | None = POLL_SECONDS
    ) -> StreamingQuery:
        stream_writer = writer(
            logs.filter(~has_key()), f"{self.folder}/_checkpoint/keyless", poll_seconds
        )
        return stream_writer.format("parquet").start(
            table_path(self.folder, "keyless_logs")
        )

    def _add(self, logs_with_counts: DataFrame, batch_id: int) -> None:
        if self._was_begun_before(batch_id):
            self.logs.append_absent(deduplicate_deliveries(logs_with_counts), LOG_KEY)
        else:
            self.logs.append(deduplicate_deliveries(logs_with_counts))

    def _was_begun_before(self, batch_id: int) -> bool:
        """Mark the batch as started. Return True on a retry, when partial output may exist."""
        marker_path = f"{self.folder}/_last_batch"
        if storage.read_text(self.spark, marker_path) == str(batch_id):
            return True
        storage.write_text(self.spark, marker_path, str(batch_id))
        return False
