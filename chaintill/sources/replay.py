"""Replay a stored table as a stream, to run a streaming job over historical data."""

import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from chaintill import storage
from chaintill.functions import times
from chaintill.session import (
    ROCKSDB_STATE_STORE,
    STATE_STORE,
    overridden,
    run_concurrently,
)
from chaintill.sources.tables import HEX_CODEC

BATCHES = 3
# Every state partition writes files in every batch, so use few partitions for small inputs.
_ROWS_PER_STATE_PARTITION = 50_000
_PARTITIONS = "spark.sql.shuffle.partitions"
# A query copies the session config on startup. Without this lock, one replay could save another's
# temporary overrides as the original config and restore them, leaking them into the session.
_QUERY_START_LOCK = threading.Lock()


class Replay:
    """Replays a table unchanged, in `num_batches` roughly equal batches ordered by `order_col`.

    Rows with the same value in that column arrive in the same batch.
    """

    def __init__(self, df: DataFrame, order_col: str, num_batches: int = BATCHES):
        self.spark = df.sparkSession
        self.schema = df.schema
        self._scratch = storage.Scratch(self.spark, "replay")
        sort_key = col(order_col)
        if df.schema[order_col].dataType == TimestampNTZType():
            sort_key = times.epoch_micros(sort_key)
        quantiles = [(i + 1) / num_batches for i in range(num_batches)]
        upper_bounds_expr = percentile_approx(sort_key, quantiles, accuracy=100)
        self.row_count, upper_bounds = df.agg(F.count("*"), upper_bounds_expr).first()
        # Rows with a null sort key go in the first batch.
        exceeded = [
            when(sort_key > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        ]
        batch_id = sum(exceeded, lit(0))
        # A single partitioned write would sort all rows by batch and spill to disk.
        writes = [
            partial(self._write, i, df.filter(batch_id == i))
            for i in range(num_batches)
        ]
        self._waiting = [
            i for i, count in enumerate(run_concurrently(self.spark, *writes)) if count
        ]
        storage.make_folder(self.spark, self._scratch / "arrived")

    def _write(self, batch_id: int, df: DataFrame) -> int:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            self._scratch / f"waiting/batch={batch_id}", compression=HEX_CODEC
        )
        return observation.get["rows"]

    @property
    def has_more(self) -> bool:
        return bool(self._waiting)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._scratch / "arrived")

    def deliver(self) -> None:
        """Move the next pending batch, if any, into the stream's source directory."""
        if self._waiting:
            batch_id = self._waiting.pop(0)
            self._scratch.move(f"waiting/batch={batch_id}", f"arrived/{batch_id}")

    def close(self) -> None:
        """Delete the temporary batch files."""
        self._scratch.remove()


def _get_streaming_settings(spark: SparkSession, row_count: int) -> dict:
    """Return streaming settings tuned for replaying `row_count` rows."""
    partitions = min(
        row_count // _ROWS_PER_STATE_PARTITION + 2, int(spark.conf.get(_PARTITIONS))
    )
    return {
        _PARTITIONS: partitions,
        STATE_STORE: ROCKSDB_STATE_STORE,
        # No-data batches are unnecessary: the next batch runs immediately and evicts old state.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
        # The checkpoint is read back within minutes, so checksum files are needless overhead.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
    }


def run_replays(
    jobs: Sequence[Callable[..., StreamingQuery]], *replays: Replay
) -> None:
    """Run streaming jobs over the replays. Each job takes the replay streams and `poll_seconds`.

    The jobs are restarted for each batch, so they must restore their state from their
    checkpoints, and they never see a partially delivered batch.
    """
    spark = replays[0].spark
    row_count = sum(replay.row_count for replay in replays)
    streams = [replay.stream() for replay in replays]
    while any(replay.has_more for replay in replays):
        for replay in replays:
            replay.deliver()
        with _QUERY_START_LOCK, overridden(
            spark, _get_streaming_settings(spark, row_count)
        ):
            queries = [start_job(*streams, poll_seconds=None) for start_job in jobs]
        run_concurrently(spark, *[query.awaitTermination for query in queries])
    for replay in replays:
        replay.close()
