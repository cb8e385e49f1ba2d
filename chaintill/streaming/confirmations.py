"""Join the stream of purchase calls with the stream of logs that confirm them.

Either side may arrive days late, so there is no watermark. The few columns needed for the join are
stored partitioned by day, and each batch reads only the partitions and time range it could match.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from chaintill import storage
from chaintill.functions import hexadecimal as hx
from chaintill.functions import times
from chaintill.functions.numeric import floor_div
from chaintill.operators.joins import anti_join, salted_join, salts_per_key
from chaintill.operators.logs import has_topic
from chaintill.schemas import LOG_KEY
from chaintill.session import run_concurrently
from chaintill.sources.tables import AppendTable, empty_table
from chaintill.streaming.sinks import POLL_SECONDS, writer

CONFIRM_SECONDS = 600

_CONFIRMATIONS_SCHEMA = """
    transaction_hash string, log_index int, block_timestamp timestamp_ntz, value_wei decimal(38,0)
"""
# Call rows have a null `log_index`. Log rows set only `log_index`, `transaction` and `seen_at`.
_SIGHTINGS_SCHEMA = """
    transaction string, seen_at timestamp_ntz, log_index int, transaction_hash string,
    value_wei decimal(38,0)
"""


def _epoch_day(clock: str, offset_seconds: int = 0) -> Column:
    return floor_div(times.epoch_seconds(col(clock)) + offset_seconds, 86_400)


class _DayPartitionedTable(AppendTable):
    """A table partitioned by day on the timestamp column named by `clock`."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, clock: str
    ):
        super().__init__(spark, folder, name, schema)
        self.clock = clock

    def within(
        self, days: list[int], start_time: Column, end_time: Column
    ) -> DataFrame:
        """Read rows in an inclusive time range, listing only the partitions for `days`."""
        paths = [f"{self.path}/day={day}" for day in days]
        if not (
            existing_paths := [
                path for path in paths if storage.exists(self.spark, path)
            ]
        ):
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*existing_paths)
        return df.filter(col(self.clock).between(start_time, end_time))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        with_day = df.withColumn("day", _epoch_day(self.clock))
        return with_day.repartitionByRange(self.clock, "log_index").write.partitionBy(
            "day"
        )


def sightings(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Union purchase calls and purchase logs into one batch or streaming DataFrame."""
    join_key = hx.canonical("transaction_hash").alias("transaction")
    call_df = calls.filter(col("method") == "purchase").select(
        join_key,
        col("block_timestamp").alias("seen_at"),
        "transaction_hash",
        "value_wei",
    )
    log_df = logs.filter(has_topic() & col("log_index").isNotNull()).select(
        join_key, col("received_at").alias("seen_at"), "log_index"
    )
    return call_df.unionByName(log_df, allowMissingColumns=True).filter(
        "transaction IS NOT NULL"
    )


def confirmations(
    events: DataFrame, within_seconds: int = CONFIRM_SECONDS
) -> DataFrame:
    """Return distinct matches of purchase calls to logs received up to `within_seconds` later.

    Calls are deduplicated before the join to avoid fan-out between duplicate calls and logs.
    The join is salted to spread the logs of a skewed transaction across tasks.
    """
    call_df = events.filter("log_index IS NULL").drop("log_index").distinct()
    log_df = events.filter("log_index IS NOT NULL").select(
        "transaction", "log_index", "seen_at"
    )
    joined = salted_join(
        log_df,
        call_df.withColumnRenamed("seen_at", "block_timestamp"),
        "transaction",
        salts_per_key(log_df, "transaction"),
        ["log_index", "seen_at"],
        "inner",
    )
    delay_micros = times.micros_between(col("block_timestamp"), col("seen_at"))
    confirmed = joined.filter(delay_micros.between(0, within_seconds * times.MICROS))
    return confirmed.select(*LOG_KEY, "block_timestamp", "value_wei").distinct()


class ConfirmedCalls:
    """Maintains deduplicated matches in `confirmations` and the join inputs in `sightings`."""

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = CONFIRM_SECONDS
    ):
        self.spark = spark
        self.folder = folder
        self.within_seconds = within_seconds
        self._seen = _DayPartitionedTable(
            spark, folder, "sightings", _SIGHTINGS_SCHEMA, "seen_at"
        )
        self._found = _DayPartitionedTable(
            spark, folder, "confirmations", _CONFIRMATIONS_SCHEMA, "block_timestamp"
        )

    def read(self) -> DataFrame:
        return self._found.read().drop("day")

    def follow(
        self,
        calls: DataFrame,
        logs: DataFrame,
        poll_seconds: float | None = POLL_SECONDS,
    ) -> StreamingQuery:
        stream_writer = writer(
            sightings(calls, logs), f"{self.folder}/_checkpoint", poll_seconds
        )
        return stream_writer.foreachBatch(lambda batch, _: self.add(batch)).start()

    def add(self, batch: DataFrame) -> None:
        """Match calls and logs across the batch and stored history. Replays add no new matches."""
        offsets = (-self.within_seconds, self.within_seconds)
        match_day = explode(
            sequence(*[_epoch_day("seen_at", offset) for offset in offsets])
        )
        ts = times.epoch_micros(col("seen_at"))
        stats = batch.withColumn("day", match_day).agg(
            collect_set("day"), F.min(ts), F.max(ts)
        )
        days, *bounds = stats.first()
        if not days:
            return
        time_range = [
            times.from_epoch_micros(lit(bound + offset * times.MICROS))
            for bound, offset in zip(bounds, offsets)
        ]
        events = self._seen.within(days, *time_range).unionByName(batch)
        matches = confirmations(events, self.within_seconds)
        new_matches = anti_join(matches, self._found.within(days, *time_range), LOG_KEY)
        run_concurrently(
            self.spark,
            lambda: self._found.append(new_matches),
            lambda: self._seen.append(batch),
        )
