"""Parquet tables with fixed schemas. Each table is stored at `<folder>/<name>.parquet`."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from chaintill import storage
from chaintill.operators.joins import anti_join
from chaintill.schemas import TABLES

# Logs are mostly random hex digits. zstd halves their size; Spark's default codec doesn't reduce it.
HEX_CODEC = "zstd"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in `TABLES` from a single Parquet file or a directory of files."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table's directory as a file stream, with at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets Spark optimize away joins against it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class AppendTable:
    """An append-only Parquet table. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str | None = None
    ):
        self.spark = spark
        self.path = table_path(folder, name)
        self.schema = StructType.fromDDL(schema or TABLES[name])

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it doesn't exist, writing an empty file to persist the schema."""
        if not self.exists():
            empty_table(self.spark, self.schema).write.parquet(self._first_folder())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> int:
        """Append `df` without deduplicating and return the number of rows written."""
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, count("*").alias("rows")
        )
        # Hadoop commits all completed tasks that share an attempt id. With the default id, that
        # includes tasks from an earlier killed job, whose rows would then be duplicated.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1
        }
        writer = self._writer(observed_df).options(**attempt_options)
        writer.parquet(self.path, "append", compression=HEX_CODEC)
        return observation.get["rows"]

    def append_absent(
        self, df: DataFrame, key: Sequence[str] | None = None, clock: str | None = None
    ) -> int:
        """Append only new rows (see `absent`), so retrying a full or partial write is idempotent."""
        return self.append(self.absent(df, key, clock))

    def absent(
        self, df: DataFrame, key: Sequence[str] | None = None, clock: str | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose `key` isn't in the table. The key defaults to all columns.

        `clock` names a non-null key column that increases over time. It is used to skip existing
        files that predate the earliest row in `df`.
        """
        if not self.exists():
            return df
        existing_df = self.read()
        if clock is not None:
            existing_df = existing_df.filter(
                col(clock) >= df.agg(F.min(clock)).scalar()
            )
        return anti_join(
            df, existing_df, key or self.schema.names, nullable=key is None
        )

    def _first_folder(self) -> str:
        return self.path

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write
