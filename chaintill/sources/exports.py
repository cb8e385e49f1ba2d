"""Read JSON Lines exports of logs and block headers from a node's JSON-RPC interface."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, regexp_extract, when

from chaintill.functions import times
from chaintill.operators.blocks import filter_block_range
from chaintill.sources.manifests import STRICT_JSON_OPTIONS
from chaintill.sources.tables import AppendTable
from chaintill.storage import Scratch

log = logging.getLogger(__name__)

LOG_EXPORT_SCHEMA = """
    blockNumber string, transactionHash string, logIndex string, address string,
    topics array<string>, data string
"""
BLOCK_EXPORT_SCHEMA = "number string, timestamp string"


def unreadable_lines(spark: SparkSession, folder: str) -> AppendTable:
    """Return the quarantine table for corrupt JSON records."""
    return AppendTable(
        spark, folder, "unreadable_lines", "file_path string, line string"
    )


def _parse_hex_quantity(column_name: str, type_name: str) -> Column:
    """Parse a 0x-prefixed JSON-RPC hex quantity, returning null if malformed or too large."""
    digits = regexp_extract(column_name, r"^0[xX]0*(\p{XDigit}{1,16})\z", 1)
    return conv(digits, 16, 10).try_cast(type_name)


def _read_lines(
    spark: SparkSession,
    path: str,
    schema: str,
    columns: list[Column],
    quarantine: AppendTable | None,
) -> DataFrame:
    """Read `columns` from lines matching `schema`. Others go to `quarantine`, or fail without it."""
    reader = spark.read.options(**STRICT_JSON_OPTIONS)
    if quarantine is None:
        return reader.json(path, schema, mode="FAILFAST").select(*columns)
    parsed = reader.json(
        path, f"{schema}, line string", columnNameOfCorruptRecord="line"
    )
    # Spark detects corrupt records only from the fields that a query uses. Materialize the parsed
    # rows so that each line is classified consistently and the input is read only once.
    file_path = when(col("line").isNotNull(), col("_metadata.file_path")).alias(
        "file_path"
    )
    lines, counts = Scratch(spark, "export").keep_measured(
        parsed.select(*columns, "line", file_path), unreadable=count("line")
    )
    if counts["unreadable"]:
        log.warning(
            "%d lines of %s are set aside in %s",
            counts["unreadable"],
            path,
            quarantine.path,
        )
        quarantine.append_absent(lines.select("file_path", "line").dropna())
    return lines.filter(col("line").isNull()).drop("file_path", "line")


def read_log_export(
    spark: SparkSession,
    path: str,
    from_block: int | None = None,
    to_block: int | None = None,
    quarantine: AppendTable | None = None,
) -> DataFrame:
    """Read the exported logs in an inclusive block range, leaving string values unchanged."""
    columns = [
        _parse_hex_quantity("blockNumber", "bigint").alias("block_number"),
        col("transactionHash").alias("transaction_hash"),
        _parse_hex_quantity("logIndex", "int").alias("log_index"),
        *map(col, ("address", "topics", "data")),
    ]
    return filter_block_range(
        _read_lines(spark, path, LOG_EXPORT_SCHEMA, columns, quarantine),
        from_block,
        to_block,
    )


def read_block_export(
    spark: SparkSession, path: str, quarantine: AppendTable | None = None
) -> DataFrame:
    """Read and deduplicate exported blocks, with timestamps in epoch seconds.

    Pending blocks have no number and are dropped.
    """
    columns = [
        _parse_hex_quantity("number", "bigint").alias("block_number"),
        _parse_hex_quantity("timestamp", "bigint").alias("block_epoch"),
    ]
    headers = _read_lines(
        spark, path, BLOCK_EXPORT_SCHEMA, columns, quarantine
    ).dropna()
    return headers.groupBy("block_number").agg(
        F.min("block_epoch").alias("block_epoch")
    )


def load_logs(
    spark: SparkSession,
    path: str,
    folder: str,
    from_block: int | None = None,
    to_block: int | None = None,
) -> int:
    """Append exported logs to `chain_logs` with `received_at` set to now; return the row count.

    Each line counts as a delivery, so loading a file twice appends duplicates. The indexer
    deduplicates them downstream.
    """
    logs = read_log_export(
        spark, path, from_block, to_block, unreadable_lines(spark, folder)
    )
    deliveries = logs.withColumn("received_at", times.now())
    return AppendTable(spark, folder, "chain_logs").append(deliveries)


def load_blocks(spark: SparkSession, path: str, folder: str) -> int:
    """Append an export's new blocks to `chain_blocks` and return the number of rows added."""
    blocks = read_block_export(spark, path, unreadable_lines(spark, folder))
    table = AppendTable(spark, folder, "chain_blocks")
    return table.append_absent(blocks, ["block_number"], clock="block_number")
