"""Queries over the raw log feed and the contracts that emit the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, to_json

from chaintill.jobs.quarantine import validate_logs
from chaintill.jobs.registry import build_registry
from chaintill.operators import abi, audit, blocks, logs
from chaintill.schemas import LOG_KEY, PURCHASE_VALUE_COLUMNS
from chaintill.sources import manifests
from chaintill.sources.chain import Chain
from chaintill.sources.tables import read_table, read_tables
from chaintill.sources.warehouse import Warehouse
from chaintill.storage import Scratch


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_logs")


def _read_registered_events(spark: SparkSession, folder: str) -> DataFrame:
    valid_manifests = manifests.get_valid_manifests(
        manifests.read_manifests(spark, folder)
    )
    return abi.registered_events(abi.abi_entries(valid_manifests))


def contract_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ABI entries from each contract's latest manifest and report invalid files."""
    manifest_files = manifests.read_manifests(spark, folder)
    return build_registry(manifest_files, Scratch(spark, "registry").path)


def filter_logs(
    spark: SparkSession,
    folder: str,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Return the raw purchase logs emitted by watched contracts."""
    watched_contracts = manifests.get_watched_contracts(
        manifests.read_manifests(spark, folder)
    )
    return logs.filter_logs(
        _logs(spark, folder), watched_contracts, from_block, to_block
    )


def attach_block_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log delivery with its arrival time and block timestamp."""
    timestamped_logs = blocks.attach_block_time(
        *read_tables(spark, folder, "chain_logs", "chain_blocks")
    )
    return timestamped_logs.select(
        "block_number", *LOG_KEY, "received_at", "block_timestamp"
    )


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate fetched blocks and convert their epoch seconds to UTC timestamps."""
    return blocks.block_times(read_table(spark, folder, "chain_blocks"))


def quarantine_logs(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return the watched purchase logs that cannot be stored or decoded."""
    quarantine = Warehouse.scratch(spark).quarantine
    validate_logs(Chain.read(spark, folder).judged(), quarantine, strict)
    return quarantine.read().select(
        "block_number", *LOG_KEY, "received_at", "reason", "storable"
    )


def normalize_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize well-formed logs from all contracts to the storage format, with topics as JSON."""
    chain_logs, block_headers = read_tables(spark, folder, "chain_logs", "chain_blocks")
    timestamped_logs = blocks.attach_block_time(
        logs.normalize_logs(chain_logs), block_headers, chain_logs
    )
    topics = to_json("topics").alias("topics_json")
    return timestamped_logs.select(
        "block_number", *LOG_KEY, "contract_address", topics, "data", "block_timestamp"
    )


def topics_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored log topics as JSON and as separate columns, for tools without array support."""
    return read_table(spark, folder, "raw_logs").select(
        "id",
        to_json("topics").alias("topics_json"),
        *[get("topics", position).alias(f"topic{position}") for position in range(4)],
    )


def decode_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every valid purchase log delivery, regardless of the emitting address."""
    return logs.decode_purchases(_logs(spark, folder)).select(
        *LOG_KEY, *PURCHASE_VALUE_COLUMNS
    )


def decode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each 32-byte payload word as an unsigned integer without losing precision."""
    return logs.decode_words(_logs(spark, folder))


def checksum_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each emitting address in EIP-55 format with its count of invalid checksums."""
    return audit.checksum_addresses(_logs(spark, folder))


def hot_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Find contracts that each emit at least 1% of logs, to size and partition indexing work."""
    return audit.hot_contracts(_logs(spark, folder))


def event_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered event's topic hash and its count of matching log deliveries."""
    return abi.event_topics(
        _read_registered_events(spark, folder), _logs(spark, folder)
    )


def decode_abi_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode logs from all registered contracts into named arguments using their ABIs."""
    return abi.decode_events(
        _read_registered_events(spark, folder), _logs(spark, folder)
    )
