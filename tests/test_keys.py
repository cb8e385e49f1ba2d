"""Tests for the key index, which keeps micro-batch cost from growing with table size."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from chaintill.operators.deliveries import pack_keys, unpack_keys
from chaintill.schemas import LOG_KEY
from chaintill.session import overridden
from chaintill.sources import keys
from chaintill.sources.keys import IndexedKeys
from chaintill.sources.replay import Replay
from chaintill.sources.tables import empty_table
from chaintill.sources.warehouse import ChainTable
from tests.builders import listed, tx, values


def make_keyed_df(spark: SparkSession, first_id: int, last_id: int) -> DataFrame:
    """Build a DataFrame of ids `first_id` through `last_id` and synthetic keys derived from them."""
    return spark.range(first_id, last_id + 1, numPartitions=1).selectExpr(
        "id",
        "sha2(string(id), 256) AS transaction_hash",
        "0 AS log_index",
        "id AS block_number",
    )


def append(table: ChainTable, df: DataFrame) -> None:
    table.append(
        empty_table(table.spark, table.schema).unionByName(df, allowMissingColumns=True)
    )


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Count the rows in the Parquet pages read by an executed query's file scans."""
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    metrics = [
        scan.metrics().apply("numOutputRows")
        for scan in scans
        if "Scan" in scan.nodeName()
    ]
    return sum(metric.value() for metric in metrics)


@pytest.mark.parametrize("size", [10_000, 200_000])
def test_lookup_scans_one_page_per_key_regardless_of_table_size(
    spark, folder, monkeypatch, size
):
    monkeypatch.setattr(keys, "KEYS_PER_PART", 50_000)
    table = ChainTable(spark, folder, "purchases")
    append(table, make_keyed_df(spark, 1, size))
    key_index = IndexedKeys(table, f"{folder}/keys")
    assert key_index.begin() == size

    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        existing_keys_df = key_index.among(
            make_keyed_df(spark, -2, 5).select(*LOG_KEY), 8
        )
        assert values(existing_keys_df) == values(make_keyed_df(spark, 1, 5), *LOG_KEY)

    assert 0 < count_scanned_rows(existing_keys_df) <= 8 * keys.KEYS_PER_PAGE


def test_key_index_survives_compaction_restarts_and_interrupted_appends(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keys, "MERGED_AT_ONCE", 3)
    table = ChainTable(spark, folder, "raw_logs")
    key_index = IndexedKeys(table, f"{folder}/keys")
    for first_id in range(1, 41, 10):
        batch_df = make_keyed_df(spark, first_id, first_id + 9)
        assert key_index.begin() == first_id - 1
        append(table, batch_df)
        if first_id != 11:
            key_index.finish(batch_df, 10, first_id + 9)
    append(table, make_keyed_df(spark, 41, 42))

    restarted_index = IndexedKeys(table, f"{folder}/keys")

    assert restarted_index.begin() == 42
    lookup_df = make_keyed_df(spark, 0, 43).select(*LOG_KEY)
    for count in (44, 10**9):
        assert values(restarted_index.among(lookup_df, count), *LOG_KEY) == values(
            table.read(), *LOG_KEY
        )
    assert len(list(Path(folder, "keys").iterdir())) == 3


def test_large_batch_lookup_returns_all_matches_with_few_false_positives(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_ROWS", 100)
    table = ChainTable(spark, folder, "purchases")
    append(table, make_keyed_df(spark, 1, 20_000))
    key_index = IndexedKeys(table, f"{folder}/keys")
    key_index.begin()

    candidate_keys = set(
        values(key_index.among(make_keyed_df(spark, -499, 500).select(*LOG_KEY), 1000))
    )

    assert candidate_keys >= set(values(make_keyed_df(spark, 1, 500), *LOG_KEY))
    assert len(candidate_keys) < 1500


def test_keys_are_smaller_on_disk_than_their_hex_strings(spark, folder):
    df = make_keyed_df(spark, 1, 20_000)
    table = ChainTable(spark, folder, "purchases")
    append(table, df)
    IndexedKeys(table, f"{folder}/keys").begin()
    replay_path = Replay(df, "id")._scratch.path

    for path in (table.path, f"{folder}/keys", replay_path):
        size_bytes = sum(file.stat().st_size for file in Path(path).rglob("*.parquet"))
        assert 32 * 20_000 < size_bytes < 50 * 20_000


def test_packing_halves_valid_hash_and_round_trips_malformed_values(spark):
    # Synthetic hashes with the wrong case, prefix, length or digits.
    malformed = [
        tx(1).upper(),
        tx(1)[2:],
        "0xabc",
        "0x0abc",
        "0x41",
        "A",
        "0xé",
        "0x",
        "",
        None,
    ]
    hashes = [tx(1), *malformed]
    packed_df = pack_keys(spark.createDataFrame(zip(hashes), "transaction_hash string"))

    assert listed(unpack_keys(packed_df)) == hashes
    assert packed_df.distinct().count() == len(hashes)
    assert len(listed(packed_df)[0]) == 33
