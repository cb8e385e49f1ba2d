"""Tests for exports, the node client, the database, published tables and scratch storage."""

import io
import json
import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, spark_partition_id

from chaintill import storage
from chaintill.schemas import PURCHASE_TOPIC
from chaintill.sources import exports
from chaintill.sources.node import HttpTransport, Node, NodeError
from chaintill.sources.rpc import scan_node
from chaintill.sources.tables import AppendTable, read_table
from chaintill.sources.published import PublishedTable
from tests.builders import (
    OTHER_STORE,
    START_EPOCH,
    STORE,
    blocks,
    log,
    table,
    tx,
    values,
    wallet,
)
from tests.fake_node import FakeNode


def write_lines(path: Path, *lines: dict | str) -> str:
    serialized = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    path.write_text("\n".join(serialized))
    return str(path)


def test_log_export_filters_by_range_and_quarantines_malformed_lines(
    spark, tmp_path, folder
):
    # Intentionally malformed records.
    malformed = [
        "<html>",
        '{"blockNumber": "0xa", "da',
        '{"blockNumber": "0xa", "topics": 1}',
    ]
    path = write_lines(
        tmp_path / "logs.json",
        {"blockNumber": "0xa", "logIndex": "0x0", "topics": [None, ""], "data": " ü "},
        *malformed,
        {"blockNumber": "0xB", "logIndex": "0x80000000", "topics": [], "data": ""},
        {"blockNumber": "0xc"},
        {"blockNumber": "11"},
        {"blockNumber": None},
    )
    quarantine = exports.unreadable_lines(spark, folder)

    for _ in range(2):
        logs_df = exports.read_log_export(spark, path, 10, 11, quarantine)

    assert values(logs_df, "block_number", "log_index", "topics", "data") == [
        (10, 0, [None, ""], " ü "),
        (11, None, [], ""),
    ]
    assert values(quarantine.read(), "line") == sorted(malformed)
    with pytest.raises((PySparkException, Py4JJavaError)):
        exports.read_log_export(spark, path).collect()


def test_load_blocks_deduplicates_and_is_idempotent(spark, tmp_path, folder):
    header = {"number": "0x10", "timestamp": "0xff"}
    path = write_lines(tmp_path / "blocks.json", header, header, {"timestamp": "0x1"})
    assert [exports.load_blocks(spark, path, folder) for _ in range(2)] == [1, 0]
    assert values(read_table(spark, folder, "chain_blocks")) == [(16, 255)]


@pytest.mark.parametrize(("range_blocks", "flaky"), [(101, False), (3, True)])
def test_scan_results_are_independent_of_range_size_and_retries(
    spark, range_blocks, flaky
):
    logs = [log(1, block) for block in (0, 100, 100, 101, 150, 202, 203)]
    logs += [log(2, 100, address=OTHER_STORE), log(3, 100, topics=[])]
    transport = FakeNode(
        logs, blocks(0, 100, 101, 202), flaky, widest_range=range_blocks
    )
    node = Node(transport, first_pause_seconds=0, batch_size=4)

    logs_df = scan_node(spark, node, addresses=[STORE], range_blocks=range_blocks)

    assert values(logs_df, "block_number", "block_epoch") == [
        (block, None if block == 150 else START_EPOCH + block)
        for block in (0, 100, 100, 101, 150, 202)
    ]


def test_range_exceeding_log_limit_is_bisected_down_to_one_block(spark):
    block_numbers = [0, 40, 41, 41, 42, 100, 250]

    def scan_block_numbers(max_logs: int) -> list[int]:
        logs = [log(1, block) for block in block_numbers]
        transport = FakeNode(logs, blocks(2000), most_logs=max_logs)
        return values(scan_node(spark, Node(transport, attempts=1)), "block_number")

    assert scan_block_numbers(max_logs=2) == block_numbers
    with pytest.raises(PySparkException, match="too many logs"):
        scan_block_numbers(max_logs=1)


def test_header_requests_are_batched_for_sparse_logs():
    log_blocks = range(0, 1_000_000, 10_000)
    transport = FakeNode([log(1, block) for block in log_blocks], blocks(*log_blocks))
    methods = []

    def recording_transport(requests: list[dict]) -> list[dict]:
        methods.append(requests[0]["method"])
        return transport(requests)

    starts = range(0, 1_000_000, 100)
    ranges = pa.record_batch(
        {"from_block": starts, "to_block": [start + 99 for start in starts]}
    )
    batches = Node(recording_transport).fetch_logs(
        iter([ranges]), {"topics": log(1)["topics"][:1]}
    )

    epochs = pa.Table.from_batches(batches)["block_epoch"].to_pylist()
    assert epochs == [START_EPOCH + block for block in log_blocks]
    assert methods.count("eth_getBlockByNumber") == 2


def test_fetch_logs_yields_batches_incrementally():
    numbers = range(2500)
    transport = FakeNode(
        [log(number, number // 100) for number in numbers], blocks(*range(25))
    )
    ranges = pa.record_batch({"from_block": range(25), "to_block": range(25)})
    node = Node(transport, batch_size=1)

    batches = list(node.fetch_logs(iter([ranges]), {"topics": log(1)["topics"][:1]}))

    assert list(map(len, batches)) == [1000, 1000, 500]
    assert pa.Table.from_batches(batches)["transaction_hash"].to_pylist() == list(
        map(tx, numbers)
    )


def test_scan_partitions_are_capped_by_node_connections(spark):
    transport = FakeNode([log(1, block) for block in range(0, 2000, 50)], blocks(2000))
    logs_df = scan_node(spark, Node(transport, connections=1))
    assert values(logs_df, spark_partition_id()) == [0] * 40


def test_empty_address_filter_returns_no_logs(spark):
    node = Node(FakeNode([log(1)], blocks(10)))
    assert scan_node(spark, node).count() == 1
    assert scan_node(spark, node, addresses=[]).isEmpty()


def test_node_raises_after_exhausting_retries():
    with pytest.raises(NodeError, match="failed 3 times: made-up outage"):
        Node(FakeNode([], [], down=True), attempts=3, first_pause_seconds=0).head()


def test_requests_are_posted_as_a_json_batch(monkeypatch):
    posted = []

    def fake_urlopen(request, timeout):
        posted.append((request.full_url, json.loads(request.data)))
        return io.BytesIO(b'[{"jsonrpc": "2.0", "id": 0, "result": "0x2a"}]')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert Node(HttpTransport("http://node.invalid")).head() == 42
    request = {"jsonrpc": "2.0", "id": 0, "method": "eth_blockNumber", "params": []}
    assert posted == [("http://node.invalid", [request])]


@pytest.fixture
def database_url() -> str:
    """Return a JDBC URL for a new Derby database, which runs in the Spark JVM without a server."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_append_ignores_uncommitted_files_from_killed_job(spark, folder):
    target = AppendTable(spark, folder, "numbers", "id bigint")
    spark.range(3).write.parquet(
        f"{target.path}/_temporary/0/task_202401010000_0001_m_000000"
    )
    target.append_absent(spark.range(3), ["id"])
    assert values(target.read()) == [0, 1, 2]


def test_failed_write_preserves_previous_version(spark, folder):
    published = PublishedTable(spark, folder, "numbers")
    published.replace(spark.range(2), mark=7)
    with pytest.raises(PySparkException):
        published.replace(
            spark.range(5).filter(assert_true(col("id") < 4).isNull()), mark=8
        )

    reopened = PublishedTable(spark, folder, "numbers")
    assert (values(reopened.read()), reopened.mark()) == ([0, 1], 7)
    assert values(spark.read.parquet(f"{folder}/numbers")) == [0, 1]


def test_interrupted_version_swap_loses_no_rows(spark, folder):
    def failing_move(*_) -> None:
        raise OSError("made-up outage")

    PublishedTable(spark, folder, "numbers").replace(spark.range(1), mark=1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        monkeypatch.setattr(storage.ManagedFolder, "move_to", failing_move)
        PublishedTable(spark, folder, "numbers").replace(spark.range(2), mark=2)

    reopened = PublishedTable(spark, folder, "numbers", ["id"])
    assert reopened.mark() == 2
    reopened.upsert(spark.range(2, 3), mark=3)
    assert values(spark.read.parquet(f"{folder}/numbers")) == [0, 1, 2]


def test_upserts_are_visible_to_parquet_readers_and_writer_prunes_only_own_versions(
    spark, folder
):
    schema = "key int, total int"
    PublishedTable(spark, folder, "totals", ["key"]).upsert(
        table(spark, schema, [(9, 9)]), mark=0
    )

    published = PublishedTable(spark, folder, "totals", ["key"])
    expected = {9: 9}
    for batch_id in range(1, 4):
        updates = {0: batch_id, batch_id % 2 + 1: batch_id}
        published.upsert(table(spark, schema, updates.items()), batch_id)
        expected |= updates
        assert values(spark.read.parquet(published.path)) == sorted(expected.items())
        columns = pq.read_table(published.path).to_pydict().values()
        assert sorted(zip(*columns)) == sorted(expected.items())

    assert published.covers(3) and not published.covers(4)
    (retained_version,) = Path(folder, "_versions", "totals").glob("[0-9]*")
    assert values(spark.read.parquet(str(retained_version))) == [(9, 9)]


def test_large_address_list_is_split_across_filters():
    addresses = [wallet(number) for number in range(1001)]
    address_chunks = []
    chain = FakeNode(
        [log(n, address=addresses[n]) for n in (0, 1000)] + [log(7)], blocks(10)
    )

    def recording_transport(requests: list[dict]) -> list[dict]:
        if requests[0]["method"] == "eth_getLogs":
            address_chunks.extend(
                request["params"][0]["address"] for request in requests
            )
        return chain(requests)

    ranges = pa.record_batch({"from_block": [0], "to_block": [100]})
    log_filter = {"topics": [PURCHASE_TOPIC], "address": addresses}
    batches = Node(recording_transport).fetch_logs([ranges], log_filter)

    assert pa.Table.from_batches(batches)["transaction_hash"].to_pylist() == [
        tx(0),
        tx(1000),
    ]
    assert address_chunks == [addresses[:1000], addresses[1000:]]


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with storage.Scratch(spark, "trial") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch.path).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not Path(scratch.path).exists()


def test_managed_folder_rejects_existing_path(spark, folder):
    with pytest.raises(FileExistsError):
        storage.ManagedFolder(spark, folder)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
