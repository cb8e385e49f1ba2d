"""Tests for how streaming jobs handle late data, restarts and failures."""

import time
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from chaintill import storage
from chaintill.operators import polls, reports
from chaintill.session import overridden
from chaintill.sources.node import Node, NodeError
from chaintill.sources.replay import Replay, run_replays
from chaintill.sources.tables import read_table, stream_table
from chaintill.sources.published import PublishedTable, read_published
from chaintill.sources.warehouse import Warehouse
from chaintill.streaming import boards, indexer
from chaintill.streaming.confirmations import ConfirmedCalls
from chaintill.streaming.dedupe import LogDeduplicator
from chaintill.streaming.indexer import LogFollower, NodeFollower
from chaintill.streaming.progress import ProgressLog
from chaintill.streaming.sinks import writer
from tests.builders import (
    OTHER_STORE,
    STORE,
    append_parquet_files,
    at,
    blocks,
    call,
    listed,
    log,
    poll,
    purchase,
    raw_log,
    table,
    tx,
    values,
)
from tests.fake_node import FakeNode

DAY = 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def contracts(spark):
    return table(spark, "contract_address string", [(STORE,)])


def outage(*_) -> None:
    raise OSError("made-up outage")


def test_indexer_replays_partially_written_batch(spark, contracts, folder):
    def run_indexer(fail_purchases_write: bool = False) -> Warehouse:
        warehouse = Warehouse(spark, f"{folder}/warehouse")
        if fail_purchases_write:
            warehouse.purchases.append = outage
        read_blocks = partial(read_table, spark, folder, "chain_blocks")
        logs_df = stream_table(spark, folder, "chain_logs")
        LogFollower(read_blocks, contracts, warehouse).follow(
            logs_df, None
        ).awaitTermination()
        return warehouse

    append_parquet_files(
        folder, chain_logs=[log(1, 10), log(2, None)], chain_blocks=blocks(5, 10)
    )
    run_indexer()
    append_parquet_files(
        folder,
        chain_logs=[log(1, 20), log(3, 20), log(4, 5)],
        chain_blocks=blocks(20, 26),
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_indexer(fail_purchases_write=True)
    for committed_df in Warehouse(spark, f"{folder}/warehouse").committed().values():
        assert listed(committed_df, "transaction_hash") == [tx(1)]
    warehouse = run_indexer()

    for target in (warehouse.raw_logs, warehouse.purchases):
        assert values(target.read(), "id", "transaction_hash", "block_number") == [
            (1, tx(1), 10),
            (2, tx(4), 5),
            (3, tx(3), 20),
        ]
    assert listed(warehouse.quarantine.read(), "reason") == ["bad_key"]
    progress_df = ProgressLog(warehouse).read().orderBy("ts")
    metric_columns = (
        "events_seen",
        "purchases_inserted",
        "current_block",
        "chain_head",
    )
    assert listed(progress_df, *metric_columns) == [
        (2, 1, 10, 10),
        (3, 0, 10, 26),
        (3, 2, 20, 26),
    ]
    assert listed(progress_df, "lag_blocks", "remaining_blocks") == [
        (10, 0),
        (15, 16),
        (5, 6),
    ]
    assert listed(progress_df, "error") == [None, "made-up outage", None]


def test_node_follower_recovers_from_outage(spark, contracts, folder):
    chain = FakeNode(
        [log(1, 5), log(2, 300), log(3, 300, address=OTHER_STORE)], blocks(5)
    )
    warehouse = Warehouse(spark, folder)
    follower = NodeFollower(
        Node(chain, attempts=1), contracts, warehouse, ranges_per_pass=2
    )

    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and query.isActive
            time.sleep(0.2)

    query = follower.follow(poll_seconds=0.5)
    try:
        wait_for(lambda: follower.next_block == 6)
        chain.down = True
        wait_for(lambda: not follower.progress.read().dropna(subset="error").isEmpty())
        chain.blocks, chain.down = blocks(5, 300, 310), False
        wait_for(lambda: follower.next_block == 311)
    finally:
        query.stop()

    assert values(warehouse.raw_logs.read(), "id", "block_timestamp") == [
        (1, at(5)),
        (2, at(300)),
    ]
    assert values(warehouse.purchases.read(), "transaction_hash") == [tx(1), tx(2)]
    progress_df = follower.progress.read()
    assert set(listed(progress_df, "current_block")) == {5, 207, 310}
    assert max(
        listed(
            polls.compute_ingest_counters(progress_df), "events_total", "blocks_total"
        )
    ) == (2, 311)
    assert NodeFollower(Node(chain), contracts, warehouse).next_block == 301


def test_offset_advances_only_after_pass_is_committed(
    spark, contracts, folder, monkeypatch
):
    chain = FakeNode([log(1, 5)], blocks(5))
    write_text = storage.write_text
    offsets = set()
    follower = NodeFollower(Node(chain), contracts, Warehouse(spark, folder))

    def write_and_record_offset(*args) -> None:
        write_text(*args)
        offsets.add(follower.next_block)

    monkeypatch.setattr(storage, "write_text", write_and_record_offset)
    follower.poll()

    assert (offsets, follower.next_block) == ({0}, 6)


def test_backfill_of_sparse_chain_takes_few_passes(spark, contracts, folder):
    logs = [log(1, 5), log(2, 40_000), log(1, 80_000), log(3, 80_000)]
    chain = FakeNode(logs, blocks(5, 40_000, 80_000))
    warehouse = Warehouse(spark, folder)
    follower = NodeFollower(Node(chain), contracts, warehouse, range_blocks=1)

    follower.poll()

    assert values(follower.progress.read(), "current_block") == [9_999, 80_000]
    for committed_df in warehouse.committed().values():
        assert values(committed_df, "id", "block_number") == [
            (1, 5),
            (2, 40_000),
            (3, 80_000),
        ]


def test_pass_size_shrinks_when_logs_are_dense():
    num_ranges = 100 * indexer.RANGES_PER_PASS
    assert (
        indexer._next_pass_ranges(num_ranges, 4 * indexer.LOGS_PER_PASS)
        == num_ranges // 4
    )
    assert indexer._next_pass_ranges(num_ranges, 10**12) == indexer.RANGES_PER_PASS


def test_purchase_with_late_header_is_ingested_once_without_blocking(
    spark, contracts, folder
):
    logs = [
        *[log(block, block) for block in (4, 5, 6, 7)],
        log(9, 9, data="made-up damage"),
    ]
    chain = FakeNode(logs, blocks(7, 9))
    warehouse = Warehouse(spark, folder)

    def start_follower() -> NodeFollower:
        follower = NodeFollower(
            Node(chain, first_pause_seconds=0), contracts, warehouse
        )
        follower.poll()
        return follower

    active_follower = start_follower()
    assert values(warehouse.purchases.read(), "block_number") == [7]
    chain.blocks += blocks(6)
    active_follower.poll()
    assert values(warehouse.purchases.read(), "block_number") == [6, 7]
    chain.blocks += blocks(5)
    start_follower()
    start_follower()

    for committed_df in warehouse.committed().values():
        assert values(committed_df, "block_number") == [5, 6, 7]
    assert values(warehouse.quarantine.read(), "block_number") == [4, 5, 6, 9]


def test_backfill_interrupted_between_passes_does_not_skip_gap(
    spark, contracts, folder
):
    warehouse = Warehouse(spark, folder)
    warehouse.raw_logs.append(table(spark, "raw_logs", [raw_log(2, block=300)]))
    warehouse.note_unfinished(0)
    chain = FakeNode([log(1, 200), log(2, 300)], blocks(200, 300))
    outages = [False, True]

    def fail_on_second_head_request(requests: list[dict]) -> list[dict]:
        if requests[0]["method"] == "eth_blockNumber":
            chain.down = outages.pop(0)
        return chain(requests)

    follower = NodeFollower(
        Node(fail_on_second_head_request, 1), contracts, warehouse, ranges_per_pass=1
    )
    with pytest.raises(NodeError):
        follower.poll()

    assert follower.next_block == 101
    assert warehouse.resume_block() <= 101


def test_deduplicator_emits_each_key_once_across_restart_and_failure(spark, folder):
    def run_deduplicator(fail_after_write: bool = False) -> LogDeduplicator:
        deduplicator = LogDeduplicator(spark, f"{folder}/unique")
        if fail_after_write:
            append = deduplicator.logs.append
            deduplicator.logs.append = lambda df: outage(append(df))
        for start_query in (deduplicator.follow_keyless, deduplicator.follow):
            start_query(
                stream_table(spark, folder, "chain_logs"), None
            ).awaitTermination()
        return deduplicator

    duplicates = [
        log(1, block_number=None, data="0"),
        *[log(1, data=data) for data in (None, "b", "a")],
    ]
    append_parquet_files(
        folder, chain_logs=[*duplicates, log(2, transaction_hash="0xAB")]
    )
    run_deduplicator()
    late_duplicate = log(1, transaction_hash=tx(1).upper(), received_at=at(365 * DAY))
    append_parquet_files(
        folder, chain_logs=[late_duplicate, log(3, data="c"), log(4, log_index=None)]
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_deduplicator(fail_after_write=True)
    deduplicator = run_deduplicator()

    assert values(deduplicator.logs.read(), "transaction_hash", "data") == [
        (tx(1), "a"),
        (tx(3), "c"),
    ]
    invalid_key_df = spark.read.parquet(f"{deduplicator.folder}/keyless_logs.parquet")
    assert values(invalid_key_df, "transaction_hash") == [tx(4), "0xAB"]


def test_late_purchase_updates_daily_sales_and_replay_is_idempotent(spark, folder):
    def run_report() -> None:
        purchases_df = stream_table(spark, folder, "purchases")
        query = boards.follow_report(
            purchases_df, folder, reports.DAILY_SALES, poll_seconds=None
        )
        query.awaitTermination()

    append_parquet_files(folder, purchases=[purchase(1), purchase(2, seconds=90 * DAY)])
    run_report()
    append_parquet_files(folder, purchases=[purchase(3)])
    upsert = PublishedTable.upsert
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(
            PublishedTable, "upsert", lambda *args: outage(upsert(*args))
        )
        run_report()
    run_report()

    daily_sales_df = read_published(spark, folder, "daily_sales")
    assert values(daily_sales_df, "sale_date", "total_transactions") == [
        (date(2024, 1, 1), 2),
        (date(2024, 3, 31), 1),
    ]


def test_dashboards_handle_late_and_duplicate_polls(spark, folder):
    latest_poll = poll(1000, head=105, events_seen=3)
    for batch in (
        [latest_poll],
        [latest_poll, poll(990, head=150, error="slow"), poll(2000, head=None)],
    ):
        polls_df = stream_table(
            spark, append_parquet_files(folder, indexer_polls=batch), "indexer_polls"
        )
        jobs = (boards.follow_indexer_status, boards.follow_event_rate)
        for query in [start_query(polls_df, folder, None) for start_query in jobs]:
            query.awaitTermination()

    status_df = read_published(spark, folder, "indexer_status")
    assert listed(status_df) == [("one", "run", at(1000), 105, 100, 5, "yellow", 50)]
    windows = values(read_published(spark, folder, "event_rate").drop("instance"))
    assert windows == [
        *[(at(start), 2, 1, 3) for start in range(945, 991, 15)],
        *[(at(start), 1, 0, 0) for start in range(1950, 1996, 15)],
    ]


def test_call_is_confirmed_once_per_log_within_ten_minutes(spark, folder):
    def make_received_log(number: int, seconds: float, **overrides) -> dict:
        return log(number, received_at=at(seconds), **overrides)

    batches = [
        (
            [call(1), call(1), call(2), call(3)],
            [make_received_log(3, 2), make_received_log(1, 5), make_received_log(5, 6)],
        ),
        (
            [call(4, "withdraw"), call(5, value=0)],
            [
                make_received_log(1, 7),
                make_received_log(1, 8, log_index=1),
                make_received_log(4, 9),
                make_received_log(2, 602),
            ],
        ),
        (
            [call(3 * DAY)],
            [
                make_received_log(3, 603.000001),
                make_received_log(8, 3 * DAY),
                make_received_log(DAY - 1, DAY + 9),
            ],
        ),
        # These records arrive days late, and the last call matches a log across a date boundary.
        (
            [call(6), call(1), call(DAY - 1)],
            [make_received_log(6, 9), make_received_log(1, 5)],
        ),
    ]
    for calls, logs in batches:
        append_parquet_files(folder, contract_calls=calls, chain_logs=logs)
        streams = [
            stream_table(spark, folder, name)
            for name in ("contract_calls", "chain_logs")
        ]
        ConfirmedCalls(spark, f"{folder}/out").follow(*streams, None).awaitTermination()

    confirmed_df = spark.read.parquet(f"{folder}/out/confirmations.parquet")
    assert values(confirmed_df, "transaction_hash", "log_index") == [
        (tx(1), 0),
        (tx(1), 1),
        *[(tx(number), 0) for number in (2, 5, 6, DAY - 1)],
    ]


def test_replay_emits_all_rows_in_order_with_ties_in_same_batch(spark, folder):
    batches = []

    def start_query(stream, poll_seconds):
        stream_writer = writer(stream, folder, poll_seconds)
        return stream_writer.foreachBatch(
            lambda df, _: batches.append(values(df))
        ).start()

    run_replays(
        [start_query], Replay(spark.range(30).selectExpr("id % 6 AS block"), "block")
    )

    assert batches == [[block] * 5 + [block + 1] * 5 for block in (0, 2, 4)]
