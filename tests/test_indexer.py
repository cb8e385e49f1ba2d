"""Tests for the batch indexer and warehouse maintenance."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from chaintill.jobs import indexer, quarantine, rewind, setup, storing
from chaintill.operators import lookups
from chaintill.operators.blocks import resume_points
from chaintill.operators.reports import REPORTS
from chaintill.plans import indexing
from chaintill.sources import keys
from chaintill.sources.chain import Chain
from chaintill.sources.warehouse import ChainTable, Warehouse
from tests.builders import (
    ANN,
    BO,
    CY,
    MILLI_ETH,
    OTHER_STORE,
    PRODUCTS,
    STORE,
    append_parquet_files,
    at,
    blocks,
    listed,
    log,
    manifest,
    purchase,
    raw_log,
    table,
    tx,
    values,
)


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, f"{folder}/warehouse")


@pytest.fixture
def deliver(spark, folder):
    """Provide a helper that appends logs (and by default their blocks) and returns the input path."""
    source = append_parquet_files(f"{folder}/input", contract_manifests=[manifest()])

    def append_logs(*logs: dict, fetched: list[int] | None = None) -> str:
        block_numbers = (
            [row["block_number"] for row in logs] if fetched is None else fetched
        )
        return append_parquet_files(
            source, chain_logs=logs, chain_blocks=blocks(*block_numbers)
        )

    return append_logs


def inject_write_failure(monkeypatch, table_name: str, after: int = 0) -> None:
    """Make appends to the given table raise OSError once `after` appends have succeeded."""
    original_append = ChainTable.append
    allowed_writes = iter(range(after))

    def failing_append(self, rows):
        if (
            self.path.endswith(f"{table_name}.parquet")
            and next(allowed_writes, None) is None
        ):
            raise OSError("made-up outage")
        return original_append(self, rows)

    monkeypatch.setattr(ChainTable, "append", failing_append)


def test_index_routes_logs_to_three_tables_and_is_idempotent(spark, deliver, warehouse):
    source = deliver(
        log(1),
        log(1),
        log(2, data="0x"),
        log(3, log_index=None),
        log(4, address=OTHER_STORE),
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)

    first = indexer.index(spark, source, warehouse.folder)
    second = indexer.index(spark, source, warehouse.folder)

    assert (first.logs_seen, first.logs_accepted, first.logs_rejected) == (4, 2, 2)
    assert (first.raw_logs_inserted, first.purchases_inserted) == (2, 1)
    assert (second.logs_seen, second.raw_logs_inserted, second.purchases_inserted) == (
        4,
        0,
        0,
    )
    assert values(warehouse.raw_logs.read(), "id", "data", "block_timestamp") == [
        (1, log(1)["data"], at(10)),
        (2, "", at(10)),
    ]
    (stored_row,) = (
        warehouse.purchases.read().drop("address_key", "block_bucket").collect()
    )
    assert stored_row.asDict() == purchase(1, indexed_at=stored_row.indexed_at)
    assert started_at <= stored_row.indexed_at <= datetime.now(UTC).replace(tzinfo=None)
    assert values(warehouse.quarantine.read(), "transaction_hash", "reason") == [
        (tx(2), "short_data"),
        (tx(3), "bad_key"),
    ]


def test_each_table_keeps_its_first_valid_record_per_key(spark, deliver, warehouse):
    source = deliver(
        log(1, block=10, received_at=at(99)),
        log(1, block=12, data=None),
        log(1, block=14),
        # Same arrival time and block, so the lower checksummed address breaks the tie.
        log(2, buyer=BO),
        log(2, buyer=CY),
    )
    indexer.index(spark, source, warehouse.folder)
    assert values(warehouse.raw_logs.read(), "transaction_hash", "block_number")[0] == (
        tx(1),
        12,
    )
    assert values(warehouse.purchases.read(), "block_number", "buyer_address") == [
        (10, CY),
        (14, ANN),
    ]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("large_table_bytes", [0, keys.LARGE_TABLE_BYTES])
def test_index_preserves_existing_rows_and_continues_ids_in_chain_order(
    spark, deliver, warehouse, monkeypatch, large_table_bytes
):
    monkeypatch.setattr(keys, "LARGE_TABLE_BYTES", large_table_bytes)
    warehouse.purchases.append(
        table(spark, "purchases", [purchase(1, amount=7, id=500)])
    )
    logs = [log(n, block=n * 7919 % 5 * 60_000, log_index=n % 3) for n in range(2, 60)]

    indexer.index(spark, deliver(log(1, block=250_000), *logs), warehouse.folder)

    sort_keys = [
        (row["block_number"], row["log_index"], row["transaction_hash"]) for row in logs
    ]
    stored_rows = values(
        warehouse.purchases.read(), "id", "transaction_hash", "price_wei"
    )
    assert stored_rows[0] == (500, tx(1), 7)
    assert [row[:2] for row in stored_rows[1:]] == [
        (row_id, sort_key[2]) for row_id, sort_key in enumerate(sorted(sort_keys), 501)
    ]


def test_new_rows_and_store_sales_deduplicate_by_key(spark, deliver):
    logs = [
        log(1),
        log(2, amount=7),
        log(2, block=11, amount=9),
        log(3, buyer=BO, quantity=2),
    ]
    logs += [
        log(4, block=12),
        log(5, product=2),
        log(6, address=OTHER_STORE),
        log(7, data=""),
    ]
    source = append_parquet_files(
        deliver(*logs, fetched=[10, 11]), purchases=[purchase(1)], products=PRODUCTS
    )

    assert values(indexing.new_rows_only(spark, source)) == [
        (tx(2), 0, 10, ANN, 1, 7, 1, at(10)),
        (tx(3), 0, 10, BO, 1, MILLI_ETH, 2, at(10)),
        (tx(5), 0, 10, ANN, 2, MILLI_ETH, 1, at(10)),
    ]
    assert values(indexing.store_sales_from_logs(spark, source)) == [
        (
            STORE,
            1,
            "Coffee",
            3,
            2,
            4,
            2 * MILLI_ETH + 7,
            Decimal("0.002000000000000007"),
        )
    ]


def test_strict_mode_writes_nothing_if_any_log_is_rejected(spark, deliver, warehouse):
    source = deliver(log(1, block=1), log(2, block=2, data=""))
    with pytest.raises(quarantine.RejectedLogsError, match="short_data"):
        indexer.index(spark, source, warehouse.folder, strict=True)
    assert not warehouse.raw_logs.exists()
    assert (
        indexer.index(
            spark, source, warehouse.folder, 0, 1, strict=True
        ).purchases_inserted
        == 1
    )
    with pytest.raises(quarantine.RejectedLogsError):
        indexer.index(spark, source, warehouse.folder, strict=True)
    assert warehouse.resume_block() == 2


def test_validation_counts_all_logs_and_quarantines_rejects_unchanged(
    spark, deliver, warehouse
):
    invalid_log = log(2, block=2, data="0xAB ")
    chain = Chain.read(spark, deliver(log(1, block=1), invalid_log, invalid_log))

    clean_counts = quarantine.validate_logs(
        chain.judged(to_block=1), warehouse.quarantine, strict=True
    )
    with pytest.raises(quarantine.RejectedLogsError, match="'bad_hex': 2"):
        quarantine.validate_logs(chain.judged(), warehouse.quarantine, strict=True)
    all_counts = quarantine.validate_logs(chain.judged(), warehouse.quarantine)

    assert (clean_counts, all_counts) == (
        quarantine.ValidationCounts(1, 1, 0),
        quarantine.ValidationCounts(3, 1, 2),
    )
    quarantined_rows = [row.asDict() for row in warehouse.quarantine.read().collect()]
    assert (
        quarantined_rows == [invalid_log | {"reason": "bad_hex", "storable": False}] * 2
    )


def test_resume_reads_after_last_stored_block_up_to_chain_head(
    spark, deliver, warehouse
):
    warehouse.raw_logs.append(table(spark, "raw_logs", [raw_log(1, block=20)]))
    source = deliver(
        *[log(block, block) for block in (20, 21, 30, 31)], fetched=[20, 21, 30]
    )

    indexer.resume(spark, source, warehouse.folder)

    assert values(warehouse.purchases.read(), "block_number") == [21, 30]
    assert indexer.resume(spark, source, warehouse.folder) == storing.PassSummary()


@pytest.mark.parametrize("broken", ["raw_logs", "purchases"])
def test_resume_recovers_from_partial_write(spark, deliver, warehouse, broken):
    source = deliver(log(1, block=5), log(2, block=6))
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        inject_write_failure(monkeypatch, broken)
        indexer.resume(spark, source, warehouse.folder)
    assert warehouse.resume_block() == 0

    indexer.resume(spark, source, warehouse.folder)

    for chain_table in (warehouse.raw_logs, warehouse.purchases):
        assert values(chain_table.read(), "id", "block_number") == [(1, 5), (2, 6)]
    assert warehouse.resume_block() == 7


def test_backfill_reports_all_ranges_and_assigns_duplicate_key_to_earliest(
    spark, deliver, warehouse
):
    duplicate_logs = [log(1, block=100, received_at=at(999)), log(1, block=303)]
    source = deliver(
        *duplicate_logs,
        log(2, block=101),
        log(2, block=101),
        log(3, block=201, data=""),
    )
    assert values(indexer.backfill(spark, source, warehouse.folder)) == [
        (0, 100, 101, 1, 1),
        (101, 201, 101, 3, 1),
        (202, 302, 101, 0, 0),
        (303, 303, 1, 1, 0),
    ]


def test_interrupted_backfill_resumes_from_failed_pass(spark, deliver, warehouse):
    source = deliver(
        log(1, block=3), log(2, block=25), log(1, block=26), log(3, block=30)
    )
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        inject_write_failure(monkeypatch, "purchases", after=1)
        indexer.backfill(
            spark, source, warehouse.folder, range_blocks=10, ranges_per_pass=2
        )

    resumed_df = indexer.backfill(
        spark, source, warehouse.folder, range_blocks=10, ranges_per_pass=2
    )

    assert values(resumed_df) == [(20, 29, 10, 2, 1), (30, 30, 1, 1, 1)]
    for chain_table in (warehouse.raw_logs, warehouse.purchases):
        assert values(chain_table.read(), "id", "block_number") == [
            (1, 3),
            (2, 25),
            (3, 30),
        ]
    assert indexer.backfill(spark, source, warehouse.folder).isEmpty()


def test_retry_indexes_quarantined_log_after_its_block_arrives(
    spark, deliver, warehouse
):
    source = deliver(log(1, block=5), log(2, block=6), fetched=[])
    indexer.index(spark, source, warehouse.folder)

    indexer.retry_quarantine(spark, deliver(fetched=[5]), warehouse.folder)

    assert listed(warehouse.purchases.read(), "transaction_hash") == [tx(1)]
    assert warehouse.quarantine.read().count() == 2


def test_interrupted_rewind_completes_on_rerun(spark, deliver, warehouse):
    block_by_id = {1: 5, 2: 100_005, 3: 100_020, 4: 250_000}
    raw_logs = [raw_log(row_id, block=block) for row_id, block in block_by_id.items()]
    purchases = [
        purchase(row_id, block_number=block) for row_id, block in block_by_id.items()
    ]
    warehouse.raw_logs.append(table(spark, "raw_logs", raw_logs))
    warehouse.purchases.append(table(spark, "purchases", purchases))
    source = deliver(
        log(2, block=100_030), log(3, block=100_021), log(5, block=100_022), log(6)
    )
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        inject_write_failure(monkeypatch, "purchases")
        rewind.rewind(spark, source, warehouse.folder, 100_010)

    rewind.rewind(spark, source, warehouse.folder, 100_010)

    for committed_df in warehouse.committed().values():
        assert values(committed_df, "id", "transaction_hash", "block_number") == [
            (1, tx(1), 5),
            (2, tx(2), 100_005),
            (3, tx(3), 100_021),
            (4, tx(5), 100_022),
        ]


def test_resume_point_advances_only_for_blocks_above_zero(spark):
    raw_logs = [raw_log(1, block=0), raw_log(2, block=202, address=OTHER_STORE.upper())]
    head_df = table(spark, "chain_blocks", blocks(202))
    assert values(resume_points(table(spark, "raw_logs", raw_logs), head_df)) == [
        ("all", "", 202, 203, 202, -1),
        ("contract", STORE, 0, 0, 202, 202),
        ("contract", OTHER_STORE, 202, 203, 202, -1),
    ]


def test_init_warehouse_is_idempotent_and_preserves_existing_rows(spark, warehouse):
    warehouse.products.append(
        table(spark, "products", [(2, "Toast", 1), (9, "Coffee", 2)])
    )
    for _ in range(2):
        setup.init_warehouse(spark, warehouse.folder)
    assert values(spark.table("products"), "product_id", "name") == [
        (1, "Coffee"),
        (2, "Toast"),
        (3, "Pizza"),
        (4, "Burger"),
        (5, "Salad"),
        (9, "Coffee"),
    ]
    assert "price_wei" in spark.read.parquet(warehouse.purchases.path).columns
    assert spark.sql("SELECT * FROM daily_sales").isEmpty()


def test_views_reflect_latest_commit_and_exclude_uncommitted_rows(
    spark, deliver, warehouse
):
    setup.init_warehouse(spark, warehouse.folder)
    query = "SELECT purchase_id, product FROM get_recent_purchases(5)"
    assert listed(spark.sql(query)) == []

    source = deliver(log(1), log(2, buyer=BO, product=3))
    indexer.index(spark.newSession(), source, warehouse.folder)
    warehouse.purchases.append(table(spark, "purchases", [purchase(3)]))

    assert listed(spark.sql(query)) == [(2, "Pizza"), (1, "Coffee")]
    assert [len(spark.table(name).columns) for name in ("raw_logs", "purchases")] == [
        9,
        10,
    ]
    for name, report in REPORTS.items():
        expected_df = report.listed(
            warehouse.committed()["purchases"], warehouse.products.read()
        )
        view_df = spark.table(name)
        assert (view_df.dtypes, listed(view_df)) == (
            expected_df.dtypes,
            listed(expected_df),
        )


@pytest.fixture
def damaged(spark, warehouse) -> Warehouse:
    raw_logs = [raw_log(1), raw_log(2), raw_log(3), raw_log(4, data=None), raw_log(5)]
    purchases = [
        purchase(1),
        purchase(2, amount=5),
        purchase(5, buyer=ANN.lower()),
        purchase(6),
        purchase(7, block_number=9),
    ]
    warehouse.raw_logs.append(table(spark, "raw_logs", raw_logs))
    warehouse.purchases.append(table(spark, "purchases", purchases))
    return warehouse


def test_lookup_supports_single_and_combined_filters(spark, warehouse):
    rows = [
        purchase(1, ANN, product=1, seconds=0, block_number=99_999),
        purchase(2, BO, product=3, seconds=5, block_number=100_000),
        purchase(3, ANN.lower(), product=3, seconds=10, block_number=100_001),
    ]
    warehouse.purchases.append(table(spark, "purchases", rows))

    def lookup_ids(**filters) -> list[int]:
        return values(
            lookups.lookup_purchases(warehouse.purchases.read(), **filters), "id"
        )

    assert lookup_ids(buyer=ANN.upper()) == lookup_ids(buyer=ANN.lower()) == [1, 3]
    assert lookup_ids(buyer=ANN, product=3) == [3]
    assert (
        lookup_ids(blocks=(99_999, 100_000))
        == lookup_ids(time=(at(0), at(10)))
        == [1, 2]
    )
    assert lookup_ids(key=(tx(2), 0)) == [2]
