"""Tests for log filtering, validation and decoding, and for the contract manifests they rely on."""

import json
from datetime import datetime

import pytest

from chaintill.jobs.registry import build_registry
from chaintill.operators import abi
from chaintill.operators import logs as operators
from chaintill.operators.blocks import attach_block_time, find_block_gaps
from chaintill.plans import feed
from chaintill.schemas import PURCHASE_TOPIC, PURCHASE_VALUE_COLUMNS
from chaintill.sources import manifests
from chaintill.sources.published import read_published
from tests.builders import (
    ANN,
    BO,
    OTHER_STORE,
    STORE,
    append_parquet_files,
    at,
    blocks,
    event,
    listed,
    log,
    manifest,
    raw_log,
    table,
    tx,
    values,
    word,
)

VALID_LOG = log(1)
# Deliberately corrupted logs as (first failing validation rule, field overrides).
INVALID_LOG_CASES = [
    ("bad_key", {"block_number": None}),
    ("bad_key", {"log_index": None}),
    ("bad_key", {"transaction_hash": tx(1) + " ", "data": "not hex"}),
    ("bad_hex", {"topics": [*VALID_LOG["topics"], None]}),
    ("bad_hex", {"topics": [PURCHASE_TOPIC, "0x12"]}),
    ("bad_hex", {"data": VALID_LOG["data"] + "zz", "block_number": 99}),
    ("missing_block", {"block_number": 99, "data": None}),
    ("missing_block", {"block_number": 11}),
    ("few_topics", {"topics": VALID_LOG["topics"][:2], "data": ""}),
    ("short_data", {"data": None}),
    ("short_data", {"data": VALID_LOG["data"][:-1]}),
    ("out_of_range", {"product": 2**31}),
    ("out_of_range", {"quantity": 2**31}),
    ("out_of_range", {"amount": 10**38}),
    ("out_of_range", {"data": word(1) + word(1) + word(253_402_300_800)}),
    (None, {"amount": 10**38 - 1, "product": 2**31 - 1, "quantity": 2**31 - 1}),
    (
        None,
        {"data": VALID_LOG["data"] + "f", "topics": [*VALID_LOG["topics"], word(5)]},
    ),
]


def to_unprefixed_uppercase(row: dict) -> dict:
    """Return the log with its hex fields uppercased and their 0x prefixes removed."""
    unprefixed = {
        name: row[name][2:].upper() for name in ("transaction_hash", "address", "data")
    }
    return row | unprefixed | {"topics": [topic[2:].upper() for topic in row["topics"]]}


@pytest.fixture
def contracts(spark):
    files = [manifest("a.json"), manifest("b.json", contract_address=STORE[2:].upper())]
    return manifests.get_watched_contracts(table(spark, "contract_manifests", files))


def test_filter_keeps_watched_purchase_logs_including_duplicates(spark, contracts):
    matching_logs = [
        log(1, block=1),
        log(1, block=1),
        to_unprefixed_uppercase(log(2, block=2)),
        log(3, block=None),
    ]
    excluded_logs = [
        log(4, address=OTHER_STORE),
        log(5, address=None),
        log(6, address=f" {STORE}"),
        *[
            log(7, topics=topics)
            for topics in (None, [], [None], [word(1), PURCHASE_TOPIC])
        ],
    ]
    logs_df = table(spark, "chain_logs", matching_logs + excluded_logs)

    def get_filtered_blocks(*bounds) -> list:
        return values(
            operators.filter_logs(logs_df, contracts, *bounds), "block_number"
        )

    assert get_filtered_blocks() == [None, 1, 1, 2]
    assert get_filtered_blocks(2, 2) == [2]
    assert get_filtered_blocks(2, 1) == []


def test_validation_reports_first_failing_rule(spark):
    rows = [
        log(1, received_at=at(index), **overrides)
        for index, (_, overrides) in enumerate(INVALID_LOG_CASES)
    ]
    block_rows = [*blocks(10, 10), {"block_number": 11, "block_epoch": -1}]
    timestamped_df = attach_block_time(
        table(spark, "chain_logs", rows), table(spark, "chain_blocks", block_rows)
    )
    validated_df = operators.validate_logs(timestamped_df).orderBy("received_at")
    assert listed(validated_df, "reason", "storable") == [
        (reason, reason not in ("bad_key", "bad_hex", "missing_block"))
        for reason, _ in INVALID_LOG_CASES
    ]


def test_decoding_skips_invalid_logs_but_allows_missing_blocks(spark):
    logs_df = table(
        spark, "chain_logs", [log(1, **overrides) for _, overrides in INVALID_LOG_CASES]
    )
    assert values(operators.decode_purchases(logs_df), "block_number") == [10, 10, 11]


def test_decoding_ignores_hex_case_and_prefix(spark):
    valid_log = log(1, block=60, buyer=BO, product=3, amount=2**70 + 1, quantity=4)
    decoded_df = operators.decode_purchases(
        table(spark, "chain_logs", [valid_log, to_unprefixed_uppercase(valid_log)])
    )
    expected = (tx(1), 60, BO, 3, 2**70 + 1, 4, at(60))
    assert listed(decoded_df, "transaction_hash", *PURCHASE_VALUE_COLUMNS) == [
        expected,
        expected,
    ]


def test_decodes_max_supported_timestamp(spark):
    boundary_log = log(1, data=word(1) + word(1) + word(253_402_300_799))
    decoded_df = operators.decode_purchases(
        table(spark, "chain_logs", [boundary_log]), checksum=False
    )
    assert listed(decoded_df, "event_timestamp") == [datetime(9999, 12, 31, 23, 59, 59)]


def test_normalization_canonicalizes_hex_and_is_idempotent(spark):
    rows = [
        to_unprefixed_uppercase(VALID_LOG),
        log(2, topics=[], data=None),
        log(3, topics=None),
        log(4, address="0x"),
    ]
    normalized_df = operators.normalize_logs(table(spark, "chain_logs", rows))
    renormalized_df = operators.normalize_logs(
        normalized_df.withColumnRenamed("contract_address", "address")
    )
    assert values(
        normalized_df, "transaction_hash", "contract_address", "topics", "data"
    ) == [
        (tx(1), STORE, VALID_LOG["topics"], VALID_LOG["data"]),
        (tx(2), STORE, [], ""),
    ]
    assert values(renormalized_df) == values(normalized_df)


def test_render_bytes_preserves_leading_zeros(spark):
    rows = [
        (b"\x00\xab", [b"\x00", b"\xff"], b"\x01"),
        (b"\x01", [], b""),
        (b"\x02", [], None),
    ]
    binary_df = table(
        spark, "transaction_hash binary, topics array<binary>, data binary", rows
    )
    assert values(operators.render_bytes(binary_df)) == [
        ("0x00ab", ["0x00", "0xff"], "0x01"),
        ("0x01", [], ""),
        ("0x02", [], ""),
    ]


def test_decodes_all_complete_words_in_long_payload(spark):
    numbers = [2**256 - 1, *range(2000)]
    payloads = ["".join(map(word, numbers)) + "abc", "0x12", word(1) + "zz", "", None]
    logs_df = table(spark, "chain_logs", [log(1, data=payload) for payload in payloads])
    assert values(
        operators.decode_words(logs_df), "word_index", "value_text", "value_number"
    ) == [
        (index, str(number), number if index else None)
        for index, number in enumerate(numbers)
    ]


def test_registry_uses_latest_manifest_and_reports_invalid_manifests(spark, tmp_path):
    # Dummy key, used only to detect manifest contents leaking into the output.
    secret = "made-up-private-key"
    entries = [
        {"type": "constructor"},
        event("Sold", "address to indexed", "uint256 amount"),
    ]
    files = [
        manifest("undated.json", abi=[event("Undated")], deployed_at="999"),
        manifest("old.json", abi=[event("Old")], deployed_at=1),
        manifest(
            "new.json", abi=entries, deployed_at=2, wallets=[{"private_key": secret}]
        ),
        manifest("tied.json", abi=[event("Tied")], deployed_at=2),
        manifest("short.json", contract_address=STORE[:-1]),
        {
            "file_path": "cut.json",
            "manifest": f'{{"wallets": [{{"private_key": "{secret}"',
        },
        {
            "file_path": "list.json",
            "manifest": json.dumps([{"contract_address": STORE}]),
        },
        {
            "file_path": "trailing.json",
            "manifest": manifest()["manifest"] + " and more",
        },
    ]
    for file in files:
        (tmp_path / file["file_path"]).write_text(file["manifest"].replace(", ", ",\n"))
    output_dir = str(tmp_path / "out")

    registry_df = build_registry(
        manifests.read_manifest_files(spark, str(tmp_path)), output_dir
    )

    assert values(registry_df) == [
        (STORE, 0, "constructor", None, None, 2),
        (STORE, 1, "event", "Sold", "Sold(address,uint256)", 2),
    ]
    invalid_manifests = values(read_published(spark, output_dir, "unusable_manifests"))
    assert [
        (path.rpartition("/")[2], reason) for path, reason in invalid_manifests
    ] == [
        ("cut.json", "not_a_json_object"),
        ("list.json", "not_a_json_object"),
        ("short.json", "bad_contract_address"),
        ("trailing.json", "not_a_json_object"),
    ]


def test_decodes_registered_events_using_abi(spark):
    transfer_event = event(
        "Transfer", "address from indexed", "address to", "uint256 amount"
    )
    flagged_event = event("Flagged", "bool on", "bytes32 tag indexed", "int8 change")
    manifests_df = table(
        spark,
        "contract_manifests",
        [manifest(abi=[transfer_event, flagged_event, event("Silent")])],
    )
    events_df = abi.registered_events(
        abi.abi_entries(manifests.get_valid_manifests(manifests_df))
    )
    event_topics = dict(listed(events_df, "entry_name", "topic0"))
    payload = word(int(BO, 16)) + word(2**200)
    rows = [
        to_unprefixed_uppercase(
            log(
                1,
                topics=[event_topics["Transfer"], "0x" + word(int(ANN, 16))],
                data="0x" + payload,
            )
        ),
        log(2, block=12, topics=[event_topics["Flagged"], word(255)], data=word(2)),
        log(3, topics=[event_topics["Flagged"]], address=OTHER_STORE),
    ]
    logs_df = table(spark, "chain_logs", rows)

    assert values(
        abi.decode_events(events_df, logs_df), "event_name", "arg_index", "arg_value"
    ) == [
        ("Flagged", 0, "true"),
        ("Flagged", 1, "0x" + word(255)),
        ("Flagged", 2, None),
        ("Transfer", 0, ANN.lower()),
        ("Transfer", 1, BO.lower()),
        ("Transfer", 2, str(2**200)),
    ]
    assert values(
        abi.event_topics(events_df, logs_df), "signature", "deliveries", "last_block"
    ) == [
        ("Flagged(bool,bytes32,int8)", 1, 12),
        ("Silent()", 0, None),
        ("Transfer(address,address,uint256)", 1, 10),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_finds_block_gaps_of_any_size_with_log_counts(spark):
    max_block = 10**15
    blocks_df = table(
        spark, "chain_blocks", [(number, 0) for number in (5, 6, 6, 8, 20, max_block)]
    )
    referenced_blocks = [None, 1, 6, 7, 7, 19, 21, max_block - 1, max_block + 1]
    logs_df = table(
        spark, "chain_logs", [log(1, block_number=block) for block in referenced_blocks]
    )
    assert values(find_block_gaps(blocks_df, logs_df)) == [
        (7, 7, 1, 2),
        (9, 19, 11, 1),
        (21, max_block - 1, max_block - 21, 2),
    ]


def test_rejects_manifests_with_trailing_content(spark):
    suffixes = ["", " \n", ',"x":1', ',"complete":true}', "]", "}", ",{}"]
    files = [(suffix, manifest()["manifest"] + suffix) for suffix in suffixes]
    valid_df = manifests.get_valid_manifests(table(spark, "contract_manifests", files))
    assert values(valid_df, "file_path") == ["", " \n"]


def test_topics_are_returned_as_json_and_separate_columns(spark, folder):
    topic_lists = [[], ["0xa"], ["0xa", None, "0xc", "0xd", "0xe"]]
    append_parquet_files(
        folder,
        raw_logs=[
            raw_log(number, topics=topics) for number, topics in enumerate(topic_lists)
        ],
    )
    assert values(feed.topics_json(spark, folder)) == [
        (0, "[]", None, None, None, None),
        (1, '["0xa"]', "0xa", None, None, None),
        (2, '["0xa",null,"0xc","0xd","0xe"]', "0xa", None, "0xc", "0xd"),
    ]
