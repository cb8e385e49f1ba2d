"""Synthetic tables with edge cases and boundary values that the sample tables don't cover."""

from datetime import datetime
from decimal import Decimal

from chaintill.operators import metrics
from chaintill.schemas import PURCHASE_TOPIC
from tests.builders import (
    ANN,
    BO,
    CY,
    OTHER_STORE,
    OWNER,
    OWNERS,
    PRODUCTS,
    STORE,
    at,
    blocks,
    call,
    event,
    log,
    manifest,
    poll,
    purchase,
    raw_log,
    scrape,
    series,
    transfer,
    tx,
    word,
)

NAN, INFINITY = float("nan"), float("inf")
MAX_INT = 2**31 - 1
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 500_000)
LAST_SECOND = datetime(9999, 12, 31, 23, 59, 59)
_WRITE_BUCKET_METRIC = f"{metrics.WRITE_SECONDS}_bucket"
_PURCHASE_EVENT = event(
    "PurchaseMade",
    "address a indexed",
    "uint256 b indexed",
    "uint256 c",
    "uint256 d",
    "uint256 e",
)

TABLES = {
    "chain_logs": [
        *[
            log(1),
            log(1),
            log(1, block=11, amount=7),
            log(2, buyer=BO),
            log(2, buyer=CY),
        ],
        log(3, block=0, amount=10**37, quantity=MAX_INT, log_index=MAX_INT),
        log(4, block=300, quantity=0, product=MAX_INT, log_index=-1),
        log(5, block=300, data=word(1) + word(1) + word(253_402_300_799)),
        log(6, block=300, data=word(2**256 - 1) * 3),
        *[log(7, block_number=block) for block in (None, -3, 12, 13, 150, 10**12)],
        *[
            log(8, block=11, data=data)
            for data in (None, "", "0x", "0x0", "é" * 96, " ")
        ],
        *[log(9, topics=topics) for topics in (None, [], [None], [PURCHASE_TOPIC, ""])],
        *[
            log(0, transaction_hash=text)
            for text in (None, "", "0x", tx(1)[2:], tx(1) + "\n")
        ],
        *[log(10, address=text) for text in (None, "", STORE[2:].upper(), OTHER_STORE)],
        log(11, log_index=None, received_at=BEFORE_1970),
    ],
    "chain_blocks": [*blocks(-3, 0, 10, 10, 11, 300), (12, -1), (13, 2**63 - 1)],
    "late_blocks": [
        *[(12, None, at(1)), (12, 10**15, at(2)), (12, 77, at(3)), (12, 78, at(4))],
        *[(10, 5, at(1)), (150, None, at(1))],
    ],
    "contract_manifests": [
        manifest(
            "a.json",
            abi=[_PURCHASE_EVENT, _PURCHASE_EVENT, {"type": "event"}, {}],
            deployed_at=-1,
        ),
        manifest("b.json", abi=[event("Lost")], deployed_at=1.5),
        manifest("c.json", contract_address=ANN, abi={"type": "event"}),
        manifest(
            "d.json", contract_address=BO, abi=[None, {"name": "bare"}], wallets=7
        ),
        manifest(
            "e.json", contract_address=CY, abi=[3, "text", {"name": "f", "inputs": 1}]
        ),
        *[(f"{text}.json", text) for text in (None, "", "null", "7", "{}")],
    ],
    "contract_owners": [*OWNERS, (STORE.upper(), BO), ("nothing", "nobody")],
    "products": [*PRODUCTS, (0, "", 1), (-1, "Refund", -5), (2**40, "Coffee", 10**28)],
    "contract_calls": [
        *[
            call(1),
            call(1),
            call(2, value=10**37),
            call(3, "withdraw"),
            call(4, "withdraw"),
        ],
        call(5, product=-1, value=-2),
        call(6, product=2**40, quantity=MAX_INT, value=3 * 10**37),
        call(7, product=0, sender="nobody", contract_address=""),
        call(8, block_number=-1, tx_index=-1, block_timestamp=BEFORE_1970),
        call(9, None, None, None, transaction_hash="not a hash"),
        call(10, transaction_hash=tx(10).upper(), contract_address=STORE.upper()),
        call(11, "withdraw", sender=BO, block_number=10),
    ],
    "wallet_transfers": [
        *[
            transfer(1, OWNER, ANN),
            transfer(1, OWNER, ANN),
            transfer(2, ANN, OWNER, None),
        ],
        transfer(3, ANN.lower(), CY, Decimal("9999999999999999999.999999999999999999")),
        transfer(4, CY, "", Decimal("-0.000000000000000001")),
        *[transfer(5, "alone", "ALONE"), transfer(6, "deployer", None)],
    ],
    "purchases": [
        *[purchase(1), purchase(2, buyer=ANN.lower(), amount=10**37, quantity=MAX_INT)],
        purchase(
            20, buyer="", product=-1, amount=-5, quantity=-1, id=-4, block_number=-1
        ),
        purchase(
            21, BO, 3, quantity=MAX_INT, event_timestamp=BEFORE_1970, indexed_at=at(0)
        ),
        purchase(
            22, BO, product=5, amount=0, event_timestamp=LAST_SECOND, indexed_at=at(0)
        ),
        purchase(
            23, "Ünïcode", product=2**40, transaction_hash=tx(4).upper(), log_index=-1
        ),
    ],
    "raw_logs": [
        *[raw_log(1), raw_log(2, address=STORE.upper()), raw_log(30, data=None)],
        *[raw_log(31, topics=[]), raw_log(32, topics=[None]), raw_log(33, block=-2)],
        raw_log(34, transaction_hash=tx(34)[2:].upper()),
    ],
    "indexer_polls": [
        *[poll(0, events_seen=MAX_INT, fetch_seconds=-1.0)] * 2,
        poll(0.000001, head=None, events_seen=MAX_INT, fetch_seconds=NAN, error=""),
        poll(15, head=2**62, next_block=-5, events_seen=-1, write_seconds=INFINITY),
        poll(15, run_id="", head=0, write_seconds=10.0),
        poll(0, run_id="old", instance="", ts=BEFORE_1970, fetch_seconds=0.0),
    ],
    "metric_samples": [
        *series(
            metrics.EVENTS_TOTAL, {0: -5, 0.000001: -7, 30: 1e15, 45: 0, 60: 0, 61: NAN}
        ),
        *series(
            metrics.EVENTS_TOTAL, {-1_704_067_210: 1, -1_704_067_195: 4}, labels='a="b"'
        ),
        *series(
            metrics.LAG_BLOCKS,
            {0: 10, 300: 10, 600.000001: 10, 601: -INFINITY, 602: None},
        ),
        *series(metrics.CHAIN_HEAD, {14.999999: 1, 15.000001: 2}),
        *series(metrics.CURRENT_BLOCK, {15: -1}, job="other"),
        *series(_WRITE_BUCKET_METRIC, {0: 0, 100: 5, 200: 2}, labels='le="1e-3"'),
        *series(_WRITE_BUCKET_METRIC, {0: 0, 150: 9, 200: 9}, labels='le="+Inf"'),
        *series(_WRITE_BUCKET_METRIC, {0: 0, 200: 99}, labels='le="-1"'),
        *series(_WRITE_BUCKET_METRIC, {0: 0, 200: 99}, labels='a="b",le="5"'),
    ],
    "metric_scrapes": [
        scrape(-1, "indexer_x{} NaN", 'a:b{b="é",B="}",_=""}-Inf', "x 1\r"),
        scrape(0, f"{metrics.EVENTS_TOTAL} 1"),
        scrape(
            0.5,
            f"{metrics.EVENTS_TOTAL} 1e400",
            f"{metrics.LAG_BLOCKS} 5.",
            " # note",
            "#",
        ),
        scrape(9, f"{metrics.EVENTS_TOTAL} +3 -1", 'y{a_b="1",a="2",instance="i"} 0'),
        scrape(9, 'indexer_only{label="x"} 1', target="", instance=None),
        scrape(10, body=None),
    ],
}
