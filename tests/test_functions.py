"""Tests for column functions and their underlying kernels."""

import hashlib
import itertools
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chaintill.functions import baskets, keccak, money, times, words
from chaintill.functions import hexadecimal as hx
from chaintill.functions.numeric import floor_div, is_finite
from chaintill.schemas import PURCHASE_SIGNATURE, PURCHASE_TOPIC
from tests.builders import ANN, BO, CY, listed, table, word


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type: str, inputs) -> list:
        df = table(spark, f"argument {data_type}", [(value,) for value in inputs])
        return listed(df, function(F.col("argument")))

    return evaluate


@pytest.mark.parametrize("length", [0, 1, 40, 135, 136, 137, 300])
def test_keccak_with_sha3_padding_matches_hashlib(length):
    messages = np.random.default_rng(length).integers(0, 256, (600, length), np.uint8)
    digests = keccak.digest_rows(messages, padding=0x06)
    assert [digest.tobytes() for digest in digests] == [
        hashlib.sha3_256(message.tobytes()).digest() for message in messages
    ]


def test_keccak256_matches_known_hashes(apply):
    hashes = {
        "": "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
        "Transfer(address,address,uint256)": (
            "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
        ),
        PURCHASE_SIGNATURE: PURCHASE_TOPIC,
        None: None,
    }
    assert apply(keccak.keccak256, "string", hashes) == list(hashes.values())


def test_checksum_address_restores_eip55_casing(apply):
    addresses = [ANN, BO, None, CY, ANN]
    lowercased = [address and address.lower() for address in addresses]
    assert apply(keccak.checksum_address, "string", lowercased) == addresses


def test_hex_allows_any_case_and_optional_prefix_but_rejects_malformed_input(apply):
    valid = ["0xAb12", "ab12", "0XAB12"]
    invalid = [
        None,
        "",
        "0x",
        "0xab1",
        "0xab123",
        " ab1",
        "ab1 ",
        "0xab1g",
        "0x0x12",
        "abé",
        "-ab1",
    ]
    actual = apply(lambda col: hx.is_hex(col, 4), "string", valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)
    assert apply(hx.canonical, "string", valid) == ["0xab12"] * 3


def test_hex_equality_treats_leading_zeros_as_significant(apply):
    inputs = ["0x0abc", "0ABC", "0xabc", "0x00abc"]
    assert apply(lambda col: hx.equals(col, "0x0abc"), "string", inputs) == [1, 1, 0, 0]


def test_empty_payload_normalizes_to_empty_string(apply):
    assert apply(hx.canonical_payload, "string", [None, "", "0x", "AB"]) == [
        "",
        "",
        "",
        "0xab",
    ]


def test_abi_words_decode_exactly_up_to_256_bits(apply):
    rng = random.Random(1)
    edge_cases = [
        0,
        2**63,
        2**64 - 1,
        2**64,
        10**38 - 1,
        10**38,
        2**128,
        2**255,
        2**256 - 1,
    ]
    numbers = edge_cases + [rng.getrandbits(bits) for bits in range(1, 257)]
    for convert_case in (str.lower, str.upper):
        hex_words = [convert_case(word(number)) for number in numbers]
        assert apply(words.to_decimal_text, "string", hex_words) == [
            str(n) for n in numbers
        ]
        assert apply(words.to_wei, "string", hex_words) == [
            number if number < 10**38 else None for number in numbers
        ]


def test_from_wei_encodes_amounts_as_abi_words(apply):
    rng = random.Random(2)
    amounts = [
        0,
        2**63 - 1,
        2**63,
        2**96,
        10**38 - 1,
        *map(rng.getrandbits, range(1, 127)),
    ]
    assert apply(words.from_wei, money.WEI, amounts) == [
        word(amount) for amount in amounts
    ]


def test_wei_and_eth_convert_without_precision_loss(apply):
    amounts = [0, 1, -1, 10**18, 18_000_000_000_000_002, -(10**19) - 7, 10**38 - 1]
    eth_amounts = [Decimal(f"{amount}E-18") for amount in amounts]
    assert apply(money.wei_to_eth, money.WEI, [*amounts, None]) == [*eth_amounts, None]
    assert apply(money.eth_to_wei, money.ETH, [*eth_amounts, None]) == [*amounts, None]
    assert apply(money.negated, money.WEI, amounts) == [-amount for amount in amounts]


def test_from_epoch_uses_utc_and_returns_null_out_of_range(apply):
    epochs = [
        -1,
        0,
        1_710_037_800,
        times.MAX_EPOCH_SECONDS,
        times.MAX_EPOCH_SECONDS + 1,
    ]
    assert apply(times.from_epoch, "bigint", epochs) == [
        None,
        datetime(1970, 1, 1),
        # This hour falls in the session time zone's daylight saving gap.
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]


def test_timestamps_are_floored_to_second_hour_and_week(apply):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 3, 10, 2, 0),
    ]
    assert apply(times.epoch_seconds, "timestamp_ntz", timestamps) == [
        -1,
        1_710_036_000,
    ]
    hours = [datetime(1969, 12, 31, 23), datetime(2024, 3, 10, 2)]
    assert apply(times.hour_of, "timestamp_ntz", timestamps) == hours
    assert apply(times.week_of, "timestamp_ntz", timestamps) == [
        date(1969, 12, 29),
        date(2024, 3, 4),
    ]


def test_floor_div_rounds_toward_negative_infinity(apply):
    numbers = [-11, -10, -1, 0, 9, 2**62 + 7]
    assert apply(lambda n: floor_div(n, 10), "bigint", numbers) == [
        n // 10 for n in numbers
    ]


def test_is_finite_rejects_infinity_and_nan(apply):
    doubles = [-1e308, float("inf"), float("-inf"), float("nan")]
    assert apply(is_finite, "double", doubles) == [True, False, False, False]


@pytest.mark.parametrize("products", [12, 5000])
def test_basket_cooccurrence_counts_match_brute_force(products):
    rng = random.Random(3)
    input_baskets = [
        rng.sample(range(products), rng.randint(1, 6)) for _ in range(1500)
    ]
    pair_counts = Counter()
    for batch in baskets.count_together([pa.record_batch({"basket": input_baskets})]):
        for row in batch.to_pylist():
            pair_counts[row["product_a"], row["product_b"]] += row["baskets"]
    pairs = [
        itertools.combinations_with_replacement(sorted(basket), 2)
        for basket in input_baskets
    ]
    assert pair_counts == Counter(itertools.chain(*pairs))
