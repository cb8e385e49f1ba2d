"""Keccak-256 and EIP-55 address checksums, vectorized over each Arrow batch.

Spark has no built-in Keccak, and `hashlib.sha3_256` uses different padding, so its hashes differ.
The permutation and its constants follow FIPS 202, section 3.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATE_BYTES = 136
_KECCAK_PADDING = 0x01
# Sized so that a batch of 200-byte states fits in one CPU core's cache.
_STATE_BATCH_SIZE = 512


def _build_rho_pi_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the source lane (pi) and rotation offset in bits (rho) for each of the 25 lanes."""
    sources = np.zeros(25, np.intp)
    rotations = np.zeros((25, 1), np.uint64)
    x, y = 1, 0
    for step in range(1, 25):
        source = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        sources[x + 5 * y], rotations[x + 5 * y] = source, step * (step + 1) // 2 % 64
    return sources, rotations


def _iota_constants() -> np.ndarray:
    """Generate the 24 round constants with the standard's 8-bit linear feedback shift register."""
    constants, lfsr = [0] * 24, 1
    for step in range(24 * 7):
        constants[step // 7] |= (lfsr & 1) << (2 ** (step % 7) - 1)
        lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return np.array(constants, np.uint64)


LANE_SOURCES, LANE_TURNS = _build_rho_pi_tables()
IOTA = _iota_constants()


def _rotate_left(lanes: np.ndarray, bits) -> np.ndarray:
    return (lanes << bits) | (lanes >> ((64 - bits) % 64))


def _permute(lanes: np.ndarray) -> np.ndarray:
    """Apply Keccak-f[1600] to a batch of states: 25 rows of lanes, one column per message."""
    state = lanes.reshape(5, 5, -1)
    for round_constant in IOTA:
        parity = np.bitwise_xor.reduce(state, axis=0)
        state ^= np.roll(parity, 1, axis=0) ^ _rotate_left(
            np.roll(parity, -1, axis=0), 1
        )
        state = _rotate_left(state.reshape(25, -1)[LANE_SOURCES], LANE_TURNS).reshape(
            5, 5, -1
        )
        state ^= ~np.roll(state, -1, axis=1) & np.roll(state, -2, axis=1)
        state[0, 0] ^= round_constant
    return state.reshape(25, -1)


def digest_rows(messages: np.ndarray, padding: int = _KECCAK_PADDING) -> np.ndarray:
    """Hash each row of a byte matrix to a 32-byte digest. A `padding` of 0x06 gives SHA3-256."""
    num_messages, length = messages.shape
    padded = np.zeros(
        (num_messages, (length // _RATE_BYTES + 1) * _RATE_BYTES), np.uint8
    )
    padded[:, :length] = messages
    padded[:, length] ^= padding
    padded[:, -1] ^= 0x80
    digests = np.empty((num_messages, 4), "<u8")
    for start in range(0, num_messages, _STATE_BATCH_SIZE):
        chunk = padded[start : start + _STATE_BATCH_SIZE].view("<u8").T
        lanes = np.zeros((25, chunk.shape[1]), np.uint64)
        for block in np.split(chunk, padded.shape[1] // _RATE_BYTES):
            lanes[: len(block)] ^= block
            lanes = _permute(lanes)
        digests[start : start + _STATE_BATCH_SIZE] = lanes[:4].T
    return digests.view(np.uint8)


def _hash_texts(texts: pd.Series) -> pd.Series:
    encoded = texts.dropna().map(str.encode)
    hashes = pd.Series(None, texts.index, object)
    for length, group in encoded.groupby(encoded.map(len)):
        messages = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), length)
        hashes[group.index] = [
            "0x" + digest.tobytes().hex() for digest in digest_rows(messages)
        ]
    return hashes


def _checksum_addresses(addresses: pd.Series) -> pd.Series:
    codes, uniques = pd.factorize(addresses)
    chars = (
        np.frombuffer("".join(uniques).encode("ascii"), np.uint8).reshape(-1, 42).copy()
    )
    hex_digits = chars[:, 2:]
    high_bit_set = np.unpackbits(digest_rows(hex_digits)[:, :20], axis=1)[:, ::4] == 1
    hex_digits[high_bit_set & (hex_digits >= ord("a"))] -= ord("a") - ord("A")
    # factorize encodes nulls as -1, which indexes the trailing None.
    checksummed = np.array(
        [*chars.view("S42").ravel().astype(str).tolist(), None], object
    )
    return pd.Series(checksummed[codes])


def keccak256(text: Column | str) -> Column:
    """Return the Keccak-256 hash of a string's UTF-8 bytes as 0x-prefixed lowercase hex."""
    return pandas_udf(_hash_texts, "string")(text)


def checksum_address(address: Column | str) -> Column:
    """Return the EIP-55 checksummed form of an address given as 0x and 40 lowercase hex digits.

    Addresses are deduplicated within each batch before hashing, which keeps frequent addresses
    cheap without a shuffle.
    """
    return pandas_udf(_checksum_addresses, "string")(address)
