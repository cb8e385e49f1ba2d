"""Helpers for hex strings from nodes and client libraries, in any case and with or without 0x."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    lit,
    lower,
    octet_length,
    substring,
    transform,
    unhex,
    when,
)

ADDRESS_DIGITS = 40
WORD_DIGITS = 64

# Large enough for a substring to run to the end of any string.
_MAX_SUBSTRING_LENGTH = 2**30
_DECODED, _VERBATIM = b"\x00", b"\x01"


def _prefix_length(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.startswith("0x") | text.startswith("0X"), 2).otherwise(0)


def part(
    text: Column | str, offset: Column | int, length: int = _MAX_SUBSTRING_LENGTH
) -> Column:
    """Return `length` bytes of a string, starting at the zero-based `offset`.

    Slices as binary, which is a plain copy. A string slice decodes every character up to its end.
    """
    text = col(text) if isinstance(text, str) else text
    return substring(text.cast("binary"), offset + 1, length).cast("string")


def digits(
    text: Column | str, offset: int = 0, length: int = _MAX_SUBSTRING_LENGTH
) -> Column:
    """Strip any 0x prefix and optionally slice the rest, preserving case and whitespace."""
    return part(text, _prefix_length(text) + offset, length)


def digit_count(text: Column | str) -> Column:
    return octet_length(text) - _prefix_length(text)


def is_hex(text: Column | str, width: int | None = None) -> Column:
    """Check that a string is valid hex, with exactly `width` digits if given. False for null."""
    # unhex returns null at the first invalid character and is several times faster than a regex.
    is_valid = unhex(digits(text)).isNotNull()
    return is_valid if width is None else (digit_count(text) == width) & is_valid


def canonical(text: Column | str) -> Column:
    """Normalize a hex string to the canonical form used in storage: lowercase with a 0x prefix."""
    return concat(lit("0x"), lower(digits(text)))


def canonical_payload(data: Column | str) -> Column:
    """Normalize like `canonical`, but return an empty string if `data` is null or has no digits."""
    return when(digit_count(data) > 0, canonical(data)).otherwise("")


def normalize_topics(topics: Column | str) -> Column:
    return transform(topics, lambda topic: canonical(topic))


def is_valid_topic_list(topics: Column | str) -> Column:
    """Check that a topic array is non-null and contains only 32-byte hex values."""
    return forall(topics, lambda topic: is_hex(topic, WORD_DIGITS)).eqNullSafe(True)


def equals(text: Column, value: str) -> Column:
    """Check whether a hex string equals a constant, ignoring case and the 0x prefix."""
    expected = value.lower().removeprefix("0x")
    # Decoding the digits is cheaper than lowercasing them.
    bytes_match = unhex(digits(text)) == lit(bytes.fromhex(expected))
    return (text == f"0x{expected}") | (
        bytes_match & (digit_count(text) == len(expected))
    )


def from_bytes(value: Column | str) -> Column:
    """Encode bytes as a canonical hex string, preserving leading zeros."""
    return concat(lit("0x"), lower(F.hex(value)))


def pack_hex(text: str) -> Column:
    """Pack any string as binary, with a leading tag byte that identifies the encoding.

    Canonical hex is decoded to half its size, and anything else is stored verbatim. Packed values
    are equal only if their inputs are, and canonical inputs keep their sort order.
    """
    decoded = unhex(digits(text))
    compact = when(from_bytes(decoded) == col(text), concat(lit(_DECODED), decoded))
    return compact.otherwise(concat(lit(_VERBATIM), col(text).cast("binary")))


def unpack_hex(value: str) -> Column:
    """Restore the original string from the output of `pack_hex`."""
    tag = substring(value, 1, 1)
    payload = substring(value, 2, _MAX_SUBSTRING_LENGTH)
    return when(tag == lit(_DECODED), from_bytes(payload)).otherwise(
        payload.cast("string")
    )
