"""Helpers for the uint256 words in topics and log payloads, as 64 hex digits without 0x."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    java_method,
    lit,
    lower,
    lpad,
    octet_length,
    unhex,
    when,
)

from chaintill.functions.hexadecimal import ADDRESS_DIGITS, WORD_DIGITS, digits, part
from chaintill.functions.money import WEI, WEI_LIMIT, wei

_NUMBER_PARSER = "org.apache.commons.lang3.math.NumberUtils"


def _format_word(number: int) -> str:
    return f"{number:0{WORD_DIGITS}x}"


def _last_digits(word: Column, count: int) -> Column:
    return part(word, WORD_DIGITS - count)


def word_at(payload: Column | str, index: int) -> Column:
    """Extract the word at a zero-based index. The result is truncated if the payload ends early."""
    return digits(payload, index * WORD_DIGITS, WORD_DIGITS)


def is_word(text: Column) -> Column:
    return (octet_length(text) == WORD_DIGITS) & unhex(text).isNotNull()


def is_below(word: Column, bound: int) -> Column:
    """Check whether a word is less than `bound`, comparing as strings to avoid overflow."""
    # Fast path: most words have more leading zeros than the bound and need no lowercasing.
    has_fewer_digits = word < _format_word(16 ** (len(f"{bound:x}") - 1))
    return has_fewer_digits | (lower(word) < _format_word(bound))


def to_long(word: Column) -> Column:
    """Decode a word as a bigint. The value must be below 2^40."""
    return conv(_last_digits(word, 10), 16, 10).cast("bigint")


def to_wei(word: Column) -> Column:
    """Decode a word as an exact 38-digit decimal, or null on overflow."""
    low = conv(_last_digits(word, 16), 16, 10).cast(WEI)
    high = conv(part(word, 32, 16), 16, 10).cast(WEI)
    return when(word < _format_word(2**64), low).when(
        is_below(word, WEI_LIMIT), high * wei(2**64) + low
    )


def to_decimal_text(word: Column) -> Column:
    """Convert a word of any magnitude to a decimal string.

    Spark decimals are limited to 38 digits, so large values use a BigInteger parser that ships
    with Spark, which keeps the conversion in the JVM.
    """
    big_integer = java_method(
        lit(_NUMBER_PARSER), lit("createBigInteger"), concat(lit("0x"), word)
    )
    return when(
        word < _format_word(2**64), conv(_last_digits(word, 16), 16, 10)
    ).otherwise(big_integer)


def to_address(word: Column) -> Column:
    """Extract the address from a word's last 20 bytes as 0x-prefixed lowercase hex."""
    return concat(lit("0x"), lower(_last_digits(word, ADDRESS_DIGITS)))


def pad_to_word(hex_digits: Column) -> Column:
    """Lowercase hex digits and left-pad them with zeros to a full word."""
    return lpad(lower(hex_digits), WORD_DIGITS, "0")


def from_long(number: Column | str) -> Column:
    """Encode a non-negative integer as a word."""
    return pad_to_word(F.hex(number))


def from_wei(amount: Column) -> Column:
    """Encode a non-negative wei amount as a word.

    `hex` supports at most 63 bits, so larger amounts are split into three 48-bit chunks.
    """
    low_chunks = [
        call_function("div", amount % wei(2**96), wei(2**48)),
        (amount % wei(2**48)).cast("bigint"),
    ]
    high_hex = F.hex(call_function("div", amount, wei(2**96)))
    full_hex = concat(high_hex, *[lpad(F.hex(chunk), 12, "0") for chunk in low_chunks])
    return pad_to_word(
        when(amount < wei(2**63), F.hex(amount.cast("bigint"))).otherwise(full_hex)
    )
