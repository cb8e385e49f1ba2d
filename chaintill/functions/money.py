"""Exact conversion between wei and ETH (10^18 wei)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit

WEI = "decimal(38,0)"
ETH = "decimal(38,18)"
WEI_LIMIT = 10**38
WEI_PER_ETH = 10**18


def wei(amount: int) -> Column:
    """Create a wei literal, which may exceed 64 bits."""
    return lit(str(amount)).cast(WEI)


def negated(amount: Column) -> Column:
    """Negate an amount at full precision. Spark's unary minus keeps only 34 of the 38 digits."""
    return wei(0) - amount


def total_wei(amount: Column | str) -> Column:
    """Sum wei amounts exactly, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), wei(0))


def wei_to_eth(amount: Column) -> Column:
    """Convert wei to ETH, preserving all 18 decimal places.

    Scales through scientific notation because dividing 38-digit decimals keeps only 6 places.
    """
    return concat(amount.cast("string"), lit("E-18")).cast(ETH)


def eth_to_wei(amount: Column) -> Column:
    """Convert ETH to wei, scaling the integer and fractional parts separately to avoid rounding."""
    scale = lit(WEI_PER_ETH).cast("decimal(19,0)")
    fractional_part = (amount % 1).cast("decimal(18,18)")
    integer_part = (amount - fractional_part).cast("decimal(20,0)")
    return (integer_part * scale).cast(WEI) + (fractional_part * scale).cast(WEI)
