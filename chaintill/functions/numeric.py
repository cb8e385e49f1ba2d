"""Small numeric helpers that Spark lacks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers, staying exact beyond the 53-bit precision of a double."""
    adjustment = (dividend % divisor < 0).cast("bigint")
    return call_function("div", dividend, lit(divisor)) - adjustment


def is_finite(value: Column | str) -> Column:
    """Check that a double is finite. Spark orders NaN above infinity, so NaN is also excluded."""
    return F.abs(value) < math.inf
