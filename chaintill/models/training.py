"""Prepare per-buyer features for reproducible MLlib training."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 100_000


@contextmanager
def training_rows(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield the `count` input rows, cached and deterministically partitioned and sorted by buyer.

    Seeded sampling and floating-point sums both depend on partitioning and row order, which would
    otherwise vary with the input files and cluster size.
    """
    num_partitions = count // _ROWS_PER_PARTITION + 2
    partitioned = rows.repartition(
        num_partitions, "buyer_address"
    ).sortWithinPartitions("buyer_address")
    partitioned.persist()
    try:
        yield partitioned
    finally:
        partitioned.unpersist()
