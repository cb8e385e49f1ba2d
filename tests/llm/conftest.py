"""Spark configuration for the corpus operator tests."""

import pytest

from chaintill.session import overridden


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions, and keep Arrow batches small so that groups span batches."""
    conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with overridden(spark, conf):
        yield
