"""Deduplication operators. Each reduces duplicates map-side, before the shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def select_distinct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and deduplicate, assuming rows that share a key are exact duplicates.

    The columns must include that key. Projecting first keeps the scan and the shuffle narrow.
    """
    return df.select(*columns).distinct()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch.

    Unlike the batch version, streaming `dropDuplicates` has no partial aggregation before its
    shuffle. This adds that step so that a heavily duplicated row doesn't overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return `key_cols` and `order_cols` of the first row per key, ascending by `order_cols`.

    Every non-key output column is part of the sort key, so the result is deterministic.
    """
    first_rows = df.groupBy(*key_cols).agg(F.min(struct(*order_cols)).alias("winner"))
    return first_rows.select(*key_cols, "winner.*")
