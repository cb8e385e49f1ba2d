"""Skew-resistant running aggregates that distribute a key's rows across tasks.

A regular window sorts all rows of a contract, or of the whole table, on one core. This module
range-partitions the rows into slices at sampled boundaries, with one task per slice. Windows run
within each slice, and the totals of a key's preceding slices are carried forward. Boundaries use
all sort columns, so even a single block of one contract can be split. They never affect results.

`repartitionByRange` is unsuitable because it resamples boundaries for each branch of a plan, so
the carried totals would not match the slices unless all rows were materialized first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    last,
    least,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

# Session config key for the row count below which data is not split into slices.
MIN_SLICE_ROWS = "spark.chaintill.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_MAX_SLICE_ROWS = 2_000_000
# Limits on the data collected, embedded in the plan and broadcast. Larger inputs get larger slices.
MAX_SLICES = 16_384
MAX_SAMPLE_ROWS = 250_000
_SAMPLE_ROWS_PER_SLICE = 100


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of `value` through the current row, treating null as 0."""

    value: Column

    def in_slice(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, 0)
        return coalesce(F.sum(self.value).over(frame), lit(0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def of_slices(self, partial_col: str) -> Column:
        return F.sum(partial_col)

    def combine(self, carried: Column, in_slice: Column) -> Column:
        return coalesce(carried, lit(0)) + in_slice


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null `value` through the current row, or excluding it if `before` is set."""

    value: Column
    before: bool = False

    def in_slice(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1 if self.before else 0)
        return last(self.value, ignorenulls=True).over(frame)

    def of_slice(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def of_slices(self, partial_col: str) -> Column:
        return last(partial_col, ignorenulls=True)

    def combine(self, carried: Column, in_slice: Column) -> Column:
        return coalesce(in_slice, carried)


Measures = Mapping[str, RunningSum | LastNonNull]


def _slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the slice count: one per shuffle partition, adjusted for the slice size limits."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    target = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _MAX_SLICE_ROWS + 1,
    )
    return min(target, row_count // min_rows + 1, MAX_SLICES)


@dataclass(frozen=True)
class Ordering:
    """A window specification partitioned by `keys` and sorted by `order`.

    These columns must be non-null and form a unique key. `cuts` holds the inclusive upper
    boundaries of the slices, each as a JSON object of those columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "Ordering":
        """Choose slice boundaries from a sample of `df`.

        Any similarly distributed data works, so pass a DataFrame from before joins and shuffles,
        and pass `row_count` if it is already known.
        """
        row_count = df.count() if row_count is None else row_count
        num_slices = _slice_count(df.sparkSession, row_count)
        if num_slices == 1:
            return cls(keys, order)
        columns = [*keys, *order]
        sample_size = min(
            num_slices * _SAMPLE_ROWS_PER_SLICE, MAX_SAMPLE_ROWS, row_count
        )
        sample = (
            df.select(*columns)
            .sample(sample_size / row_count, seed=0)
            .orderBy(*columns)
            .limit(2 * sample_size)
            .select(to_json(struct(*columns)).alias("json"))
            .collect()
        )
        bounds = [
            sample[len(sample) * i // num_slices].json
            for i in range(1, num_slices)
            if sample
        ]
        return cls(keys, order, tuple(dict.fromkeys(bounds)))

    def running(self, df: DataFrame, *steps: Measures) -> DataFrame:
        """Add a running aggregate column for each measure, computed per key in sort order.

        Each step maps column names to measures and may reference columns from earlier steps.
        `df` is evaluated more than once, so it must be deterministic.
        """
        if not self.cuts:
            window = Window.partitionBy(*self._key_columns()).orderBy(*self.order)
            for measures in steps:
                df = df.withColumns(
                    {name: m.in_slice(window) for name, m in measures.items()}
                )
            return df
        sliced = self._with_slice(df)
        result = sliced.repartitionById(len(self.cuts) + 1, "_slice")
        for step, measures in enumerate(steps):
            # The first step's totals can be computed before repartitioning.
            carried = self._carried(result if step else sliced, measures)
            result = self._accumulated(result, carried, measures)
        return result.drop("_slice")

    def _key_columns(self) -> Sequence[Column | str]:
        return self.keys or [lit(0)]

    def _part(self) -> Column:
        """Return the join key that identifies one key's rows within a slice."""
        return struct(*self.keys, "_slice")

    def _carried(self, sliced: DataFrame, measures: Measures) -> DataFrame:
        """Compute the totals carried forward into each of a key's slices after its first.

        Only one key can span a boundary, so the result has at most one row per boundary.
        """
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        window = Window.partitionBy(*self._key_columns()).orderBy("_slice")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = [
            m.of_slices(name).over(preceding).alias(name)
            for name, m in measures.items()
        ]
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*[m.of_slice(sort_key).alias(name) for name, m in measures.items()])
            .withColumns(
                {"_carried": struct(*totals), "_nth": row_number().over(window)}
            )
            .filter("_nth > 1")
            .select(self._part().alias("_part"), "_carried")
        )

    def _accumulated(
        self, sliced: DataFrame, carried: DataFrame, measures: Measures
    ) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        totals = {
            name: m.combine(col("_carried")[name], col(name))
            for name, m in measures.items()
        }
        return (
            sliced.withColumns(
                {name: m.in_slice(slice_window) for name, m in measures.items()}
            )
            .join(broadcast(carried), self._part() == col("_part"), "left")
            .withColumns(totals)
            .drop("_part", "_carried")
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by binary search over the boundaries, with one projection per level."""
        columns = [*self.keys, *self.order]
        bounds_schema = ArrayType(df.select(*columns).schema)
        depth = len(self.cuts).bit_length()
        # Pad with the last boundary so the search tree has a power-of-two number of leaves.
        bounds = [*self.cuts, *[self.cuts[-1]] * (2**depth - 1 - len(self.cuts))]
        df = df.withColumn("_slice", lit(0))
        for level in range(depth):
            stride = 2 ** (depth - level)
            pivots = ",".join(bounds[stride // 2 - 1 :: stride])
            pivot = from_json(lit(f"[{pivots}]"), bounds_schema)[col("_slice")]
            above_pivot = when(struct(*columns) > pivot, 1).otherwise(0)
            df = df.withColumn("_slice", col("_slice") * 2 + above_pivot)
        return df.withColumn("_slice", least("_slice", lit(len(self.cuts))))
