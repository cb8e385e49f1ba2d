"""Tests comparing range-partitioned running totals with a plain Python reference implementation."""

import random

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from chaintill.operators.ordered import LastNonNull, Ordering, RunningSum
from tests.builders import table, values

SCHEMA = "store string, block bigint, position int, amount bigint"


@pytest.fixture(scope="module")
def moves() -> list[tuple]:
    """Skewed data: half of the rows belong to one store, and most of those to one block."""
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["busy", "busy", "busy", "a", "quiet", f"single {position}"]),
            rng.choice([7, 7, 7, -5, rng.randrange(10**12)]),
            position,
            rng.choice([None, None, rng.randint(-9, 9)]),
        )
        for position in range(1200)
    ]
    return rng.sample(rows, len(rows))


def compute_with_loop(rows: list[tuple], per_store: bool) -> list[tuple]:
    results, state_by_key = [], {}
    for store, _, position, amount in sorted(rows, key=lambda row: row[1:3]):
        key = store if per_store else None
        total, last_amount, total_at_last_loss = state_by_key.get(key, (0, None, None))
        total += amount or 0
        total_at_last_loss = total if (amount or 0) < 0 else total_at_last_loss
        results.append((position, total, last_amount, total_at_last_loss))
        state_by_key[key] = (
            total,
            last_amount if amount is None else amount,
            total_at_last_loss,
        )
    return sorted(results)


def compute_with_spark(ordering: Ordering, df) -> list[tuple]:
    amount = col("amount")
    running_df = ordering.running(
        df,
        {"total": RunningSum(amount), "previous": LastNonNull(amount, before=True)},
        {"total_at_last_loss": LastNonNull(when(amount < 0, col("total")))},
    )
    return values(running_df, "position", "total", "previous", "total_at_last_loss")


@pytest.mark.parametrize("keys", [[], ["store"]])
def test_small_input_is_not_range_partitioned(spark, moves, keys):
    df = table(spark, SCHEMA, moves)
    ordering = Ordering.fit(df, keys, ["block", "position"])
    assert not ordering.cuts
    assert compute_with_spark(ordering, df) == compute_with_loop(moves, bool(keys))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [[], ["store"]])
def test_running_totals_carry_across_range_partitions(spark, moves, keys):
    df = table(spark, SCHEMA, moves)
    ordering = Ordering.fit(df, keys, ["block", "position"])
    assert len(ordering.cuts) == 7
    assert compute_with_spark(ordering, df) == compute_with_loop(moves, bool(keys))


@pytest.mark.usefixtures("tiny_slices")
def test_range_boundaries_fitted_on_other_data_give_same_result(spark, moves):
    other_rows = [("busy", 7, position * 90, 0) for position in range(14)]
    ordering = Ordering.fit(
        table(spark, SCHEMA, other_rows), ["store"], ["block", "position"]
    )
    assert len(ordering.cuts) == 4
    assert compute_with_spark(
        ordering, table(spark, SCHEMA, moves)
    ) == compute_with_loop(moves, per_store=True)


@pytest.mark.usefixtures("tiny_slices")
def test_skewed_key_is_distributed_evenly_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "'busy' AS store", "7 AS block", "id AS position"
    )
    ordering = Ordering.fit(df, ["store"], ["block", "position"])
    numbered_df = ordering.running(df, {"number": RunningSum(lit(1))})
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("number").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 1.5 * 40_000 / 8
