"""Tests for the physical plan properties that keep operators fast on large tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, spark_partition_id, when

from chaintill import sql
from chaintill.operators import logs, lookups
from chaintill.operators.blocks import attach_block_time
from chaintill.operators.dedupe import deduplicate_within_batches
from chaintill.operators.joins import MAX_BROADCAST_ROWS, ROWS_PER_SALT, prepare_lookup
from chaintill.plans import customers, feed, health, indexing, sales, stores
from chaintill.session import overridden
from chaintill.sources.tables import read_table
from chaintill.sources.warehouse import Warehouse
from tests.builders import ANN, listed, purchase, table, tx, values

# Make Spark treat a few thousand rows as a large table and its hot key as skewed.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 40,
}


def explain_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_decoding_avoids_shuffle_and_uses_python_udf_only_for_checksum(
    spark, sample_folder
):
    logs_df = read_table(spark, sample_folder, "chain_logs")
    assert not re.search(
        "Exchange|Python", explain_plan(logs.decode_purchases(logs_df, False))
    )
    checksum_plan = explain_plan(logs.decode_purchases(logs_df))
    assert "ArrowEvalPython" in checksum_plan and "Exchange" not in checksum_plan


def test_report_uses_column_pruning_and_partial_aggregation(spark, sample_folder):
    plan = explain_plan(sales.daily_sales(spark, sample_folder))
    assert (
        "struct<price_wei:decimal(38,0),quantity:int,event_timestamp:timestamp_ntz>"
        in plan
    )
    assert "partial_sum(price_wei" in plan


def test_block_range_and_metric_filters_are_pushed_down(spark, sample_folder):
    block_range_plan = explain_plan(feed.filter_logs(spark, sample_folder, 5, 9))
    assert (
        "GreaterThanOrEqual(block_number,5), LessThanOrEqual(block_number,9)"
        in block_range_plan
    )
    rate_plan = explain_plan(health.counter_rate(spark, sample_folder))
    assert "EqualTo(metric,indexer_events_indexed_total)" in rate_plan


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, folder):
    purchases_table = Warehouse(spark, folder).purchases
    purchases_table.append(
        table(spark, "purchases", [purchase(1, block_number=250_000)])
    )
    result_df = lookups.lookup_purchases(
        purchases_table.read(), buyer=ANN, blocks=(240_000, None), key=(tx(1), 0)
    )
    assert f"EqualTo(address_key,{ANN.lower()})" in explain_plan(result_df)
    assert re.search(
        r"PartitionFilters: .*block_bucket#\d+ >= 2", explain_plan(result_df)
    )
    assert f"EqualTo(transaction_hash,{tx(1)})" in explain_plan(result_df)


def test_top_n_queries_apply_limit_per_partition(spark, sample_folder):
    assert "TakeOrderedAndProject" in explain_plan(
        sales.recent_purchases(spark, sample_folder)
    )
    assert "TakeOrderedAndProject" in explain_plan(sql.run(spark, sample_folder))
    top_buyers_plan = explain_plan(
        customers.top_buyers_per_product(spark, sample_folder)
    )
    assert "row_number(), 3, Partial" in top_buyers_plan


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "query",
    [
        indexing.assign_ids,
        stores.running_totals,
        stores.contract_balance,
        health.ingest_counters,
        health.lag_incidents,
    ],
)
def test_ordered_queries_are_partitioned_by_slice(spark, sample_folder, query):
    plan = explain_plan(query(spark, sample_folder))
    assert re.search(r"direct_shuffle_partition_id\(_slice#\d+\), 8\)", plan)
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id % 1000 = 0, id, NULL) AS key", "1 AS one"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert values(deduplicated_df, "key") == [None, None, None, *range(0, 9000, 1000)]
    assert "Exchange" not in explain_plan(deduplicated_df)


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame in which a third of the rows share one block number."""
    block = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    return spark.range(30_000).select(
        block.alias("block_number"), md5(F.hex("id")).alias("data")
    )


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return explain_plan(df)


def test_block_time_join_splits_skewed_partition(spark):
    blocks_df = spark.range(30_000).selectExpr(
        "id AS block_number", "id * 2 AS block_epoch"
    )
    with overridden(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" in get_executed_plan(
            attach_block_time(make_skewed_df(spark), blocks_df)
        )


def test_block_time_join_salts_hot_key_when_aqe_is_disabled(spark):
    blocks_df = spark.range(30_000).selectExpr(
        "id AS block_number", "id * 2 AS block_epoch"
    )
    with overridden(
        spark,
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.enabled": False, ROWS_PER_SALT: 500},
    ):
        joined_df = attach_block_time(make_skewed_df(spark), blocks_df).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = listed(
            joined_df.groupBy("task").agg(count("block_timestamp")).drop("task")
        )
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 3000


def test_lookup_uses_broadcast_join_within_limit_and_skew_join_above_it(spark):
    df = make_skewed_df(spark)
    totals_df = df.groupBy("block_number").count()

    def get_join_plan(max_rows: int) -> str:
        return get_executed_plan(
            df.join(prepare_lookup(totals_df, max_rows), "block_number")
        )

    with overridden(spark, LARGE_TABLE_SETTINGS):
        assert "BroadcastHashJoin" in get_join_plan(MAX_BROADCAST_ROWS)
        over_limit_plan = get_join_plan(MAX_BROADCAST_ROWS + 1)
    assert "skew=true" in over_limit_plan and "Broadcast" not in over_limit_plan
