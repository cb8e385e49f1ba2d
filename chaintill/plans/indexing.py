"""Plans for ingesting a node export into the warehouse. Writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from chaintill.functions import hexadecimal as hx
from chaintill.jobs import indexer, setup
from chaintill.jobs.reporting import refresh_report
from chaintill.jobs.storing import LogBatch
from chaintill.operators import blocks, deliveries, reports
from chaintill.operators.joins import anti_join
from chaintill.operators.ordered import Ordering
from chaintill.schemas import (
    CHAIN_ORDER,
    LOG_KEY,
    PURCHASE_VALUE_COLUMNS,
    RAW_LOG_VALUE_COLUMNS,
)
from chaintill.session import run_concurrently
from chaintill.sources.chain import Chain
from chaintill.sources.tables import read_table, read_tables
from chaintill.sources.warehouse import Warehouse
from chaintill.storage import Scratch


def index_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Index the full export into an empty warehouse and return the stored purchases."""
    warehouse = Warehouse.scratch(spark)
    indexer.index(spark, folder, warehouse.folder)
    return warehouse.purchases.read().select(*LOG_KEY, *PURCHASE_VALUE_COLUMNS)


def index_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume after the last indexed block and return all purchases, flagging new rows."""
    warehouse = Warehouse.scratch(spark, folder, "raw_logs", "purchases")
    indexer.resume(spark, folder, warehouse.folder)
    previous_max_id = read_table(spark, folder, "purchases").agg(F.max("id")).scalar()
    is_new = coalesce(col("id") > previous_max_id, lit(True))
    return warehouse.purchases.read().select(
        *LOG_KEY, *PURCHASE_VALUE_COLUMNS, is_new.alias("is_new")
    )


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill to the chain head and count logs found and purchases inserted per block range."""
    warehouse = Warehouse.scratch(spark, folder, "raw_logs", "purchases")
    return indexer.backfill(spark, folder, warehouse.folder)


def append_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Append exported logs with new keys and return all raw logs with their IDs."""
    warehouse = Warehouse.scratch(spark, folder, "raw_logs")
    with LogBatch.staged(Chain.read(spark, folder).judged()) as batch:
        warehouse.raw_logs.append(batch.new_rows(warehouse.raw_logs))
    return warehouse.raw_logs.read().select(*LOG_KEY, *RAW_LOG_VALUE_COLUMNS, "id")


def append_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Append exported purchases with new keys and return all purchases with their IDs."""
    warehouse = Warehouse.scratch(spark, folder, "purchases")
    with LogBatch.staged(Chain.read(spark, folder).judged()) as batch:
        warehouse.purchases.append(batch.new_rows(warehouse.purchases))
    return warehouse.purchases.read().select(*LOG_KEY, *PURCHASE_VALUE_COLUMNS, "id")


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Preview a merge: return exported purchases not yet in the warehouse, deduplicated by key."""
    candidates = deliveries.first_deliveries(
        Chain.read(spark, folder).purchases(), PURCHASE_VALUE_COLUMNS
    )
    new_purchases = anti_join(
        candidates, read_table(spark, folder, "purchases"), LOG_KEY
    )
    return new_purchases.select(*LOG_KEY, *PURCHASE_VALUE_COLUMNS)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's stored ID and the gapless ID it would get in chain order."""
    purchases = read_table(spark, folder, "purchases").withColumnRenamed(
        "id", "stored_id"
    )
    ordering = Ordering.fit(purchases, [], [*CHAIN_ORDER, "stored_id"])
    return deliveries.assign_ids(purchases, ordering).select(
        "stored_id", *CHAIN_ORDER, "id"
    )


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count watched logs per block range across the full export to estimate the workload."""
    chain = Chain.read(spark, folder)
    first_block, head_block = blocks.block_span(chain.blocks)
    return blocks.count_per_range(
        first_block or 0, head_block, events_found=chain.watched()
    )


def chain_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fetched block and its timestamp."""
    return blocks.chain_head(read_table(spark, folder, "chain_blocks"))


def resume_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next block to index and its lag behind the head, per contract and overall."""
    return blocks.resume_points(*read_tables(spark, folder, "raw_logs", "chain_blocks"))


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a warehouse from the existing catalog and return all products, flagging new ones."""
    warehouse = setup.init_warehouse(
        spark, Warehouse.scratch(spark, folder, "products").folder
    )
    existing_products = read_table(spark, folder, "products").select(
        "product_id", lit(False).alias("is_new")
    )
    return (
        warehouse.products.read()
        .join(existing_products, "product_id", "left")
        .fillna(True, "is_new")
    )


def seed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the catalog and return each product with its count of stored purchases."""
    warehouse = Warehouse.scratch(spark, folder, "products")
    setup.seed_products(warehouse)
    purchases_by_product = read_table(spark, folder, "purchases").groupBy("product_id")
    counts = purchases_by_product.agg(count("*").alias("purchase_count"))
    return (
        warehouse.products.read()
        .join(counts, "product_id", "left")
        .fillna(0, "purchase_count")
    )


def store_sales_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by store and catalog product from the export, bypassing the warehouse."""
    store_address = hx.canonical("address")
    decoded_purchases = (
        Chain.read(spark, folder)
        .purchases()
        .withColumn("contract_address", store_address)
    )
    purchases = deliveries.first_deliveries(
        decoded_purchases, [*PURCHASE_VALUE_COLUMNS, "contract_address"]
    )
    return reports.compute_store_sales(purchases, read_table(spark, folder, "products"))


def _refresh_report(
    spark: SparkSession, folder: str, report: reports.Report
) -> DataFrame:
    """Materialize a report from stored purchases, then merge in the export's new purchases."""
    purchases_table = Warehouse(spark, folder).purchases
    scratch = Scratch(spark, "refresh")

    def stage_new_purchases() -> DataFrame:
        with LogBatch.staged(Chain.read(spark, folder).judged()) as batch:
            return scratch.keep(batch.new_rows(purchases_table))

    def refresh(purchases: DataFrame) -> DataFrame:
        return refresh_report(report, purchases, scratch.path)

    new_purchases, _ = run_concurrently(
        spark, stage_new_purchases, lambda: refresh(purchases_table.read())
    )
    return refresh(
        purchases_table.read().select(*new_purchases.columns).union(new_purchases)
    )


def refresh_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the materialized daily sales report after merging in the export's new purchases."""
    return _refresh_report(spark, folder, reports.DAILY_SALES)


def refresh_buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the materialized buyer totals after merging in the export's new purchases."""
    return _refresh_report(spark, folder, reports.BUYER_ACTIVITY)
