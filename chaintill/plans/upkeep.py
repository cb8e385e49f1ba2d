"""Warehouse maintenance plans: live views, address history and rewinds."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintill.jobs import history, indexer, rewind, setup
from chaintill.operators.blocks import block_span
from chaintill.operators.reports import REPORTS
from chaintill.schemas import LOG_KEY, PURCHASE_VALUE_COLUMNS
from chaintill.sources.tables import read_table
from chaintill.sources.warehouse import CHAIN_TABLES, Warehouse
from chaintill.storage import Scratch

# Sources exposed to SQL users, mapped to their item count and ETH revenue expressions, if any.
_SQL_SOURCES = {
    "raw_logs": None,
    "purchases": ("quantity", "wei_to_eth(price_wei)"),
    "products": None,
    **{name: report.totals[1:] for name, report in REPORTS.items()},
    "get_recent_purchases(5)": ("qty", "price_eth"),
}


def _collect_control_totals(spark: SparkSession, stage: str) -> pa.Table:
    """Collect a snapshot of control totals, with one row per SQL source."""
    statements = []
    for source, measures in _SQL_SOURCES.items():
        items, eth = [f"coalesce(sum({column}), 0)" for column in measures or ()] or (
            "NULL",
            "NULL",
        )
        statements.append(f"""
            SELECT '{stage}' AS stage, '{source.partition("(")[0]}' AS source,
                   count(*) AS row_count, {items}::BIGINT AS item_count,
                   {eth}::DECIMAL(38, 18) AS revenue_eth
            FROM {source}
        """)
    return spark.sql("UNION ALL".join(statements)).toArrow()


def live_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return SQL control totals after warehouse creation, restore, indexing and catalog load."""
    warehouse = setup.init_warehouse(spark, Warehouse.scratch(spark).folder)
    totals = [_collect_control_totals(spark, "empty")]
    warehouse.copy_from(folder, *CHAIN_TABLES)
    totals.append(_collect_control_totals(spark, "restored"))
    indexer.index(spark, folder, warehouse.folder)
    totals.append(_collect_control_totals(spark, "indexed"))
    warehouse.products.append_absent(
        read_table(spark, folder, "products"), ["product_id"]
    )
    totals.append(_collect_control_totals(spark, "listed"))
    return spark.createDataFrame(pa.concat_tables(totals))


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a numbered history of each address's purchases, logs, calls and payments."""
    return history.build_history(spark, folder, folder, Scratch(spark, "history").path)


def rewind_warehouse(
    spark: SparkSession, folder: str, from_block: int | None = None
) -> DataFrame:
    """Reindex from a block (default: the export's first) and return each purchase's outcome."""
    warehouse = Warehouse.scratch(spark, folder, *CHAIN_TABLES)
    if from_block is None:
        from_block, _ = block_span(read_table(spark, folder, "chain_logs"))
    if from_block is not None:
        rewind.rewind(spark, folder, warehouse.folder, from_block)
    committed = warehouse.committed()
    changes = rewind.diff_purchases(
        read_table(spark, folder, "purchases"), committed["purchases"]
    )
    raw = committed["raw_logs"].select(
        *LOG_KEY, col("block_number").alias("raw_block_number")
    )
    with_raw = changes.join(raw, LOG_KEY, "left")
    return with_raw.select(
        *LOG_KEY, *PURCHASE_VALUE_COLUMNS, "raw_block_number", "outcome"
    )
