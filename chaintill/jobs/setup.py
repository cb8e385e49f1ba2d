"""Initialize a warehouse without dropping or modifying existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from chaintill import sql
from chaintill.schemas import TABLES
from chaintill.session import run_concurrently
from chaintill.sources.warehouse import Warehouse

# The catalog that every store is deployed with: id, name and unit price in wei.
DEFAULT_PRODUCTS = (
    (1, "Coffee", 1000000000000000),
    (2, "Sandwich", 5000000000000000),
    (3, "Pizza", 10000000000000000),
    (4, "Burger", 8000000000000000),
    (5, "Salad", 6000000000000000),
)


def default_products(spark: SparkSession) -> DataFrame:
    catalog = array(*[struct(*map(lit, product)) for product in DEFAULT_PRODUCTS])
    return spark.tvf.inline(catalog.cast(f"array<struct<{TABLES['products']}>>"))


def seed_products(warehouse: Warehouse) -> int:
    """Insert the default products whose ids don't exist yet and return the inserted row count."""
    return warehouse.products.append_absent(
        default_products(warehouse.spark), ["product_id"]
    )


def init_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create the missing tables, seed the catalog, and register the views and SQL functions."""
    warehouse = Warehouse(spark, folder)
    tables = [warehouse.raw_logs, warehouse.purchases, warehouse.quarantine]
    run_concurrently(
        spark, *[table.create for table in tables], lambda: seed_products(warehouse)
    )
    if not warehouse.has_commits():
        warehouse.commit()
    sql.register(warehouse)
    return warehouse
