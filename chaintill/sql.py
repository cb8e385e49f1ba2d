"""SQL interface to the warehouse: views of its tables and reports, and two SQL functions."""

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators.reports import (
    RECENT_PURCHASES_LIMIT,
    REPORTS,
    with_product_name,
)
from chaintill.sources.warehouse import CHAIN_TABLES, TABLE_NAMES, Warehouse

DEFAULT_STATEMENT = "SELECT * FROM get_recent_purchases()"

_WEI_TO_ETH = """
    CREATE OR REPLACE TEMPORARY FUNCTION wei_to_eth(amount DECIMAL(38, 0))
    RETURNS DECIMAL(38, 18)
    RETURN CAST(CAST(amount AS STRING) || 'E-18' AS DECIMAL(38, 18))
"""

_RECENT_PURCHASE_COLUMNS = (
    "id",
    "buyer_address",
    "product_name",
    "quantity",
    "price_wei",
    "event_timestamp",
)
_NEWEST_FIRST = "ORDER BY event_timestamp DESC, id DESC"
_EPOCH_MINUTE = "(event_timestamp - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MINUTE"

# Views defined in SQL text are re-resolved on every query, so they pick up new files.
_LIVE_VIEWS = {
    "listed_purchases": f"""
        SELECT {", ".join(_RECENT_PURCHASE_COLUMNS)}
        FROM purchases JOIN (SELECT product_id, name AS product_name FROM products)
        USING (product_id)
    """,
    "daily_sales": """
        SELECT CAST(event_timestamp AS DATE) AS sale_date, count(*) AS total_transactions,
               sum(quantity) AS total_items_sold, sum(price_wei) AS total_revenue_wei,
               wei_to_eth(sum(price_wei)) AS total_revenue_eth
        FROM purchases GROUP BY ALL ORDER BY sale_date DESC
    """,
    "product_performance": """
        SELECT product_id, name AS product_name, purchase_count, total_quantity, total_revenue_wei,
               wei_to_eth(total_revenue_wei) AS total_revenue_eth,
               total_quantity / purchase_count AS avg_quantity_per_purchase
        FROM (
            SELECT product_id, count(*) AS purchase_count, sum(quantity) AS total_quantity,
                   sum(price_wei) AS total_revenue_wei
            FROM purchases GROUP BY ALL
        ) JOIN products USING (product_id)
        ORDER BY total_revenue_wei DESC, product_id
    """,
    "buyer_activity": """
        SELECT buyer_address, count(*) AS purchase_count, sum(quantity) AS total_items,
               sum(price_wei) AS total_spent_wei, wei_to_eth(sum(price_wei)) AS total_spent_eth,
               min(event_timestamp) AS first_purchase, max(event_timestamp) AS last_purchase
        FROM purchases GROUP BY ALL ORDER BY total_spent_wei DESC, buyer_address
    """,
    "hourly_activity": """
        SELECT timestampadd(HOUR, hour(event_timestamp), event_timestamp::DATE::TIMESTAMP_NTZ)
                   AS hour,
               count(*) AS transactions, sum(quantity) AS items_sold,
               wei_to_eth(sum(price_wei)) AS revenue_eth
        FROM purchases GROUP BY ALL ORDER BY hour DESC
    """,
}

# A SQL function can't pass its argument to LIMIT, so it filters on a rank instead. Spark prunes
# the branches that don't apply to the call. A small limit runs as a top-k in each task. For a
# large limit, per-minute counts first filter out purchases that are too old to need ranking.
_GET_RECENT_PURCHASES = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION get_recent_purchases(
        limit_count INT DEFAULT {RECENT_PURCHASES_LIMIT}
    )
    RETURNS TABLE (
        purchase_id BIGINT, buyer STRING, product STRING, qty INT, price_eth DECIMAL(38, 18),
        purchase_time TIMESTAMP_NTZ
    )
    RETURN SELECT id, buyer_address, product_name, quantity, wei_to_eth(price_wei), event_timestamp
    FROM (
        SELECT * FROM listed_purchases WHERE limit_count IS NULL
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL, NULL
        WHERE if(limit_count < 0, raise_error('The limit must not be negative'), false)
        UNION ALL
        SELECT * EXCEPT (age) FROM (
            SELECT *, row_number() OVER ({_NEWEST_FIRST}) AS age FROM listed_purchases
        )
        WHERE limit_count <= 1000 AND age <= limit_count
        UNION ALL
        SELECT * EXCEPT (minute, newer, age) FROM (
            SELECT *, newer + row_number() OVER (PARTITION BY newer {_NEWEST_FIRST}) AS age
            FROM listed_purchases JOIN (
                SELECT minute, sum(lines) OVER (ORDER BY minute DESC) - lines AS newer
                FROM (
                    SELECT {_EPOCH_MINUTE} AS minute, count(*) AS lines FROM listed_purchases GROUP BY 1
                )
            ) ON minute = {_EPOCH_MINUTE}
        )
        WHERE limit_count > 1000 AND newer < limit_count AND age <= limit_count
    )
    {_NEWEST_FIRST}
"""


def register_wei_to_eth(spark: SparkSession) -> None:
    """Register the SQL function `wei_to_eth(amount)`. Spark inlines it, avoiding UDF overhead."""
    spark.sql(_WEI_TO_ETH)


def register_recent_purchases(purchases: DataFrame, products: DataFrame) -> None:
    """Register the table function `get_recent_purchases(limit_count)`. Null means no limit."""
    enriched_df = with_product_name(purchases, products).select(
        *_RECENT_PURCHASE_COLUMNS
    )
    enriched_df.createOrReplaceTempView("listed_purchases")
    register_wei_to_eth(purchases.sparkSession)
    purchases.sparkSession.sql(_GET_RECENT_PURCHASES)


def register(warehouse: Warehouse) -> None:
    """Register the tables, the four reports and both SQL functions in the Spark session.

    In a warehouse set up by `init`, each query sees all batches committed so far, including those
    from other processes. For any other directory, the views are a snapshot taken at registration.
    """
    if warehouse.has_commits() and all(
        warehouse.table(name).exists() for name in TABLE_NAMES
    ):
        _register_live(warehouse)
    else:
        _register_snapshot(warehouse)


def _register_live(warehouse: Warehouse) -> None:
    def quote_path(path: str) -> str:
        return f"`{path.replace('`', '``')}`"

    def build_query(name: str) -> str:
        table = warehouse.table(name)
        base_query = f"SELECT {', '.join(table.schema.names)} FROM parquet.{quote_path(table.path)}"
        max_id = f"max(get_json_object(value, '$.{name}')::BIGINT)"
        id_filter = f"WHERE id <= (SELECT {max_id} FROM text.{quote_path(warehouse.commit_mark)})"
        return f"{base_query} {id_filter}" if name in CHAIN_TABLES else base_query

    register_wei_to_eth(warehouse.spark)
    for name, query in (
        {name: build_query(name) for name in TABLE_NAMES} | _LIVE_VIEWS
    ).items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    warehouse.spark.sql(_GET_RECENT_PURCHASES)


def _register_snapshot(warehouse: Warehouse) -> None:
    snapshot = {
        "products": warehouse.products.read(),
        "quarantine": warehouse.quarantine.read(),
    }
    snapshot |= warehouse.committed()
    tables = {
        name: snapshot[name].select(warehouse.table(name).schema.names)
        for name in snapshot
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, report in REPORTS.items():
        report.listed(tables["purchases"], tables["products"]).createOrReplaceTempView(
            name
        )
    register_recent_purchases(tables["purchases"], tables["products"])


def run(
    spark: SparkSession, warehouse_folder: str, statement: str | None = None
) -> DataFrame:
    """Run a SQL statement against a warehouse. By default, return the most recent purchases."""
    register(Warehouse(spark, warehouse_folder))
    return spark.sql(statement or DEFAULT_STATEMENT)
