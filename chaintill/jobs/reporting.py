"""Publish the four sales reports for BI tools, with a full or incremental refresh."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chaintill.operators.reports import REPORTS, Report, control_totals, merge_report
from chaintill.session import run_concurrently
from chaintill.sources.tables import read_table
from chaintill.sources.warehouse import Warehouse
from chaintill.sources.published import PublishedTable, publish


class ReportTotalsMismatchError(ValueError):
    """Raised when reports that cover the same purchases have different control totals."""


def publish_reports(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite each report in its own subfolder and return control totals for the written data.

    If the totals don't reconcile, the existing reports are left unchanged.
    """
    purchases, products = _load_report_inputs(spark, warehouse_folder)
    reports = {
        name: report.rows(purchases, products) for name, report in REPORTS.items()
    }
    totals = []
    publish(
        output_folder, lambda staged: totals.append(checked_totals(staged)), **reports
    )
    return totals.pop()


def refresh_reports(
    spark: SparkSession, warehouse_folder: str, output_folder: str
) -> DataFrame:
    """Merge newly indexed purchases into each published report and return the control totals."""
    purchases, products = _load_report_inputs(spark, warehouse_folder)
    refresh_tasks = [
        partial(refresh_report, report, purchases, output_folder, products)
        for report in REPORTS.values()
    ]
    return checked_totals(dict(zip(REPORTS, run_concurrently(spark, *refresh_tasks))))


def _load_report_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the committed purchases and the product catalog."""
    return Warehouse(spark, folder).committed()["purchases"], read_table(
        spark, folder, "products"
    )


def checked_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Return control totals per report, raising if reports that cover all purchases disagree."""
    report_totals = [control_totals(REPORTS[name], df) for name, df in reports.items()]
    totals = reduce(DataFrame.union, report_totals).toArrow()
    comparable_totals = {
        row["report"]: (row["purchase_count"], row["item_count"], row["revenue_eth"])
        for row in totals.to_pylist()
        if not REPORTS[row["report"]].needs_catalog
    }
    if len(set(comparable_totals.values())) > 1:
        raise ReportTotalsMismatchError(
            f"Purchases, items and revenue differ: {comparable_totals}"
        )
    return report_totals[0].sparkSession.createDataFrame(totals)


def refresh_report(
    report: Report,
    purchases: DataFrame,
    output_folder: str,
    products: DataFrame | None = None,
) -> DataFrame:
    """Incrementally refresh a published report with new purchases and return it.

    The report stores the maximum processed purchase id as a high watermark. Only purchases above
    it are read, so reruns are idempotent. Pass committed purchases, which have no rows missing
    below their maximum id. The returned `outcome` gives this run's effect on each row: inserted,
    updated or unchanged.

    Each stored row records its last `outcome`, with that run's watermark in `as_of_id`.
    """
    table = PublishedTable(
        purchases.sparkSession, output_folder, report.name, [report.key]
    )
    watermark = table.mark()
    new_purchases = (
        purchases if watermark is None else purchases.filter(col("id") > watermark)
    )
    max_id = new_purchases.agg(F.max("id")).first()[0]
    increment = report.rows(new_purchases, products)
    as_of_id = lit(max_id).cast("bigint")
    if watermark is None:
        initial_rows = increment.withColumns(
            {"outcome": lit("inserted"), "as_of_id": as_of_id}
        )
        table.replace(initial_rows, max_id)
    elif max_id is not None:
        changes = merge_report(report, table.read(), increment)
        table.upsert(changes.withColumn("as_of_id", as_of_id), max_id)
    outcome = when(col("as_of_id") == as_of_id, col("outcome")).otherwise("unchanged")
    return table.read().withColumn("outcome", outcome).drop("as_of_id")
