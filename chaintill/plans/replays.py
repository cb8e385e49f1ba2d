"""Replay stored tables through each streaming job in micro-batches, restarting between batches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from chaintill.operators import reports
from chaintill.operators.polls import (
    compute_sliding_event_rate,
    summarize_indexer_status,
)
from chaintill.schemas import LOG_KEY, RAW_LOG_VALUE_COLUMNS
from chaintill.session import run_concurrently
from chaintill.sources.chain import Chain
from chaintill.sources.replay import Replay, run_replays
from chaintill.sources.tables import empty_table, read_table, read_tables
from chaintill.sources.published import PublishedTable
from chaintill.sources.warehouse import Warehouse
from chaintill.storage import Scratch
from chaintill.streaming import boards
from chaintill.streaming.balances import ContractBalances
from chaintill.streaming.confirmations import ConfirmedCalls
from chaintill.streaming.dedupe import LogDeduplicator
from chaintill.streaming.indexer import LogFollower

_REPORTED = [
    "id",
    "buyer_address",
    "product_id",
    "price_wei",
    "quantity",
    "event_timestamp",
]


def stream_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming indexer and return its raw logs, left-joined to their purchase amounts."""
    chain = Chain.read(spark, folder)
    warehouse = Warehouse.scratch(spark)
    indexer = LogFollower(lambda: chain.blocks, chain.contracts, warehouse)
    run_replays([indexer.follow], Replay(chain.logs, "received_at"))
    raw_logs = warehouse.raw_logs.read().select(*LOG_KEY, *RAW_LOG_VALUE_COLUMNS)
    return raw_logs.join(
        warehouse.purchases.read().select(*LOG_KEY, "price_wei"), LOG_KEY, "left"
    )


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the full log stream, keeping the first delivery of each log."""
    deduplicator = LogDeduplicator(spark, Scratch(spark, "unique").path)
    logs = read_table(spark, folder, "chain_logs")
    run_replays(
        [deduplicator.follow, deduplicator.follow_keyless], Replay(logs, "received_at")
    )
    return deduplicator.logs.read().select(
        *LOG_KEY, "received_at", "block_number", "data"
    )


def _read_stream_output(folder: str, name: str, template_df: DataFrame) -> DataFrame:
    """Read a stream's output table, or an empty one with `template_df`'s schema if it is missing."""
    table = PublishedTable(template_df.sparkSession, folder, name)
    return (
        table.read()
        if table.exists()
        else empty_table(template_df.sparkSession, template_df.schema)
    )


def _replay_report_stream(
    spark: SparkSession, folder: str, *wanted: reports.Report
) -> list[DataFrame]:
    purchases = read_table(spark, folder, "purchases").select(*_REPORTED)
    needs_catalog = any(report.needs_catalog for report in wanted)
    products = read_table(spark, folder, "products") if needs_catalog else None
    output_path = Scratch(spark, "boards").path
    report_stream = partial(boards.follow_report, folder=output_path, products=products)
    run_replays(
        [partial(report_stream, report=report) for report in wanted],
        Replay(purchases, "id"),
    )
    return [
        _read_stream_output(output_path, report.name, report.rows(purchases, products))
        for report in wanted
    ]


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all purchases and return the streaming daily sales report."""
    return _replay_report_stream(spark, folder, reports.DAILY_SALES)[0]


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all purchases and return the streaming hourly activity report."""
    return _replay_report_stream(spark, folder, reports.HOURLY_ACTIVITY)[0]


def stream_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all purchases and return the streaming product performance report."""
    return _replay_report_stream(spark, folder, reports.PRODUCT_PERFORMANCE)[0]


def stream_buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all purchases and return the streaming buyer activity report."""
    return _replay_report_stream(spark, folder, reports.BUYER_ACTIVITY)[0]


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Update all four reports from one purchase stream and return their control totals."""
    standard_reports = reports.REPORTS.values()
    report_dfs = _replay_report_stream(spark, folder, *standard_reports)
    return reduce(
        DataFrame.union, map(reports.control_totals, standard_reports, report_dfs)
    )


def stream_indexer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all polls and return each indexer's latest block position and lag."""
    polls = read_table(spark, folder, "indexer_polls")
    output_path = Scratch(spark, "boards").path
    run_replays(
        [partial(boards.follow_indexer_status, folder=output_path)], Replay(polls, "ts")
    )
    return _read_stream_output(
        output_path, "indexer_status", summarize_indexer_status(polls)
    )


def stream_event_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all polls and count each indexer's polls, failures and events per sliding minute."""
    polls = read_table(spark, folder, "indexer_polls")
    output_path = Scratch(spark, "boards").path
    run_replays(
        [partial(boards.follow_event_rate, folder=output_path)], Replay(polls, "ts")
    )
    return _read_stream_output(
        output_path, "event_rate", compute_sliding_event_rate(polls)
    )


def stream_contract_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all contract calls and return each store's counters and balance."""
    table_names = ("contract_calls", "products", "contract_owners")
    calls, products, owners = read_tables(spark, folder, *table_names)
    balances = ContractBalances(
        spark, Scratch(spark, "balances").path, products, owners
    )
    run_replays([balances.follow], Replay(calls, "block_number"))
    return balances.read().drop("last_block")


def stream_call_log_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match purchase calls to logs received within ten minutes, using a stream-stream join."""
    calls, logs = read_tables(spark, folder, "contract_calls", "chain_logs")
    confirmed_calls = ConfirmedCalls(spark, Scratch(spark, "confirmations").path)
    projected_calls = calls.select(
        "transaction_hash", "method", "value_wei", "block_timestamp"
    )
    replays = run_concurrently(
        spark,
        lambda: Replay(projected_calls, "block_timestamp"),
        lambda: Replay(logs.select(*LOG_KEY, "topics", "received_at"), "received_at"),
    )
    run_replays([confirmed_calls.follow], *replays)
    return confirmed_calls.read()
