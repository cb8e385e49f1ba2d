"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_CORRECTNESS_SETTINGS = {
    # A wei sum that overflows must raise an error rather than return null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
_LARGE_TABLE_SETTINGS = {
    # One contract, buyer or block can skew a join, so split its partition even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some streams have unbounded state because they retain every key.
    STATE_STORE: ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LOW_LATENCY_SETTINGS = {
    # Spark caches only 100 generated classes by default, and would recompile between batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages share compiled code across plans and streams.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Only ASCII hex is ever case-folded, and ICU's tables take seconds to load in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Even with the UI disabled, Spark regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}
DEFAULT_SETTINGS = _CORRECTNESS_SETTINGS | _LARGE_TABLE_SETTINGS | _LOW_LATENCY_SETTINGS


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("chaintill").config(conf=conf).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
