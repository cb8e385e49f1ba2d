"""Result tables that support overwrite and upsert, stored as plain Parquet that any tool can read.

Overwriting a directory in place leaves readers without data while the job runs, and loses the data
if the job fails. Each new version is therefore staged first and swapped in once it is complete:

    daily_sales/             the current data, plus a `_version` file with its high-water mark
    _versions/daily_sales/   staged and replaced versions
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintill import storage
from chaintill.operators.joins import anti_join
from chaintill.session import run_concurrently

log = logging.getLogger(__name__)


class PublishedTable:
    """A versioned result table stored at `folder/name`. Supports one writer at a time.

    A version may record a high-water mark (`mark`) for the input it covers, such as a batch number
    or the maximum purchase id. The mark is committed together with the data, so after any failure
    a job can tell whether that input has already been applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.checkpoint = f"{folder}/_checkpoint/{name}"
        self.key = list(key)
        self._versions = f"{folder}/_versions/{name}"
        self._writer_id = uuid.uuid4().hex
        self._own: storage.ManagedFolder | None = None
        self._reader = spark.read

    def exists(self) -> bool:
        return storage.exists(self.spark, self._current())

    def mark(self) -> int | None:
        return self._note().get("mark")

    def covers(self, mark: int) -> bool:
        current_mark = self.mark()
        return current_mark is not None and mark <= current_mark

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until that version is replaced."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self._reader.parquet(self._current())

    def stage(self, df: DataFrame, mark: int | None = None) -> storage.ManagedFolder:
        """Write a new version to a staging directory, where it is not yet visible to readers."""
        version = storage.ManagedFolder(self.spark, self._aside("staged"))
        df.write.mode("append").parquet(version.path)
        metadata = json.dumps({"mark": mark, "writer": self._writer_id})
        storage.write_text(self.spark, version / "_version", metadata)
        self._reader = self.spark.read.schema(df.schema)
        return version

    def adopt(self, version: storage.ManagedFolder) -> None:
        """Promote a staged version. The previous one is retained unless this instance wrote it."""
        owned_version = (
            self._own if self._note().get("writer") == self._writer_id else None
        )
        if storage.exists(self.spark, self.path):
            name = version.path.rpartition("/")[2]
            storage.write_text(self.spark, f"{self._versions}/_adopted", name)
            if owned_version:
                owned_version.move_to(self._aside("replaced"))
            else:
                storage.move(self.spark, self.path, self._aside("replaced"))
        version.move_to(self.path)
        if owned_version and owned_version.path != self.path:
            owned_version.remove()
        self._own = version
        log.info("Published %s", self.path)

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the published data."""
        self.adopt(self.stage(df, mark))
        return self.read()

    def upsert(self, df: DataFrame, mark: int) -> None:
        """Insert or update rows by key. `df` is evaluated only once."""
        if not self.exists():
            self.replace(df, mark)
            return
        with storage.Scratch(self.spark, "changes") as scratch:
            changes_df = scratch.keep(df)
            merged_df = changes_df.unionByName(
                anti_join(self.read(), changes_df, self.key)
            )
            self.replace(merged_df, mark)

    def _note(self) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self._current()}/_version") or "{}"
        )

    def _aside(self, state: str) -> str:
        return f"{self._versions}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{state}"

    def _current(self) -> str:
        """Return the table path, or the staged path if a swap is in progress or was interrupted."""
        if storage.exists(self.spark, self.path):
            return self.path
        version_name = storage.read_text(self.spark, f"{self._versions}/_adopted")
        return f"{self._versions}/{version_name}" if version_name else self.path


def publish(
    folder: str,
    check: Callable[[dict[str, DataFrame]], object] | None = None,
    **results: DataFrame,
) -> dict[str, DataFrame]:
    """Overwrite each named result in its own subdirectory and return the published data.

    `check` validates all staged results before any is promoted. If it raises, no table is replaced.
    """
    spark = next(iter(results.values())).sparkSession
    tables = {name: PublishedTable(spark, folder, name) for name in results}
    writes = [partial(tables[name].stage, df) for name, df in results.items()]
    staged = dict(zip(results, run_concurrently(spark, *writes)))
    if check is not None:
        readers = {name: spark.read.schema(df.schema) for name, df in results.items()}
        check(
            {
                name: readers[name].parquet(version.path)
                for name, version in staged.items()
            }
        )
    for name, version in staged.items():
        tables[name].adopt(version)
    return {name: table.read() for name, table in tables.items()}


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a result written by a publish, a refresh or a streaming job."""
    return PublishedTable(spark, folder, name).read()
