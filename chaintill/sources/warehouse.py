"""The warehouse: a directory containing `raw_logs`, `purchases`, `products` and `quarantine`."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower

from chaintill import storage
from chaintill.operators.blocks import BUCKET_BLOCKS, block_bucket, filter_block_range
from chaintill.schemas import ADDRESS_KEY
from chaintill.session import run_concurrently
from chaintill.sources.tables import AppendTable, empty_table, read_table

TABLE_NAMES = ("raw_logs", "purchases", "products", "quarantine")
# Tables written together in each batch, mapped to the address column used for lookups.
CHAIN_TABLES = {"raw_logs": "contract_address", "purchases": "buyer_address"}
# The commit marker has a fixed size: a query may get its length before a commit and read it after.
_MARKER_BYTES = 80


class ChainTable(AppendTable):
    """A table of logs or purchases that uses data skipping in place of database indexes.

    Partitions of 100,000 blocks allow pruning by block range. Files are sorted by block, so min/max
    statistics prune further by block, timestamp and id. Bloom filters speed up transaction and
    address lookups; `address_key` stores the lowercased buyer or contract address for this purpose.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, folder, name)
        self.name = name
        self._keyed_note = f"{self.path}/_has_{ADDRESS_KEY}"
        self._highest: dict[str, int | None] = {}

    def create(self) -> None:
        if not self.exists():
            super().create()
            storage.write_text(self.spark, self._keyed_note, "")

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self._keyed_note):
            return super().read()
        schema_ddl = f"{self.schema.toDDL()}, {ADDRESS_KEY} string"
        return self.spark.read.schema(schema_ddl).parquet(self.path)

    def highest(self, column: str) -> int:
        """Return the maximum value of `column`, or 0 if the table is empty.

        Appends never lower the maximum, so filtering on the cached value lets Spark skip older
        files using their statistics.
        """
        if self.exists():
            df = self.read()
            cached_max = self._highest.get(column)
            candidates_df = (
                df if cached_max is None else df.filter(col(column) >= cached_max)
            )
            self._highest[column] = candidates_df.agg(F.max(column)).first()[0]
        return self._highest.get(column) or 0

    def append(self, df: DataFrame) -> int:
        # Once a table has partition directories, Spark silently ignores data files at its root.
        if storage.has_name_like(self.spark, self.path, "*.parquet"):
            raise ValueError(
                f"{self.path} isn't partitioned by block. Copy it into a warehouse with `compact`."
            )
        if not self.exists():
            storage.write_text(self.spark, self._keyed_note, "")
        return super().append(df)

    def cut_back(self, from_block: int, archive_dir: str) -> None:
        """Move rows at or after `from_block` to `archive_dir`. Safe to retry if interrupted."""
        archive_table = ChainTable(self.spark, archive_dir, self.name)
        storage.make_folder(self.spark, archive_table.path)
        archived_partitions = storage.list_names(self.spark, archive_table.path)
        for name in set(storage.list_names(self.spark, self.path)).difference(
            archived_partitions
        ):
            column, _, bucket = name.partition("=")
            if column == "block_bucket" and int(bucket) >= from_block // BUCKET_BLOCKS:
                storage.move(
                    self.spark, f"{self.path}/{name}", f"{archive_table.path}/{name}"
                )
        # SQL queries need at least one file to infer the table's schema.
        empty_table(self.spark, self.schema).write.mode("append").parquet(
            self._first_folder()
        )
        self.append_absent(
            filter_block_range(archive_table.read(), to_block=from_block - 1), ["id"]
        )
        self._highest.clear()

    def _first_folder(self) -> str:
        return f"{self.path}/block_bucket=0"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        layout_cols = {
            ADDRESS_KEY: lower(CHAIN_TABLES[self.name]),
            "block_bucket": block_bucket(),
        }
        return (
            df.withColumns(layout_cols)
            .sortWithinPartitions("block_bucket", "block_number")
            .write.partitionBy("block_bucket")
            .option("parquet.enable.dictionary#transaction_hash", False)
            .option("parquet.bloom.filter.enabled#transaction_hash", True)
            .option(f"parquet.bloom.filter.enabled#{ADDRESS_KEY}", True)
            .option("parquet.bloom.filter.adaptive.enabled", True)
        )


class Warehouse:
    """The tables in `folder`. Opening a warehouse writes nothing, and missing tables read as empty.

    A batch's files don't appear atomically. Once all are written, the writer commits the batch by
    recording the maximum ids of `raw_logs` and `purchases` in a commit marker file. Readers ignore
    rows above those ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw_logs = ChainTable(spark, folder, "raw_logs")
        self.purchases = ChainTable(spark, folder, "purchases")
        self.products = AppendTable(spark, folder, "products")
        self.quarantine = AppendTable(spark, folder, "quarantine")
        self.commit_mark = f"{folder}/committed.json"
        self.keys_folder = f"{folder}/keys"
        self._unfinished_note = f"{folder}/unfinished_from_block"

    @classmethod
    def scratch(
        cls, spark: SparkSession, source_dir: str = "", *table_names: str
    ) -> "Warehouse":
        """Create a temporary warehouse for a trial run, copying the named tables from `source_dir`."""
        warehouse = cls(spark, storage.Scratch(spark, "warehouse").path)
        warehouse.copy_from(source_dir, *table_names)
        return warehouse

    def table(self, name: str) -> AppendTable:
        if name not in TABLE_NAMES:
            raise KeyError(f"A warehouse has no table {name}")
        return getattr(self, name)

    def copy_from(self, source_dir: str, *table_names: str) -> None:
        """Populate empty tables from `source_dir`, using this warehouse's layout."""
        tables = [self.table(name) for name in table_names]
        if non_empty := [
            table.path for table in tables if table.exists() and table.read().head()
        ]:
            raise FileExistsError(f"There are rows already in {', '.join(non_empty)}")

        def copy_table(name: str) -> None:
            self.table(name).append(read_table(self.spark, source_dir, name))

        run_concurrently(
            self.spark, *[partial(copy_table, name) for name in table_names]
        )
        if self.has_commits():
            self.commit()

    def has_commits(self) -> bool:
        return storage.exists(self.spark, self.commit_mark)

    def commit(self, **max_ids: int) -> None:
        """Commit `raw_logs` and `purchases` up to the given ids, by default their maximum ids."""
        marker = max_ids or {
            name: self.table(name).highest("id") for name in CHAIN_TABLES
        }
        storage.write_text(
            self.spark, self.commit_mark, json.dumps(marker).ljust(_MARKER_BYTES)
        )

    def committed(self) -> dict[str, DataFrame]:
        """Read `raw_logs` and `purchases` as of the latest commit, or in full if there is none."""
        marker = json.loads(storage.read_text(self.spark, self.commit_mark) or "{}")
        tables = {name: self.table(name).read() for name in CHAIN_TABLES}
        return tables | {
            name: tables[name].filter(col("id") <= marker[name]) for name in marker
        }

    def layout(self) -> DataFrame:
        """Return the row count and block range of each partition of `raw_logs` and `purchases`."""
        raw_logs_df, purchases_df = [
            self.table(name)
            .read()
            .select(lit(name).alias("table_name"), "block_number")
            for name in ("raw_logs", "purchases")
        ]
        by_partition = raw_logs_df.union(purchases_df).groupBy(
            "table_name", block_bucket()
        )
        return by_partition.agg(
            count("*").alias("row_count"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )

    def resume_block(self) -> int:
        """Return the block after the last stored log, or an interrupted run's start if earlier."""
        max_block = self.raw_logs.highest("block_number")
        next_block = max_block + 1 if max_block > 0 else 0
        unfinished_start = self.unfinished_from()
        return (
            next_block
            if unfinished_start is None
            else min(next_block, unfinished_start)
        )

    def unfinished_from(self) -> int | None:
        """Return the start block of an in-progress or interrupted run, or None if there is none."""
        marker = storage.read_text(self.spark, self._unfinished_note)
        return int(marker) if marker else None

    @contextmanager
    def indexing_from(self, from_block: int, to_head: bool = True) -> Iterator[None]:
        """Record an indexing run's start block in a marker file until the run succeeds.

        If a run fails between two tables, or between two files of one table, rows may be missing
        below the maximum stored block, and only this marker tracks the gap. An earlier run's marker
        is kept unless this run covers everything from that block to the chain head (`to_head`).
        """
        previous_start = self.unfinished_from()
        earliest_start = (
            from_block if previous_start is None else min(previous_start, from_block)
        )
        self.note_unfinished(earliest_start)
        yield
        self.note_unfinished(
            None if to_head and from_block == earliest_start else previous_start
        )

    def note_unfinished(self, block: int | None) -> None:
        """Record that all blocks before `block` are indexed. None marks all blocks as indexed."""
        if block != self.unfinished_from():
            marker = "" if block is None else str(block)
            storage.write_text(self.spark, self._unfinished_note, marker)
