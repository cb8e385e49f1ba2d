"""Look up which log keys already exist in a table.

A batch job scans the table's keys. A stream runs many small micro-batches, so it maintains a
key-only index from which each batch reads only the pages that could contain its keys.
"""

import re
import uuid
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from chaintill import storage
from chaintill.functions.numeric import floor_div
from chaintill.operators.deliveries import pack_keys, unpack_keys
from chaintill.operators.joins import MAX_BROADCAST_ROWS
from chaintill.schemas import LOG_KEY
from chaintill.sources.tables import HEX_CODEC, empty_table
from chaintill.sources.warehouse import ChainTable

# Below this size, shuffling a table's keys is cheaper than prefiltering them.
LARGE_TABLE_BYTES = 64 * 2**20
KEYS_PER_PART = 1_000_000
KEYS_PER_PAGE = 500
# Number of similarly sized runs merged in one compaction.
MERGED_AT_ONCE = 8

_KEYS = "key_hash bigint, transaction_hash string, log_index int"
_RUN_NAME = re.compile(r"(-?\d+)_(-?\d+)_(\d+)")
_HASH_BITS = 48
_BEFORE_ALL_IDS = -(2**63)
_SMALL_PAGES = {
    "parquet.page.row.count.limit": KEYS_PER_PAGE,
    "parquet.enable.dictionary": False,
}
# Filtering on more hashes would skip few pages. Spark pushes down ten per IN list to Parquet.
_MOST_FILTERED, _HASHES_PER_LIST = 1000, 10
# With this many keys per 64-bit word, the Bloom filter has a false positive rate of about 3%. The
# rate rises once the filter reaches its word limit, which is about 30 MB when broadcast.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MOST_WORDS = 1_000_000


class StoredKeys:
    """Key lookup that scans the table directly."""

    def __init__(self, table: ChainTable):
        self.table, self.spark = table, table.spark

    def begin(self) -> int:
        """Prepare for an append and return the current maximum id."""
        return self.table.highest("id")

    def among(self, keys: DataFrame, count: int) -> DataFrame:
        """Return stored keys, including at least all those in `keys`, which has `count` rows.

        For a large table, a small key set is broadcast to avoid shuffling all stored keys.
        """
        stored = self.table.read().select(*LOG_KEY)
        if count <= MAX_BROADCAST_ROWS and self.table.exists():
            if storage.size_in_bytes(self.spark, self.table.path) > LARGE_TABLE_BYTES:
                return stored.join(broadcast(keys), LOG_KEY, "left_semi")
        return stored

    def finish(self, keys: DataFrame, count: int, max_id: int) -> None:
        """Record that the append succeeded and all of `keys` are now stored."""


class _SortedRun(NamedTuple):
    """A sorted run of `count` keys covering the row ids in the range (`after`, `through`]."""

    after: int
    through: int
    count: int

    @property
    def parts(self) -> int:
        return self.count // KEYS_PER_PART + 1

    @property
    def hashes_per_part(self) -> int:
        return 2**_HASH_BITS // self.parts + 1


def _key_hash() -> Column:
    return shiftrightunsigned(xxhash64(*LOG_KEY), 64 - _HASH_BITS).alias("key_hash")


def _apply_bloom_filter(stored: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Filter `stored` with a Bloom filter of `count` keys, allowing a few false positives."""
    num_words = min(count // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = shiftright("key_hash", 6 * _BITS_PER_KEY) % num_words
    bit_offsets = [f"shiftright(key_hash, {6 * i}) & 63" for i in range(_BITS_PER_KEY)]
    mask = expr(" | ".join(f"shiftleft(1L, int({offset}))" for offset in bit_offsets))
    bloom = (
        keys.select(_key_hash())
        .groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )
    might_contain = (word_index == col("word")) & (mask.bitwiseAND(col("bits")) == mask)
    return stored.join(broadcast(bloom), might_contain, "left_semi")


class IndexedKeys(StoredKeys):
    """Key index stored in `folder` as runs that are partitioned and sorted by key hash.

    Each batch adds a run, and compaction keeps the run count logarithmic in the table size.
    The table remains the source of truth: on startup and after a failed append, rows that the
    last run doesn't cover are backfilled from it.
    """

    def __init__(self, table: ChainTable, folder: str):
        super().__init__(table)
        self.folder = folder
        self._runs: list[_SortedRun] = []
        self._own: dict[_SortedRun, storage.ManagedFolder] = {}
        self._is_current = False

    def begin(self) -> int:
        if not self._is_current:
            self._runs = self._stored_runs()
            unindexed = self.table.read().filter(col("id") > self._covered())
            count, max_id = unindexed.agg(F.count("*"), F.max("id")).first()
            if count:
                self._add(_SortedRun(self._covered(), max_id, count), unindexed)
        self._is_current = False
        return self._runs[-1].through if self._runs else 0

    def among(self, keys: DataFrame, count: int) -> DataFrame:
        if not self._runs:
            return self._read([]).select(*LOG_KEY)
        if count > MAX_BROADCAST_ROWS:
            stored = self._read([self._path(run) for run in self._runs])
            return _apply_bloom_filter(stored, keys, count).select(*LOG_KEY)
        hashes = keys.select(_key_hash()).toArrow()[0].unique().to_pylist()
        partition_paths = [
            f"{self._path(run)}/part={partition_id}"
            for run in self._runs
            for partition_id in {key_hash // run.hashes_per_part for key_hash in hashes}
        ]
        stored = self._read(
            [path for path in partition_paths if storage.exists(self.spark, path)]
        )
        if 0 < len(hashes) <= _MOST_FILTERED:
            in_lists = [
                ",".join(map(str, chunk)) for chunk in batched(hashes, _HASHES_PER_LIST)
            ]
            stored = stored.filter(
                " OR ".join(f"key_hash IN ({in_list})" for in_list in in_lists)
            )
        return stored.select(*LOG_KEY).join(broadcast(keys), LOG_KEY, "left_semi")

    def finish(self, keys: DataFrame, count: int, max_id: int) -> None:
        if count and max_id > self._covered():
            self._add(_SortedRun(self._covered(), max_id, count), keys)
        self._is_current = True

    def _covered(self) -> int:
        return self._runs[-1].through if self._runs else _BEFORE_ALL_IDS

    def _path(self, run: _SortedRun) -> str:
        return f"{self.folder}/{'_'.join(map(str, run))}"

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, StructType.fromDDL(_KEYS))
        return self.spark.read.schema(_KEYS).parquet(*folders, recursiveFileLookup=True)

    def _stored_runs(self) -> list[_SortedRun]:
        """Return the fewest stored runs that cover a contiguous range from the first id."""
        matches = map(_RUN_NAME.fullmatch, storage.list_names(self.spark, self.folder))
        candidates = sorted(
            _SortedRun(*map(int, match.groups())) for match in matches if match
        )
        widest_by_start = {run.after: run for run in candidates}
        runs = []
        while run := widest_by_start.get(runs[-1].through if runs else _BEFORE_ALL_IDS):
            runs.append(run)
        return runs

    def _add(self, run: _SortedRun, keys: DataFrame) -> None:
        self._write(run, keys)
        self._runs.append(run)
        while len(latest_runs := self._runs[-MERGED_AT_ONCE:]) == MERGED_AT_ONCE:
            merged = _SortedRun(
                latest_runs[0].after,
                latest_runs[-1].through,
                sum(run.count for run in latest_runs),
            )
            if 2 * latest_runs[0].count > merged.count:
                break
            self._write(merged, self._read([self._path(run) for run in latest_runs]))
            self._runs[-MERGED_AT_ONCE:] = [merged]
            for run in self._own.keys() & latest_runs:
                self._own.pop(run).remove()

    def _write(self, run: _SortedRun, keys: DataFrame) -> None:
        staging = storage.ManagedFolder(
            self.spark, f"{self.folder}/_{uuid.uuid4().hex}"
        )
        partition_id = floor_div(col("key_hash"), run.hashes_per_part).cast("int")
        with_partition = keys.select(_key_hash(), *LOG_KEY).select(
            *LOG_KEY, partition_id.alias("part")
        )
        repartitioned = unpack_keys(
            pack_keys(with_partition).repartitionById(run.parts, "part")
        )
        sorted_keys = repartitioned.select(_key_hash(), "*").sortWithinPartitions(
            "part", "key_hash"
        )
        sorted_keys.write.options(**_SMALL_PAGES).parquet(
            staging.path, "append", "part", HEX_CODEC
        )
        staging.move_to(self._path(run))
        self._own[run] = staging
