"""Remove duplicate substrings across a corpus using distributed prefix doubling.

1. Rank the sampled suffixes of all texts (see `suffix_samples`) by their first symbol.
2. Pair each suffix with the suffix that starts where its ranked prefix ends. Sorting and reranking
   the rank pairs doubles the prefix length. A suffix is dropped once it is unique, or once its
   shared prefix reaches the threshold, in which case that prefix is a duplicate.
3. These duplicates start and end at anchors. Refine their boundaries to the exact byte by comparing
   windows only among the suffixes that share the same core.

Identical ranks and boundary segments are pre-aggregated in each task before a shuffle, so even a
passage found in a third of all texts never has its copies sent to a single task. Symbols and
boundary windows are compared by 64-bit hashes. A collision matters only between strings that match
in most of their other bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from chaintill.llm.batches import (
    pack_records,
    find_run_starts,
    unpack_records,
    rebatch_by_key,
)
from chaintill.llm.frames import AliasedTable, ScratchSpace, find_skewed_keys
from chaintill.llm.suffix_samples import SUFFIX_DTYPE, SuffixSampler

# Texts are keyed by hashes of both id and content, because ids may be null or duplicated.
_TEXT_KEY = ["id_hash", "text_hash"]
_TEXT_KEY_SCHEMA = "id_hash bigint, text_hash int"
# Each row holds either a suffix with its rank pair or a matched range of its text.
_LEVEL_SCHEMA = """
    row bigint, suffix binary, key bigint, next_key bigint, core bigint, start int, end int
"""
_MAX_LEVELS = 32
_PAGE_BYTES = 8192
_TEXT_BATCH_SIZE = 512
_SUFFIX_BATCH_SIZE = 10_000
_EDGE_BATCH_SIZE = 4096
# Range kinds: duplicated bytes, windows that were compared, and windows found to be unique.
_REPEAT, _COMPARED, _UNIQUE = range(3)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    edges_per_task: int = 10_000,
) -> DataFrame:
    """Add each text's `removed` byte ranges (`start`, `end`) and its remaining `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    occurs at another position, in the same row or any other. All occurrences are removed, and
    substrings never span two texts. A range may split a multibyte character, so `kept` is binary.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Identical rows
    count as duplicates of each other; ids may be null or duplicated. Other columns are preserved
    unless they share a name with an added column. A passage with more than `edges_per_task`
    distinct contexts is treated as skewed, and its comparison is distributed across all tasks.
    """
    sampler = SuffixSampler(min_bytes)
    aliased = AliasedTable(docs)
    content = coalesce(aliased[text_column], lit("")).cast("binary")
    rows = aliased.rows.withColumns(
        {"id_hash": xxhash64(aliased[id_column]), "text_hash": F.hash(content)}
    )
    texts = rows.select(*_TEXT_KEY, content.alias("bytes")).filter(
        F.length("bytes") >= min_bytes
    )

    with ScratchSpace(docs.sparkSession, "suffixes") as scratch:
        matches, text_keys = _run_prefix_doubling(texts, sampler, scratch)
        repeats = scratch.keep(
            _merge_ranges(matches.filter("core IS NULL")).join(text_keys, "row")
        )
        candidates = matches.filter("core IS NOT NULL")
        edges = scratch.keep(
            _subtract_covered_ranges(candidates, repeats, min_bytes).join(
                text_keys, "row"
            )
        )
        # A window can only match other windows with the same core.
        edge_cores = edges.select("core").distinct().hint("rebalance")
        to_compare = (
            candidates.join(edge_cores, "core", "left_semi")
            .join(text_keys, "row")
            .drop("row")
        )
        unique = _find_unique_windows(
            texts, scratch.keep(to_compare), sampler, edges_per_task, scratch
        )
        ranges = [
            df.select(*_TEXT_KEY, array(lit(kind), "start", "end").alias("range"))
            for kind, df in {
                _REPEAT: repeats,
                _COMPARED: edges,
                _UNIQUE: unique,
            }.items()
        ]
        grouped = reduce(DataFrame.union, ranges).groupBy(*_TEXT_KEY)
        text_ranges = ScratchSpace(docs.sparkSession, "repeats").keep(
            grouped.agg(flatten(collect_set("range")).alias("ranges"))
        )

    @arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def remove_ranges(contents: pa.Array, all_ranges: pa.Array) -> pa.Array:
        return _remove_byte_ranges(contents, all_ranges, min_bytes)

    result = rows.join(text_ranges, _TEXT_KEY, "left").withColumn(
        "cut", remove_ranges(content, "ranges")
    )
    return aliased.restore(result.select("*", "cut.*"), "removed", "kept")


def _sample_suffixes(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return each sampled `suffix` with its `row` id and its first symbol as the ranking `key`.

    The text key columns are populated only for the first suffix of each row.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                rows = batch.slice(offset, _TEXT_BATCH_SIZE)
                suffixes, symbols = zip(
                    *[sampler.sample(text.as_py()) for text in rows["bytes"]]
                )
                row_idx = np.repeat(np.arange(len(rows)), list(map(len, symbols)))
                key_idx = pa.array(row_idx, mask=np.diff(row_idx, prepend=-1) == 0)
                columns = {
                    "row": rows["row"].take(row_idx),
                    "suffix": pack_records(
                        np.frombuffer(b"".join(suffixes), SUFFIX_DTYPE)
                    ),
                    "key": np.concatenate(symbols),
                }
                yield pa.record_batch(
                    columns | {name: rows[name].take(key_idx) for name in _TEXT_KEY}
                )

    numbered = texts.withColumn("row", monotonically_increasing_id())
    return numbered.mapInArrow(
        sample, f"row bigint, suffix binary, key bigint, {_TEXT_KEY_SCHEMA}"
    )


def _run_prefix_doubling(
    texts: DataFrame, sampler: SuffixSampler, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges `_build_next_level` finds at all levels, and the text key of each `row`."""
    with ScratchSpace(scratch.spark, "samples") as sample_scratch:
        suffixes = sample_scratch.keep(_sample_suffixes(texts, sampler))
        text_keys = scratch.keep(suffixes.select("row", *_TEXT_KEY).dropna())
        rows, num_pairs = _rank_prefixes(suffixes, ["key"], 0, sampler.window, scratch)
    levels = [rows]
    while num_pairs:
        suffixes = rows.filter("key IS NOT NULL")
        rows, num_pairs = _rank_prefixes(
            suffixes, ["key", "next_key"], len(levels), sampler.window, scratch
        )
        levels.append(rows)
    matches = reduce(DataFrame.union, levels).filter("start IS NOT NULL")
    return matches.select("row", "core", "start", "end"), text_keys


def _rank_prefixes(
    suffixes: DataFrame,
    keys: list[str],
    level: int,
    threshold: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int]:
    """Rank prefixes of 2^`level` symbols by `keys`, drop unique prefixes, and pair the rest.

    Returns the rows for the next level and the number of pairs they contain.
    """

    def pair_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "row", _SUFFIX_BATCH_SIZE):
            yield from _build_next_level(
                rows, level, threshold
            ).combine_chunks().to_batches()

    with ScratchSpace(scratch.spark, "ranks") as rank_scratch:
        shared = rank_scratch.keep(
            suffixes.groupBy(*keys).count().filter("count > 1").drop("count")
        )
        ranks = rank_scratch.keep(
            shared.orderBy(*keys).withColumn("rank", monotonically_increasing_id())
        )
        tied = suffixes.join(ranks, keys).select("row", "suffix", "rank")
        paired = (
            tied.repartition("row")
            .sortWithinPartitions("row")
            .mapInArrow(pair_suffixes, _LEVEL_SCHEMA)
        )
        rows, metrics = scratch.keep_measured(paired, pairs=count("key"))
    return rows, metrics["pairs"]


def _build_next_level(tied: pa.RecordBatch, level: int, threshold: int) -> pa.Table:
    """Build the next doubling level from a batch that holds all tied suffixes of its texts.

    The result combines three kinds of rows:

    - A prefix below the threshold is extended with the next prefix and keyed by both ranks.
      If the next prefix was unique, the extended one is also unique and is dropped.
    - A prefix that reaches the threshold yields the duplicate range [`start`, `end`).
    - A prefix that is its suffix's `core` yields the range of the suffix's window start offsets.
    """
    row = tied["row"].to_numpy()
    rank = tied["rank"].to_numpy()
    suffix = unpack_records(tied["suffix"], SUFFIX_DTYPE)
    # A per-row base offset puts the positions of all rows in a single ascending order.
    base = np.searchsorted(row, row) << 32
    sort_order = np.argsort(base + suffix["start"])
    suffix, rank = suffix[sort_order], rank[sort_order]
    start, end, next_start = [base + suffix[name] for name in ("start", "end", "next")]

    is_repeat = end - start >= threshold
    next_idx = np.searchsorted(start, next_start).clip(max=len(start) - 1)
    can_extend = ~is_repeat & (start[next_idx] == next_start)
    extended = suffix[can_extend]
    next_idx = next_idx[can_extend]
    extended[["end", "next"]] = suffix[next_idx][["end", "next"]]
    pairs = {
        "suffix": pack_records(extended),
        "key": rank[can_extend],
        "next_key": rank[next_idx],
    }

    is_core = (suffix["depth"] == level) & (suffix["windows"] > 0)
    range_start = (suffix["start"] - suffix["lead"])[is_core]
    core = rank[is_core] * _MAX_LEVELS + level
    cores = {
        "core": core,
        "start": range_start,
        "end": range_start + suffix["windows"][is_core],
    }

    max_end = np.maximum.accumulate(np.where(is_repeat, end, -1))
    run_starts = np.flatnonzero(is_repeat & (start > np.r_[-1, max_end[:-1]]))
    run_ends = np.maximum.reduceat(max_end, run_starts) - base[run_starts]
    repeats = {"start": suffix["start"][run_starts], "end": run_ends.astype(np.int32)}

    outputs = [(can_extend, pairs), (is_core, cores), (run_starts, repeats)]
    tables = [
        pa.table({"row": row[selector]} | columns) for selector, columns in outputs
    ]
    return pa.concat_tables(tables, promote_options="default")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each row."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _subtract_covered_ranges(
    candidates: DataFrame, repeats: DataFrame, window: int
) -> DataFrame:
    """Drop candidates whose windows, starting in [`start`, `end`), all lie within one repeat."""
    known_repeats = repeats.toDF(*[f"known_{name}" for name in repeats.columns])
    is_covered = [
        col("row") == col("known_row"),
        col("start") >= col("known_start"),
        col("end") - 1 + window <= col("known_end"),
    ]
    return candidates.join(known_repeats, is_covered, "left_anti")


def _attach_range_bytes(
    ranges: DataFrame, texts: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Join each window range to the `bytes` it spans, with one row per copy of its text.

    Texts are split into overlapping pages to avoid copying a long text for every range.
    """
    last_page = floor((F.length("bytes") - sampler.window) / _PAGE_BYTES)
    page_start = col("page") * _PAGE_BYTES
    overlap = sampler.stride + sampler.window
    pages = texts.withColumn("page", explode(sequence(lit(0), last_page))).withColumn(
        "bytes", substring("bytes", page_start + 1, _PAGE_BYTES + overlap)
    )
    paged_ranges = ranges.withColumn(
        "page", floor(col("start") / _PAGE_BYTES)
    ).distinct()
    length = col("end") - col("start") + sampler.window - 1
    return pages.join(
        paged_ranges.hint("shuffle_hash"), [*_TEXT_KEY, "page"]
    ).withColumn("bytes", substring("bytes", col("start") - page_start + 1, length))


def _find_unique_windows(
    texts: DataFrame,
    ranges: DataFrame,
    sampler: SuffixSampler,
    max_per_task: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the subranges whose windows occur exactly once across `ranges`."""
    segments = _attach_range_bytes(ranges, texts, sampler)
    window = sampler.window
    # A segment's location is only used when it has a single copy, so `min` is safe.
    location_aggs = [F.min(name).alias(name) for name in (*_TEXT_KEY, "start")]
    copy_count = count("*").alias("copies")
    deduped = scratch.keep(
        segments.groupBy("core", "bytes").agg(copy_count, *location_aggs)
    )
    skewed_cores = scratch.keep(find_skewed_keys(deduped, ["core"], max_per_task))

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "core", _EDGE_BATCH_SIZE):
            yield _find_unique_windows_in_batch(rows, window)

    non_skewed_ranges = (
        deduped.join(skewed_cores, "core", "left_anti")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(compare_windows, f"{_TEXT_KEY_SCHEMA}, start int, end int")
    )
    skewed_ranges = (
        deduped.join(skewed_cores, "core", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), F.length("bytes") - window)))
        .withColumn("start", col("start") + col("shift"))
        .groupBy("core", xxhash64(substring("bytes", col("shift") + 1, window)))
        .agg(F.sum("copies").alias("copies"), *location_aggs)
        .filter("copies = 1")
        .select(*_TEXT_KEY, "start", col("start") + 1)
    )
    return non_skewed_ranges.union(skewed_ranges)


def _find_unique_windows_in_batch(
    segments: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the ranges of windows that occur exactly once in a batch of deduplicated segments."""
    contents = segments["bytes"].to_pylist()
    counts = [len(content) - window + 1 for content in contents]
    windows = (
        text[pos : pos + window]
        for text, n in zip(contents, counts)
        for pos in range(n)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64)
    row_idx = np.repeat(np.arange(len(contents)), counts)
    _, inverse = np.unique(hashes, return_inverse=True)
    is_unique = (
        np.bincount(inverse, segments["copies"].to_numpy()[row_idx])[inverse] == 1
    )

    runs = find_run_starts(row_idx, is_unique)
    lengths = np.diff(runs, append=len(row_idx))[is_unique[runs]]
    runs = runs[is_unique[runs]]
    start = (
        segments["start"].to_numpy()[row_idx[runs]]
        + runs
        - np.searchsorted(row_idx, row_idx[runs])
    )
    ranges = {
        "start": start.astype(np.int32),
        "end": (start + lengths).astype(np.int32),
    }
    return pa.record_batch(
        {name: segments[name].take(row_idx[runs]) for name in _TEXT_KEY} | ranges
    )


def _removed_ranges(
    ranges: np.ndarray, size: int, window: int
) -> list[tuple[int, int]]:
    """Compute the maximal byte ranges to remove, given a text's (kind, start, end) rows."""

    def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
        changes = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        return list(zip(changes[::2], changes[1::2]))

    masks = np.zeros((3, size), bool)
    for kind, start, end in ranges.tolist():
        masks[kind, start:end] = True
    for start, end in find_true_runs(masks[_COMPARED] & ~masks[_UNIQUE]):
        masks[_REPEAT, start : end - 1 + window] = True
    return find_true_runs(masks[_REPEAT])


def _remove_byte_ranges(
    contents: pa.Array, all_ranges: pa.Array, window: int
) -> pa.StructArray:
    all_removed, all_kept = [], []
    for content, ranges in zip(contents, all_ranges):
        text, removed = content.as_py(), []
        if ranges.is_valid:
            removed = _removed_ranges(
                ranges.values.to_numpy().reshape(-1, 3), len(text), window
            )
        bounds = [0, *[bound for span in removed for bound in span], len(text)]
        all_removed.append(removed)
        all_kept.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    columns = [pa.array(all_removed, ranges_type), pa.array(all_kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
