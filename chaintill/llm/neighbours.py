"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each row is indexed in one bucket per hash table, and each query probes the most promising buckets.
One shuffle co-locates them for exact reranking, and tasks emit only each query's top matches.
The probe count is tuned by measuring recall against an exact search on a sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    lit,
    posexplode_outer,
    row_number,
    size,
    xxhash64,
)

from chaintill.llm.batches import find_run_starts, iter_sorted_groups
from chaintill.llm.cross_polytope import CrossPolytopeHash
from chaintill.llm.frames import (
    ScratchSpace,
    find_skewed_keys,
    replicate_across_salts,
    salt_rows,
)
from chaintill.llm.vectors import (
    to_matrix,
    is_valid_vector,
    rescale_rows,
    normalize_rows,
)

_MATCHES = "query_id bigint, vec_id bigint, score double"
_CELL = ("table", "bucket", "part")
# Skewed buckets are salted into partitions of this many rows, with queries replicated to each.
_PART_ROWS = 1024
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 8192
_MATCHES_AT_ONCE = 500_000
# Maximum probes per hash table. Beyond this, the bucket size is increased instead.
_MOST_PROBES = 128
# A matrix product can have this much rounding error, so it is only used to shortlist candidates.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class SearchPlan:
    """LSH configuration, number of probes per hash table, and the measured recall."""

    hashing: CrossPolytopeHash
    probes: int
    recall: float


class _Points(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    plan: SearchPlan | None = None,
) -> DataFrame:
    """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id`, cosine `score`.

    - Rows and queries with a null id, or a null, zero or non-finite vector, are excluded. If no
      rows or no queries remain, the result is empty.
    - A query never matches its own id, and ties are broken by the smaller id.
    - A duplicate id counts once, with its best score.
    - Shorter vectors are zero-padded, and other columns are ignored.
    """
    columns = {"id_column": id_column, "vector_column": vector_column}
    plan = plan or plan_search(table, queries, k, **columns)
    lsh = plan.hashing
    scratch = ScratchSpace(table.sparkSession, "index")

    index = scratch.keep(_with_buckets(_filter_valid_vectors(table, **columns), lsh, 1))
    entries = _explode_buckets(index, 1)
    skewed_keys = scratch.keep(
        find_skewed_keys(entries, ["table", "bucket"], _PART_ROWS)
    )
    entries = salt_rows(entries, skewed_keys, "id")
    hashed_queries = _with_buckets(
        _filter_valid_vectors(queries, **columns), lsh, plan.probes
    )
    probes = replicate_across_salts(
        _explode_buckets(hashed_queries, plan.probes), skewed_keys
    )
    combined = entries.select(*_CELL, lit(False).alias("asks"), "id", "vector").union(
        probes.select(*_CELL, lit(True), "id", "vector")
    )
    sorted_rows = combined.repartition(*_CELL).sortWithinPartitions(*_CELL, "asks")
    matches = sorted_rows.mapInArrow(
        lambda batches: _merge_top_k(_search_cells(batches, lsh.width, k), k), _MATCHES
    )
    return _rank_matches(matches, k)


def plan_search(
    table: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    tables: int = 12,
    bucket_rows: int = 256,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchPlan:
    """Find the fewest probes that achieve `recall` on a sample of at most `sample_size` queries.

    Ground truth comes from an exact search in one full scan. Only the sample and its true
    neighbours are collected to the driver. Buckets start at about `bucket_rows` rows and grow if
    probing isn't enough, in the worst case until every row is a candidate.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    valid_rows, valid_queries = [
        _filter_valid_vectors(df, id_column, vector_column) for df in (table, queries)
    ]
    count, width = (
        valid_rows.union(valid_queries).agg(F.count("*"), F.max(size("vector"))).first()
    )
    width = width or 1
    sample = (
        valid_queries.orderBy(xxhash64(lit(seed), "id")).limit(sample_size).toArrow()
    )
    ground_truth = _exact_search(valid_rows, sample, width, k).withColumnRenamed(
        "vec_id", "id"
    )
    neighbours = (
        valid_rows.join(broadcast(ground_truth), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    if not len(neighbours):
        return SearchPlan(CrossPolytopeHash(width, 1, 1, seed), 2, 1.0)

    query_idx = pc.index_in(neighbours["query_id"], sample["id"]).to_numpy()
    query_vecs, neighbour_vecs = [
        normalize_rows(to_matrix(rows["vector"], width))
        for rows in (sample, neighbours)
    ]
    target_bits = math.floor(math.log2(count / bucket_rows))
    for bits in range(
        max(target_bits, CrossPolytopeHash.bits_per_polytope(width)), 0, -1
    ):
        lsh = CrossPolytopeHash(width, bits, tables, seed)
        hits = np.logical_or.reduce(
            [
                lsh.probes(query_vecs, table_idx, _MOST_PROBES)[query_idx]
                == lsh.buckets(neighbour_vecs, table_idx)[:, None]
                for table_idx in range(tables)
            ]
        )
        recall_by_probes = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_by_probes[-1] >= recall:
            break
    last_probe_idx = int(np.searchsorted(recall_by_probes, recall))
    return SearchPlan(lsh, last_probe_idx + 1, float(recall_by_probes[last_probe_idx]))


def _filter_valid_vectors(
    table: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = table.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    return rows.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


def _with_buckets(df: DataFrame, lsh: CrossPolytopeHash, num_probes: int) -> DataFrame:
    """Add `buckets`: each vector's top `num_probes` buckets per table, concatenated in table order."""

    def hash_vectors(unit_vecs: np.ndarray, table: int) -> np.ndarray:
        if num_probes == 1:
            return lsh.buckets(unit_vecs, table)[:, None]
        return lsh.probes(unit_vecs, table, num_probes)

    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        unit_vecs = normalize_rows(to_matrix(vectors, lsh.width))
        chunks = np.split(
            unit_vecs, range(_QUERIES_AT_ONCE, len(unit_vecs), _QUERIES_AT_ONCE)
        )
        bucket_ids = np.block(
            [[hash_vectors(chunk, n) for n in range(lsh.tables)] for chunk in chunks]
        )
        offsets = np.arange(len(unit_vecs) + 1, dtype=np.int32) * bucket_ids.shape[1]
        return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

    return df.withColumn("buckets", compute_buckets("vector"))


def _explode_buckets(df: DataFrame, num_probes: int) -> DataFrame:
    exploded = df.select(
        "id", "vector", posexplode_outer("buckets").alias("place", "bucket")
    )
    return exploded.withColumn("table", floor(col("place") / num_probes))


def _exact_search(df: DataFrame, sample: pa.Table, width: int, k: int) -> DataFrame:
    """Find the exact `k` nearest neighbours for one batch of queries by brute force."""
    queries = _to_points(sample, width)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(
            (_rerank(queries, _to_points(batch, width), k) for batch in batches), k
        )

    return _rank_matches(df.mapInArrow(search_partition, _MATCHES), k)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _to_points(rows: pa.RecordBatch | pa.Table, width: int) -> _Points:
    matrix = rescale_rows(to_matrix(rows["vector"], width))
    return _Points(
        rows["id"].to_numpy(), matrix, np.sqrt((matrix * matrix).sum(axis=1))
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[tuple]:
    """Buffer each bucket partition's index rows, which sort first, then score its queries in batches."""
    for cell in iter_sorted_groups(batches, _CELL):
        index_batches, candidates = [], None
        for batch in cell:
            first_query = batch["asks"].false_count
            if first_query:
                index_batches.append(batch.slice(0, first_query))
            for start in range(
                first_query, len(batch) if index_batches else 0, _QUERIES_AT_ONCE
            ):
                candidates = candidates or _to_points(
                    pa.concat_batches(index_batches), width
                )
                yield _rerank(
                    _to_points(batch.slice(start, _QUERIES_AT_ONCE), width),
                    candidates,
                    k,
                )


def _rerank(queries: _Points, candidates: _Points, k: int) -> tuple:
    """Return query ids, row ids and cosine scores for each query's top `k` candidates, plus ties.

    Final scores are computed per pair, so a pair's score is bit-identical in every batch.
    """
    approx_scores = (
        queries.matrix
        @ candidates.matrix.T
        / np.outer(queries.lengths, candidates.lengths)
    )
    eligible = queries.ids[:, None] != candidates.ids
    limit = k + len(candidates.ids) - len(np.unique(candidates.ids))
    if len(candidates.ids) > limit:
        approx_scores[~eligible] = -np.inf
        eligible &= (
            approx_scores
            >= np.partition(approx_scores, -limit, axis=1)[:, [-limit]] - _ROUNDING
        )
    query_idx, candidate_idx = np.nonzero(eligible)
    dot_products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
        pairs = slice(start, start + _PAIRS_AT_ONCE)
        dot_products[pairs] = (
            queries.matrix[query_idx[pairs]] * candidates.matrix[candidate_idx[pairs]]
        ).sum(1)
    scores = dot_products / (
        queries.lengths[query_idx] * candidates.lengths[candidate_idx]
    )
    return queries.ids[query_idx], candidates.ids[candidate_idx], scores


def _merge_top_k(matches: Iterable[tuple], k: int) -> Iterator[pa.RecordBatch]:
    """Reduce a task's buffered matches to the top `k` per query before the shuffle."""
    buffer, count = [], 0
    for match in matches:
        buffer.append(match)
        count += len(match[0])
        if count >= _MATCHES_AT_ONCE:
            yield _top_k_per_query(buffer, k)
            buffer, count = [], 0
    if count:
        yield _top_k_per_query(buffer, k)


def _top_k_per_query(matches: list[tuple], k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*matches))
    pair_order = np.lexsort((-scores, vec_ids, query_ids))
    unique_idx = pair_order[find_run_starts(query_ids[pair_order], vec_ids[pair_order])]
    ranked_idx = unique_idx[np.lexsort((-scores[unique_idx], query_ids[unique_idx]))]
    rank = np.arange(len(ranked_idx)) - np.searchsorted(
        query_ids[ranked_idx], query_ids[ranked_idx]
    )
    top_idx = ranked_idx[rank < k]
    return pa.record_batch(
        [query_ids[top_idx], vec_ids[top_idx], scores[top_idx]],
        ["query_id", "vec_id", "score"],
    )
