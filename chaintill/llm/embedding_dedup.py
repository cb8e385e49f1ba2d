"""Detect near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through their group's centroid. Vectors
close to the plane spill into both children, so similar pairs are rarely separated. A node's plane
is derived from its path and the seed, so no tree is stored and tasks route vectors independently.

Such planes cannot split a dense cluster around the centroid without separating many of its pairs.
Those vectors, the group's core, therefore bypass the trees. They form a single leaf, together with
every vector close enough to match one of them.

Vectors are compared only within leaves, and pairs are never shuffled. Each leaf emits a link count
and one connected representative per member, and these are merged into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    hypot,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from chaintill.functions.linking import label_components
from chaintill.llm.batches import splitmix64_finalize
from chaintill.llm.frames import (
    AliasedTable,
    ScratchSpace,
    find_skewed_keys,
    explode_salts,
    salt_rows,
)
from chaintill.llm.vectors import to_matrix, is_valid_vector, normalize_rows
from chaintill.operators.graph import connected_components

# A node picks its hyperplane from this many random directions.
_DIRECTIONS = 1024
_ROUTING_BATCH_SIZE = 1024
_TILE_KEY = ("group", "leaf", "low", "high")
# Core radius, in spill margins. A vector outside it spills at about one split in six, or fewer.
_CORE_MARGINS = 5
_CORE_LEAF = np.iinfo(np.int64).min
# Upper bound on the floating-point error of a computed angle.
_ANGLE_SLACK = 1e-6


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill-tree forest.

    `spill` is the margin on each side of a plane, as a fraction of the maximum distance between
    linked vectors. At 0.5, about 1 split in 75 separates a pair with cosine similarity 0.98, and up
    to twice as many near the core. A pair is missed only if every tree separates it. A leaf with
    more than `tile_size` vectors, such as a dense cluster of near-duplicates, is still compared
    exhaustively, in tiles distributed across tasks.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.5
    tile_size: int = 512
    seed: int = 0


def near_duplicate_vectors(
    table: DataFrame,
    threshold: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicate vectors, adding `n_links`, `component_id` and `kept` to every row.

    Two rows in a group are linked if they share a leaf and their double-precision cosine similarity
    is at least `threshold`. `component_id` is the smallest id in the connected component, and the
    row with that id is marked `kept`.

    - Rows with a null group, or a null, zero or non-finite vector, are never linked.
    - Identical vectors are always linked, and each duplicate row counts as a separate vector.
    - Shorter vectors are zero-padded.
    - A row with a null id is linked as usual, but never supplies a component id and is never kept.
    - Other columns pass through, unless an added column has the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    aliased = AliasedTable(table)
    vector = aliased[vector_column]
    group = aliased[group_column] if group_column else lit(0)
    content_hash = struct(*[xxhash64(lit(salt), group, vector) for salt in range(2)])
    hashed_df = aliased.rows.withColumn(
        "content", when(is_valid_vector(vector) & group.isNotNull(), content_hash)
    )
    distinct_df = (
        hashed_df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            first(xxhash64(group)).alias("group"),
            first(vector).alias("vector"),
            count("*").alias("copies"),
            F.min(aliased[id_column]).alias("first_id"),
        )
    )
    clusters_df = _cluster_distinct_vectors(distinct_df, threshold, forest)
    component_id = coalesce("component_id", aliased[id_column])
    result_df = hashed_df.join(clusters_df, "content", "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": coalesce(aliased[id_column] == component_id, lit(False)),
        }
    )
    return aliased.restore(result_df, "n_links", "component_id", "kept")


def _cluster_distinct_vectors(
    df: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct `content` hash."""
    spark = df.sparkSession
    with ScratchSpace(spark, "forest") as scratch:
        with_ids_df = df.withColumn("node", monotonically_increasing_id())
        nodes_df, metrics = scratch.keep_measured(
            with_ids_df, width=F.max(size("vector"))
        )
        width = metrics["width"] or 1
        routed_df = scratch.keep(_assign_leaves(nodes_df, width, threshold, forest))
        edges_df = scratch.keep(
            _explode_tiles(routed_df, forest.tile_size)
            .groupBy(*_TILE_KEY)
            .applyInArrow(
                lambda tile: _compare_tile(tile, width, threshold),
                "node bigint, links bigint, leader bigint",
            )
        )
        components_df = connected_components(
            edges_df.select("node", "leader").toDF("source", "target")
        )
        linked_df = (
            nodes_df.join(
                edges_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .select(
                "content",
                "first_id",
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("component", "node").alias("component"),
            )
        )
        min_ids_df = linked_df.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        result_df = linked_df.join(min_ids_df.hint("rebalance"), "component")
        return ScratchSpace(spark, "links").keep(
            result_df.select("content", "n_links", "component_id")
        )


def _compute_centroids(df: DataFrame) -> DataFrame:
    """Compute the size (`members`) and mean unit vector (`centre`) of each `group`."""
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    exploded_df = df.withColumn("length", norm).select(
        "group", "length", posexplode("vector").alias("axis", "value")
    )
    means_df = exploded_df.groupBy("group", "axis").agg(
        avg(col("value") / col("length")).alias("mean"), count("*").alias("members")
    )
    centroid = array_sort(collect_list(struct("axis", "mean")))["mean"]
    return means_df.groupBy("group").agg(
        centroid.alias("centre"), F.max("members").alias("members")
    )


def _assign_leaves(
    df: DataFrame, width: int, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Add the `leaves` that each vector is routed to. Tree depth scales with group size."""
    margin = forest.spill * math.sqrt(2 - 2 * threshold)
    # Because of spilling, each child holds slightly more than half of its parent's vectors.
    shrink_factor = max(2 / (1 + math.erf(margin / math.sqrt(2))), 1.5)
    tree_depth = ceil(log(shrink_factor, col("members") / forest.leaf_size))

    @arrow_udf("array<bigint>")
    def find_leaves(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        planes = np.random.default_rng(forest.seed).standard_normal(
            (_DIRECTIONS, width)
        )
        for vectors, centroids, depths in batches:
            normalized = normalize_rows(to_matrix(vectors, width))
            centroids = to_matrix(centroids, width)
            in_core, near_core = _compute_core_masks(
                normalized, centroids, threshold, margin
            )
            columns = (
                normalized - centroids,
                np.where(in_core, 0, depths.to_numpy()),
                near_core,
            )
            split_offsets = range(
                _ROUTING_BATCH_SIZE, len(normalized), _ROUTING_BATCH_SIZE
            )
            chunks = zip(*[np.split(column, split_offsets) for column in columns])
            yield pa.concat_arrays(
                [_traverse_trees(*chunk, planes, margin, forest) for chunk in chunks]
            )

    leaf_ids = find_leaves("vector", "centre", greatest(tree_depth, lit(1))).alias(
        "leaves"
    )
    with_centroids_df = df.join(_compute_centroids(df).hint("rebalance"), "group")
    return with_centroids_df.select("node", "group", "vector", "copies", leaf_ids)


def _compute_core_masks(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the vectors in their group's core and for those that could link to one.

    The core is a cone around the centroid's direction, so a linked vector lies outside it by at
    most acos(`threshold`). If the margin is too wide for any split, the core is the whole group.
    """
    radius = _CORE_MARGINS * margin
    half_angle = math.asin(radius) if radius < 1 else math.inf
    norms = np.linalg.norm(centroids, axis=1)
    cosines = np.einsum("ij,ij->i", unit_vectors, centroids) / np.where(
        norms > 0, norms, 1
    )
    angles = np.arccos(cosines.clip(-1, 1))
    return (
        angles < half_angle,
        angles < half_angle + math.acos(threshold) + _ANGLE_SLACK,
    )


def _traverse_trees(
    points: np.ndarray,
    depths: np.ndarray,
    near_core: np.ndarray,
    planes: np.ndarray,
    margin: float,
    forest: ForestConfig,
) -> pa.ListArray:
    """Route points with a nonzero depth through all trees and return each point's leaf ids."""
    point_idx = np.repeat(np.flatnonzero(depths), forest.trees)
    roots = np.random.default_rng(forest.seed).integers(
        1 << 63, size=forest.trees, dtype=np.uint64
    )
    path = np.tile(roots, np.count_nonzero(depths))
    for level in range(depths.max(initial=0)):
        is_active = depths[point_idx] > level
        projection = np.einsum(
            "ij,ij->i", points[point_idx], planes[path % np.uint64(len(planes))]
        )
        should_spill = is_active & (np.abs(projection) < margin)
        parent = np.repeat(np.arange(len(point_idx)), 1 + should_spill)
        is_second_child = np.r_[False, parent[1:] == parent[:-1]]
        side = ((projection[parent] > 0) ^ is_second_child).astype(np.uint64)
        path = np.where(
            is_active[parent], splitmix64_finalize(path[parent] + side), path[parent]
        )
        point_idx = point_idx[parent]
    offsets = np.searchsorted(point_idx, np.arange(len(points) + 1))
    leaf_ids = np.insert(path.view(np.int64), offsets[:-1][near_core], _CORE_LEAF)
    offsets[1:] += near_core.cumsum()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), leaf_ids)


def _explode_tiles(routed_df: DataFrame, tile_size: int) -> DataFrame:
    """Emit one row per vector and tile. A tile covers one or two salt buckets of a leaf."""
    members_df = routed_df.withColumn("leaf", explode("leaves"))
    skewed_df = find_skewed_keys(members_df, ["group", "leaf"], tile_size)
    replicated_df = salt_rows(members_df, skewed_df, "node").withColumn(
        "other", explode_salts()
    )
    tile_columns = {"low": least("part", "other"), "high": greatest("part", "other")}
    return replicated_df.withColumns(tile_columns).drop("parts", "other")


def _compare_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return each linked vector's link count (including duplicates) and representative node."""
    unit_vectors = normalize_rows(to_matrix(tile["vector"], width))
    matches = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if tile["low"][0] != tile["high"][0]:
        salts = tile["part"].to_numpy()
        matches &= salts[:, None] != salts
    matches |= matches.T
    idx = np.flatnonzero(matches.any(axis=1))
    leaf_id = tile["leaf"][0].as_py()
    tile = tile.take(idx)
    matches = matches[np.ix_(idx, idx)] & ~_shares_lower_leaf(
        tile["leaves"].combine_chunks(), leaf_id
    )
    nodes = tile["node"].to_numpy()
    links = matches @ tile["copies"].to_numpy()
    representatives = nodes[label_components(*np.nonzero(np.triu(matches)), len(nodes))]
    return pa.table({"node": nodes, "links": links, "leader": representatives}).filter(
        links > 0
    )


def _shares_lower_leaf(leaves: pa.ListArray, leaf_id: int) -> np.ndarray:
    """Flag pairs that share a leaf with a lower id. A pair is counted only in its lowest leaf."""
    leaf_ids = leaves.flatten().to_numpy()
    is_lower = leaf_ids < leaf_id
    row_idx = pc.list_parent_indices(leaves).to_numpy()[is_lower]
    distinct_ids, column_idx = np.unique(leaf_ids[is_lower], return_inverse=True)
    membership = np.zeros((len(leaves), len(distinct_ids)), bool)
    membership[row_idx, column_idx] = True
    shared = membership[:, membership.sum(axis=0) > 1].astype(np.float32)
    return shared @ shared.T > 0
