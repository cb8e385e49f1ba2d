"""Graph algorithms over an edge list (`source`, `target`).

Intermediate results are checkpointed to shared storage. This truncates query plans, tolerates
executor loss and gives later joins accurate size statistics. Sums and minima are aggregated
map-side, so even a hub with a third of all edges shuffles only one row per task.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chaintill.functions.linking import LINK_BATCH_SIZE, local_leaders
from chaintill.storage import Scratch

_ENDPOINT_COLUMNS = ("source", "target")
# Number of PageRank iterations in one query plan between checkpoints.
_ITERATIONS_PER_WRITE = 4


def _propagate_along_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Send each node's attributes along its outgoing edges, returning the target as `node`."""
    joined = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    return joined.drop("source").withColumnRenamed("target", "node")


def _relabel_links(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a mapping table of (old, new) node IDs."""
    for col in _ENDPOINT_COLUMNS:
        edges = (
            edges.join(mapping.toDF(col, "new"), col)
            .drop(col)
            .withColumnRenamed("new", col)
        )
    return edges


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest source (`origin`) and distance in `hops`.

    Runs a multi-source breadth-first search, breaking ties by the smallest origin.
    Both joins use a sort-merge hint. Otherwise, Spark would broadcast the edges or all visited
    nodes, collecting them on the driver once per hop.
    """
    spark = edges.sparkSession
    levels = Scratch(spark, "levels")
    seeds = sources.select("node", lit(0).alias("hops"), F.col("node").alias("origin"))
    frontier = levels.keep(seeds.distinct())
    levels_reader = spark.read.schema(frontier.schema).option(
        "recursiveFileLookup", True
    )
    aggs = [(F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin")]
    with Scratch(spark, "links") as scratch:
        edges = scratch.keep(edges.filter("source != target").distinct())
        while True:
            visited = levels_reader.parquet(levels.path)
            neighbors = (
                _propagate_along_links(edges, frontier.hint("merge"))
                .groupBy("node")
                .agg(*aggs)
            )
            unvisited = neighbors.join(visited.hint("merge"), "node", "left_anti")
            frontier, metrics = levels.keep_measured(unvisited)
            if not metrics["count"]:
                return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, identified by a representative node.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration assigns random priorities and merges every node into the
    locally connected node with the lowest value, so the graph shrinks geometrically regardless
    of its diameter. Local connectivity covers all edges within one task, which avoids most
    iterations. The merges are then applied in reverse to resolve the final labels.
    """
    scratch = Scratch(edges.sparkSession, "components")
    node_type = dict(edges.dtypes)["source"]
    mappings = []
    for seed in count():
        undirected = edges.select(
            least(*_ENDPOINT_COLUMNS), greatest(*_ENDPOINT_COLUMNS)
        ).toDF(*_ENDPOINT_COLUMNS)
        edges, metrics = scratch.keep_measured(
            undirected.filter("source != target").distinct()
        )
        if not metrics["count"]:
            break
        hashed = edges.withColumns(
            {f"{col}_draw": xxhash64(lit(seed), col) for col in _ENDPOINT_COLUMNS}
        )
        candidates = hashed.coalesce(
            metrics["count"] // LINK_BATCH_SIZE + 1
        ).mapInArrow(
            local_leaders, f"node {node_type}, draw bigint, leader {node_type}"
        )
        leader = F.min(struct("draw", "leader"))["leader"]
        mappings.append(
            scratch.keep(candidates.groupBy("node").agg(leader.alias("component")))
        )
        edges = _relabel_links(edges, mappings[-1])

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        components = scratch.keep(joined.select("node", final_component))
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each connected `node`'s PageRank `score`, spreading dangling nodes' rank evenly.

    In each iteration, every node receives the same base score from teleportation and dangling
    nodes. A score is therefore a sum over walk lengths k: the weight of all length-k walks ending
    at the node, times the base score from k iterations earlier. Walk weights need no global
    aggregation between iterations and become sparser as walks terminate. The base scores are
    then derived from the total weight per length.
    """
    scratch = Scratch(edges.sparkSession, "rank")
    edges = scratch.keep(edges.filter("source != target").distinct())
    endpoints = edges.select(posexplode(array(*_ENDPOINT_COLUMNS)).alias("end", "name"))
    out_degrees = endpoints.groupBy("name").agg(
        count_if(F.col("end") == 0).alias("fanout")
    )
    # Numeric IDs join faster than addresses. Checkpoint them so task retries can't reassign them.
    indexed = out_degrees.withColumn("node", monotonically_increasing_id())
    nodes, metrics = scratch.keep_measured(indexed)
    weights = nodes.select("name", try_divide(lit(damping), "fanout")).toDF(
        "source", "share"
    )
    edges = scratch.keep(
        _relabel_links(edges.join(weights, "source"), nodes.select("name", "node"))
    )
    walks, totals = _compute_walk_weights(scratch, edges, nodes, iterations)

    # Latest iteration first. Each base score makes that iteration's scores sum to 1.
    base_scores = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base_score * total for base_score, total in zip(base_scores, totals)
        )
        base_scores.insert(0, (1 - propagated_mass) / max(metrics["count"], 1))
    score = F.sum(F.col("weight") * lit(base_scores)[F.col("length")]).alias("score")
    scores = walks.groupBy("node").agg(score)
    return scores.join(nodes, "node").select(F.col("name").alias("node"), "score")


def _compute_walk_weights(
    scratch: Scratch, edges: DataFrame, nodes: DataFrame, max_length: int
) -> tuple[DataFrame, list[float]]:
    """Return the walk `weight` per end node and `length`, and the total for each length from 1.

    A walk's weight is the product of its edges' `share` values.
    """
    walks = [nodes.select("node", lit(0).alias("length"), lit(1.0).alias("weight"))]
    step_aggs = [
        (F.max("length") + 1).alias("length"),
        F.sum(F.col("weight") * F.col("share")).alias("weight"),
    ]
    totals = []
    for start_length in range(0, max_length, _ITERATIONS_PER_WRITE):
        lengths = range(
            start_length + 1, min(start_length + _ITERATIONS_PER_WRITE, max_length) + 1
        )
        steps = [walks[-1].filter(F.col("length") == start_length)]
        for _ in lengths:
            steps.append(
                _propagate_along_links(edges, steps[-1]).groupBy("node").agg(*step_aggs)
            )
        sums = {
            f"length_{length}": F.sum(when(F.col("length") == length, F.col("weight")))
            for length in lengths
        }
        new_walks, metrics = scratch.keep_measured(
            reduce(DataFrame.union, steps[1:]), **sums
        )
        walks.append(new_walks)
        totals += [metrics[name] or 0.0 for name in sums]
    return reduce(DataFrame.union, walks), totals
