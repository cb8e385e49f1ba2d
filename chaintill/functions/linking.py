"""Connected components over the edges within a single partition."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum edges buffered per task, assuming Spark's default of 10,000 rows per Arrow batch.
LINK_BATCH_SIZE = 1_000_000
_MAX_BUFFERED_BATCHES = LINK_BATCH_SIZE // 10_000


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node id in their connected component."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each `node` with its local component's `leader`, the node with the lowest `draw`."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints, priorities = [
            pa.concat_arrays([batch[name] for name in names for batch in chunk])
            for names in (("source", "target"), ("source_draw", "target_draw"))
        ]
        sort_order = np.argsort(priorities.to_numpy())
        # Dictionary-encoding the sorted endpoints assigns node ids in priority (`draw`) order.
        encoded = endpoints.take(sort_order).dictionary_encode()
        nodes = encoded.dictionary
        node_ids = np.empty_like(sort_order)
        node_ids[sort_order] = encoded.indices.to_numpy()
        node_priorities = np.empty(len(nodes), np.int64)
        node_priorities[node_ids] = priorities.to_numpy()
        leader_ids = label_components(*np.split(node_ids, 2), len(nodes))
        columns = [nodes, node_priorities[leader_ids], nodes.take(leader_ids)]
        yield pa.record_batch(columns, ["node", "draw", "leader"])
