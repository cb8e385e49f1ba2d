"""Product co-occurrence counts over Arrow batches of baskets (lists of distinct product ids)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches are split in half recursively until their matrices have at most this many cells.
_MAX_CELLS = 4_000_000


def _to_basket_matrix(baskets: pa.ListArray, products: np.ndarray) -> np.ndarray:
    """Build a multi-hot basket-by-product matrix. `products` must be sorted."""
    matrix = np.zeros((len(baskets), len(products)))
    row_indices = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    product_ids = baskets.flatten().to_numpy()
    is_known = np.isin(product_ids, products)
    matrix[row_indices[is_known], np.searchsorted(products, product_ids[is_known])] = 1
    return matrix


def count_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the baskets that contain each product pair.

    A product paired with itself gives the basket count for that product.
    """
    for batch in batches:
        baskets = batch["basket"]
        products = np.unique(baskets.flatten().to_numpy())
        if (
            len(baskets) > 1
            and len(products) * max(len(products), len(baskets)) > _MAX_CELLS
        ):
            midpoint = len(baskets) // 2
            yield from count_together([batch.slice(0, midpoint), batch.slice(midpoint)])
            continue
        matrix = _to_basket_matrix(baskets, products)
        counts = np.triu(matrix.T @ matrix).astype(np.int64)
        indices_a, indices_b = np.nonzero(counts)
        yield pa.record_batch(
            [products[indices_a], products[indices_b], counts[indices_a, indices_b]],
            ["product_a", "product_b", "baskets"],
        )
