"""Helpers for processing Arrow batches within a single task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each key. The input must be sorted by `key_columns`."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_columns]
            for start, stop in pairwise([*find_run_starts(*columns), len(batch)]):
                yield [column[start] for column in columns], batch.slice(
                    start, stop - start
                )

    for _, group in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield (chunk for _, chunk in group)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_column` to about `batch_size` rows, never splitting a key."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            if last_run_start := find_run_starts(chunk[key_column].to_numpy())[-1]:
                yield pa.concat_batches([*pending, chunk.slice(0, last_run_start)])
                pending = []
            pending.append(chunk.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def pack_records(records: np.ndarray) -> pa.BinaryArray:
    """Pack NumPy records into a binary column, which Spark moves far faster than their fields."""
    buffers = [None, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(records.itemsize), len(records), buffers
    ).cast("binary")


def unpack_records(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        column.cast(pa.binary(dtype.itemsize)).buffers()[1], dtype, len(column)
    )
