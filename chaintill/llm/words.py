"""Word tokenization and shingling for batches of texts.

Words are delimited by ASCII whitespace. Null texts are treated as empty.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chaintill.llm.batches import find_run_starts, splitmix64_finalize

# Small enough for the working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 20


class Tokens(NamedTuple):
    """Non-empty tokens, each with a source text index (`owner`) and a vocabulary index (`code`)."""

    owner: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about 1 MB, without splitting any text."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    for start, stop in pairwise(
        [*find_run_starts(end_offsets // _CHUNK_BYTES), len(texts)]
    ):
        yield texts.slice(start, stop - start)


def encode_tokens(split_texts: pa.ListArray) -> Tokens:
    tokens = split_texts.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(split_texts).filter(non_empty).to_numpy()
    return Tokens(text_indices, encoded.indices.to_numpy(), encoded.dictionary)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined = splitmix64_finalize(combined + hashes[offset : offset + num_windows])
    return combined


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct, ASCII-lowercased `width`-word shingles as sorted 64-bit hashes.

    A text with fewer than `width` words forms a single shingle. A text without words has none.
    """
    for chunk in iter_text_chunks(texts):
        words = encode_tokens(pc.ascii_split_whitespace(pc.ascii_lower(chunk)))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.code
        ]
        shingles = window_hashes(hashes, width)
        for start, stop in pairwise(
            np.searchsorted(words.owner, np.arange(len(chunk) + 1))
        ):
            if stop - start >= width:
                text_shingles = shingles[start : stop - width + 1]
            else:
                text_shingles = window_hashes(hashes[start:stop], max(stop - start, 1))
            sorted_shingles = np.sort(text_shingles.view(np.int64))
            yield sorted_shingles[find_run_starts(sorted_shingles)]
