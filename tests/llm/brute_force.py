"""Brute-force reference implementations of the corpus operators."""

from collections import Counter
from itertools import combinations

import numpy as np


def brute_force_suffix_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    contents = [(text or "").encode() for text in texts]
    window_starts = [range(len(content) - window + 1) for content in contents]
    window_counts = Counter(
        text[i : i + window]
        for text, starts in zip(contents, window_starts)
        for i in starts
    )
    results = []
    for text, starts in zip(contents, window_starts):
        removed = []
        for i in starts:
            if window_counts[text[i : i + window]] > 1:
                start = removed.pop()[0] if removed and removed[-1][1] >= i else i
                removed.append((start, i + window))
        removed_offsets = {i for start, end in removed for i in range(start, end)}
        results.append(
            (
                removed,
                bytes(byte for i, byte in enumerate(text) if i not in removed_offsets),
            )
        )
    return results


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return normalized @ normalized.T


def find_connected_components(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
