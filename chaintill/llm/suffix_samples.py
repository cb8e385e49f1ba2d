"""Sample a subset of a text's suffixes that covers all of its windows.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position in its
first quarter where the 8-byte n-gram with the highest hash starts. The anchor depends only on the
window's content, so identical windows have the same anchor offset, and adjacent windows usually
share an anchor. Only suffixes that start at anchors, about 1 in 50, need to be sorted.

A suffix is represented as a chain of *symbols*: overlapping fixed-width substrings, each starting
at an anchor. A symbol is wide enough to determine where the next one starts, so the chains of two
suffixes match for as long as their bytes match.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from chaintill.llm.batches import find_run_starts

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# A sampled suffix: [`start`, `end`) is the prefix being ranked, and the chain continues at `next`.
# It anchors `windows` windows, the first of which starts `lead` bytes before it.
# Its first 2^`depth` symbols (its *core*) fit inside any window that it could anchor.
SUFFIX_DTYPE = np.dtype(
    [(name, "<i4") for name in ("start", "end", "next", "lead", "windows", "depth")]
)


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes to detect duplicate substrings of `window` bytes."""

    window: int

    def __post_init__(self):
        if self.window < 2 * _GRAM_BYTES:
            raise ValueError(
                f"The shortest repeat must have at least {2 * _GRAM_BYTES} bytes"
            )

    @property
    def stride(self) -> int:
        """The number of candidate anchor positions per window."""
        return self.window // 4

    @property
    def symbol_width(self) -> int:
        return self.stride + _GRAM_BYTES

    def sample(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return sampled suffixes and their symbol hashes. `text` must span at least one window."""
        anchors = self._anchor_of_each_place(text)
        run_starts = find_run_starts(anchors)
        run_ends = np.minimum(
            np.append(run_starts[1:], len(anchors)), len(text) - self.window + 1
        )
        in_bounds = anchors[run_starts] + self.symbol_width <= len(text)
        run_starts = run_starts[in_bounds]
        run_ends = run_ends[in_bounds]
        starts = anchors[run_starts]
        next_starts = anchors[starts + 1]
        width = self.symbol_width
        symbol_hashes = [
            xxhash.xxh3_64_intdigest(text[pos : pos + width]) for pos in starts.tolist()
        ]
        window_counts = np.maximum(run_ends - run_starts, 0)
        depths = self._core_depths(starts, next_starts)
        fields = [
            starts,
            starts + width,
            next_starts,
            starts - run_starts,
            window_counts,
            depths,
        ]
        suffixes = np.stack(fields, axis=1, dtype="<i4").view(SUFFIX_DTYPE).ravel()
        return suffixes, np.array(symbol_hashes, np.uint64).view(np.int64)

    def _anchor_of_each_place(self, text: bytes) -> np.ndarray:
        """Return the sliding argmax over `stride` n-gram hashes, taking the rightmost on ties."""
        ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
        max_keys = (ngrams * _HASH_MULTIPLIER & ~_POSITION_MASK) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        span = 1
        while span < self.stride:
            step = min(span, self.stride - span)
            max_keys = np.maximum(max_keys[:-step], max_keys[step:])
            span += step
        return (max_keys & _POSITION_MASK).view(np.int64)

    def _core_depths(self, starts: np.ndarray, next_starts: np.ndarray) -> np.ndarray:
        """Count how many times each anchor's chain can double before it could overrun a window."""
        limits = starts + self.window - self.stride + 1
        # Append a sentinel for symbols truncated by the end of the text.
        ends = np.append(starts + self.symbol_width, np.iinfo(np.int64).max)
        jump_table = np.append(np.searchsorted(starts, next_starts), len(starts))
        depths = np.zeros(len(starts), np.int64)
        while (fits := (ends := ends[jump_table])[:-1] <= limits).any():
            depths += fits
            jump_table = jump_table[jump_table]
        return depths
