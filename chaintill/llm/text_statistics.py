"""Language-agnostic text quality statistics, computed over batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintill.llm.batches import find_run_starts
from chaintill.llm.words import Tokens, iter_text_chunks, encode_tokens, window_hashes

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# Trailing characters used to compute the word-ending ratios.
_END_PUNCTUATION = {"stop": ".?。", "comma": ",;:", "exclamation": "!"}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per full text, in `statistic_names` order. Nulls count as empty."""
    rows = [
        np.column_stack(list(_compute_statistics(chunk).values()))
        for chunk in iter_text_chunks(texts)
    ]
    return np.vstack(rows or [np.empty((0, len(statistic_names())))]).astype(np.float32)


def statistic_names() -> list[str]:
    return list(_compute_statistics(pa.array([""])))


class _TokenAggregator:
    """Computes per-text token averages and repetition ratios. Texts without tokens get 0."""

    def __init__(self, tokens: Tokens, num_texts: int):
        self.tokens, self.texts = tokens, num_texts
        self.count = np.bincount(tokens.owner, minlength=num_texts)
        self._divisor = np.maximum(self.count, 1)

    def mean(self, vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[self.tokens.code]
        return np.bincount(self.tokens.owner, values, self.texts) / self._divisor

    def endings(self) -> dict[str, np.ndarray]:
        last_chars = pc.utf8_slice_codeunits(self.tokens.vocabulary, -1)
        punctuation = {
            name: pa.array(list(chars)) for name, chars in _END_PUNCTUATION.items()
        }
        return {
            name: self.mean(pc.is_in(last_chars, chars))
            for name, chars in punctuation.items()
        }

    def repetition(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the duplicate and most frequent n-gram ratios for n-grams of `width` tokens."""
        hashes = window_hashes(self.tokens.code.astype(np.uint64) + np.uint64(1), width)
        text_indices = self.tokens.owner[: len(hashes)]
        keys = text_indices << 32 | (hashes >> np.uint64(32)).view(np.int64)
        keys = np.sort(keys[text_indices == self.tokens.owner[width - 1 :]])
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        run_text_indices = keys[run_starts] >> 32
        max_counts = np.zeros(self.texts, np.int64)
        np.maximum.at(max_counts, run_text_indices, counts)
        return (
            np.bincount(run_text_indices, counts - 1, self.texts) / self._divisor,
            max_counts / self._divisor,
        )


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.zeros((len(texts), len(_BYTE_CLASSES) + 1))
    for row, text in zip(counts, texts.cast(pa.binary()).to_pylist()):
        classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
        row[:] = np.bincount(classes, minlength=len(row))
    num_bytes = counts.sum(axis=1)
    return {"bytes": num_bytes} | dict(
        zip(_BYTE_CLASSES, counts.T / np.maximum(num_bytes, 1))
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TokenAggregator(
        encode_tokens(pc.ascii_split_whitespace(texts)), len(texts)
    )
    lines = _TokenAggregator(encode_tokens(pc.split_pattern(texts, "\n")), len(texts))
    vocabulary = words.tokens.vocabulary
    lengths = pc.utf8_length(vocabulary)
    stats = _byte_class_ratios(texts) | {
        "words": words.count,
        "word_length": words.mean(lengths),
        "short_words": words.mean(pc.less_equal(lengths, 3)),
        "long_words": words.mean(pc.greater_equal(lengths, 20)),
        "plain_words": words.mean(pc.utf8_is_alpha(vocabulary)),
        "words_in_capitals": words.mean(pc.utf8_is_upper(vocabulary)),
        "capitalised_words": words.mean(pc.utf8_is_title(vocabulary)),
        "lines": lines.count,
        "words_per_line": words.count / np.maximum(lines.count, 1),
    }
    stats |= {
        f"words_ending_in_{name}": ratio for name, ratio in words.endings().items()
    }
    ngram_specs = {
        "word": (words, 1),
        "pair": (words, 2),
        "phrase": (words, 5),
        "line": (lines, 1),
    }
    for name, (aggregator, width) in ngram_specs.items():
        stats[f"repeated_{name}s"], stats[f"commonest_{name}"] = aggregator.repetition(
            width
        )
    return stats
