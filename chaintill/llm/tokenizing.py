"""Encode texts to the same token IDs that the `tokenizers` library produces for a tokenizer file.

A plain byte-level BPE is also loaded into `tiktoken`, which is about five times as fast. This fast
path is used only for texts on which both libraries are known to produce identical IDs.
"""

import json
import os
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chaintill import storage

# Pre-tokenization pattern that a byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space between two visible ASCII characters always begins a new token.
_CHUNK_BOUNDARY = re.compile(r"(?<=[!-~]) (?=[!-~])")
_NON_LATIN = re.compile(r"[^\x00-\u024f]")
_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, plus its merge `ranks` if it is a plain byte-level BPE."""

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: tuple[str, ...]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a tokenizer file from any file system. A path without a scheme is local."""
    definition = storage.read_text(
        spark, path if ":" in path else f"file:{os.path.abspath(path)}"
    )
    if not definition:
        raise FileNotFoundError(path)
    config = json.loads(definition)
    added_tokens = tuple(token["content"] for token in config["added_tokens"])
    return Vocabulary(definition, _byte_ranks(config, added_tokens), added_tokens)


def _byte_ranks(config: dict, added_tokens: tuple[str, ...]) -> dict[bytes, int] | None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config.get(name) for name in ("normalizer", "truncation", "padding")
    ]
    unsupported_options += [
        model.get(name) for name in ("dropout", "continuing_subword_prefix")
    ]
    unsupported_options += [
        model.get("end_of_word_suffix"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None
    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = dict(enumerate(non_printable, 256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return ranks if len(ranks) == 256 + len(merge_ids) else None


class Encoder:
    """Encodes texts one at a time, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._general = None
        self._quick = None
        if vocabulary.ranks:
            self._quick = tiktoken.Encoding(
                "bytes",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=vocabulary.ranks,
                special_tokens={},
            )

    def encode(self, text: str) -> np.ndarray:
        if self._quick is None or any(
            token in text for token in self._vocabulary.added_tokens
        ):
            return self._encode_generally(text)
        chunks, start = [], 0
        while boundary := _CHUNK_BOUNDARY.search(text, start + _CHUNK_CHARS):
            chunks.append(text[start : boundary.start()])
            start = boundary.start()
        return np.concatenate(
            [self._encode_part(chunk) for chunk in (*chunks, text[start:])]
        )

    def _encode_part(self, text: str) -> np.ndarray:
        # The two libraries may classify newer Unicode characters differently, and a very long run
        # of one character class overflows the stack of tiktoken's regex engine.
        non_latin_chars = set() if text.isascii() else set(_NON_LATIN.findall(text))
        if len(text) > 2 * _CHUNK_CHARS or not all(
            map(_has_stable_unicode_class, non_latin_chars)
        ):
            return self._encode_generally(text)
        return self._quick.encode_to_numpy(text, disallowed_special=())

    def _encode_generally(self, text: str) -> np.ndarray:
        self._general = self._general or Tokenizer.from_str(self._vocabulary.definition)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _has_stable_unicode_class(character: str) -> bool:
    """Check that the character's class (letter, number or neither) is unchanged since Unicode 3.2."""
    current = unicodedata.category(character)
    legacy = unicodedata.ucd_3_2_0.category(character)
    return current != "Cn" and (
        current[0] == legacy[0] or not {current[0], legacy[0]} & set("LNZ")
    )
