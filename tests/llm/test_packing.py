"""Tests for tokenization and sequence packing, including a lossless round trip."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chaintill.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from chaintill.llm.queries import default_tokenizer_file
from chaintill.llm.tokenizing import Encoder, load_vocabulary
from tests.builders import table, values
from tests.llm.corpora import generate_prose

SCHEMA = "doc_id bigint, text string, piece string"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    rng = random.Random(14)
    vocabulary = load_vocabulary(spark, path)
    tokenizer = Tokenizer.from_file(path)
    chars = [
        chr(code_point) for code_point in (*range(0x3100), *range(0x1D000, 0x1FB00))
    ]
    edge_cases = [
        *" \t\n\r\x0b\x1c\x85\xa0\u180e\u2028\u3000",
        "'s",
        "'LL",
        "a",
        "1",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(chars, k=2) + rng.choices(edge_cases, k=4)) * 2
        for _ in range(3000)
    ]
    texts += ["", generate_prose(rng, 25_000), " " * 140_000 + "x"]
    encoder = Encoder(vocabulary)
    assert (vocabulary.ranks is not None) == name.startswith("byte")
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_bitset_packing_matches_naive_best_fit():
    sequences, capacities = OpenSequences(100, limit=5), []
    for length in random.Random(15).choices(range(1, 101), k=3000):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=100
        )
        assert sequences.place(length)[1] == 100 - best_fit
        if best_fit < 100:
            capacities.remove(best_fit)
        capacities = sorted(filter(None, [*capacities, best_fit - length]))[-5:]
        assert sequences.open == len(capacities)


def test_packing_round_trips_documents_with_high_utilization(spark):
    rng = random.Random(16)
    path = default_tokenizer_file()
    texts = [None, "", " a" * 127, " a" * 128, generate_prose(rng, 5000)]
    texts += [
        generate_prose(rng, rng.randint(0, 70))[: rng.randint(1, 500)]
        for _ in range(900)
    ]
    chunks_df = tokenize_and_chunk(table(spark, SCHEMA, enumerate(texts)), path, 128)

    packed_df = pack_pieces(chunks_df, 128, open_limit=100)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(restored[chunk.doc_id])
        assert chunk.piece == 0 or chunk.length == 128
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        restored[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert list(restored.values()) == encoded
    assert max(sum(row.lengths) for row in sequences.values()) <= 128
    assert len(sequences) <= 1.03 * sum(map(len, encoded)) / 128
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(length, "own", "old") for length in (None, 0, 11, 5, 5)]
    packed_df = pack_pieces(
        table(spark, "length int, wave string, offset string", rows), 10
    )
    assert values(packed_df) == [
        (None, "own", None, None),
        (0, "own", None, None),
        (5, "own", 0, 0),
        (5, "own", 0, 5),
        (11, "own", None, None),
    ]


def test_handles_null_doc_ids_and_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        table(spark, SCHEMA, [(None, None)] * 2), default_tokenizer_file()
    )
    assert values(chunks_df) == [(None, 0, 0, 1, bytes(4))] * 2
    assert pack_pieces(chunks_df.limit(0)).collect() == []
