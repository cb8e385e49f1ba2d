"""Tests for temperature-based source mixing."""

import math
import random
from collections import Counter

import pytest

from chaintill.llm.mixing import MixTarget, mix_sources, temperature_weights, word_count
from tests.builders import listed, table, values

SCHEMA = "doc_id bigint, source string, n_tokens bigint, block int, epoch string"
TOKENS = {"web": 900_000, "books": 90_000, "code": 10_000, "none": 0}


def collect_weights(spark, target: MixTarget) -> list:
    sources_df = table(spark, "source string, tokens bigint", TOKENS.items())
    return temperature_weights(sources_df, target).collect()


def test_bisection_converges_to_target_entropy(spark):
    rows = collect_weights(spark, MixTarget(entropy=0.7, max_epochs=100))
    assert -sum(row.weight * math.log(row.weight, 3) for row in rows) == pytest.approx(
        0.7
    )
    assert rows[0].weight / rows[1].weight == pytest.approx(10 ** rows[0].exponent)
    assert sum(row.weight for row in rows) == pytest.approx(1)


def test_max_epochs_caps_upsampling(spark):
    rows = collect_weights(spark, MixTarget(max_epochs=4, budget=0.5))
    assert max(row.quota / row.tokens for row in rows) == pytest.approx(4)
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)


def test_keeps_source_proportions_when_entropy_target_is_already_met(spark):
    rows = collect_weights(spark, MixTarget(entropy=0.2))
    assert [row.quota for row in rows] == [900_000, 90_000, 10_000]


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(spark):
    rng = random.Random(13)
    sources = ["web"] * 900 + ["null"] * 150 + [None] * 50
    rows = [
        (doc_id, source, rng.randint(1, 200)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "web", 5),
        (-1, "web", None),
        (-2, "empty", 0),
        (-3, "web", 900),
    ]
    docs_df = table(spark, SCHEMA, [(*row, i) for i, row in enumerate(rows)])

    mixed_df, repartitioned_mix_df = [
        mix_sources(input_df, MixTarget(max_epochs=3), blocks=16)
        for input_df in (docs_df, docs_df.repartition(5))
    ]

    assert values(mixed_df.drop("block")) == values(repartitioned_mix_df.drop("block"))
    samples = mixed_df.collect()
    total_tokens = sum(tokens or 0 for *_, tokens in rows)
    sample_counts = Counter(row.block for row in samples)
    assert len({(row.block, row.epoch) for row in samples}) == len(samples)
    assert all(row.n_tokens > 0 for row in samples)
    for source in ("web", "null", None):
        source_rows = [row for row in samples if row.source == source]
        quota = source_rows[0].weight * total_tokens
        max_doc_tokens = 900 if source == "web" else 200
        assert (
            abs(sum(row.n_tokens for row in source_rows) - quota)
            <= max_doc_tokens / 2 + 1
        )
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.progress < 0.5)
                - quota / 2
            )
            <= max_doc_tokens
        )
        counts = {
            sample_counts[i]
            for i, row in enumerate(rows)
            if row[1] == source and row[2]
        }
        assert max(counts) - min(counts) <= 1 and max(counts) <= 3


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, SCHEMA, [])).collect() == []


def test_word_count_handles_null_empty_and_long_texts(spark):
    texts_df = table(
        spark, "text string", [(None,), ("",), (" a\tb\n",), ("a " * 200_000,)]
    )
    assert listed(texts_df, word_count("text")) == [0, 0, 2, 200_000]
