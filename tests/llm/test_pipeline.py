"""Tests for the pipeline and built-in queries on a small corpus. All PII is synthetic."""

import hashlib
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from chaintill.llm import queries
from chaintill.storage import Scratch
from tests.builders import listed, table, values
from tests.llm.corpora import (
    replace_random_words,
    generate_low_quality_text,
    generate_prose,
)

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, score string, epoch string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write prose (ids 0-149), near-duplicates of ids 0-9 (150-159) and low-quality text (160+)."""
    rng = random.Random(17)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [generate_prose(rng, 150) for _ in range(150)]
    texts[0] = f"ann@example.com {texts[0]}"
    texts += [replace_random_words(rng, text, 1) for text in texts[:10]]
    texts += [
        None,
        "",
        *[generate_low_quality_text(rng) for _ in range(60)],
        *[""] * 10,
    ]
    rows = [
        (doc_id, text, "web" if doc_id % 4 else None, None, "own")
        for doc_id, text in enumerate(texts)
    ]
    table(spark, SCHEMA, [*rows, rows[20]]).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id < 160)) for doc_id in range(len(texts))]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


def test_each_stage_produces_expected_output(spark, corpus):
    results = [queries.read(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(Scratch(spark, "stage").keep(stage(spark, results[-1], corpus)))
    input_df, filtered_df, deduped_df, redacted_df, mixed_df, packed_df = results

    assert all(df.dtypes == input_df.dtypes for df in results[:-1])
    assert values(filtered_df, "doc_id") == sorted([*range(160), 20])
    assert values(deduped_df, "doc_id") == list(range(150))
    (redacted_row,) = redacted_df.join(deduped_df, "text", "left_anti").collect()
    assert redacted_row.text.startswith("<EMAIL> ") and redacted_row.n_chars == len(
        redacted_row.text
    )
    sample_counts = Counter(listed(mixed_df, "source", "score"))
    assert (
        sample_counts[None, "own"] == pytest.approx(1.3 * 38, abs=2)
        and sample_counts["web", "own"] < 105
    )
    assert values(packed_df, "doc_id") == values(mixed_df, "doc_id")
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed_df.collect())


def test_empty_corpus_returns_no_sequences(spark, corpus, folder):
    for name in ("documents", "labels"):
        queries.read(spark, corpus, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_pii_query_returns_counts_digest_and_spans(spark, corpus):
    digest = hashlib.sha256(b"email:0:15").hexdigest()
    pii_df = queries.personal_data(spark, corpus).filter("doc_id IN (0, 160)")
    assert values(pii_df) == [
        (0, 1, 0, 0, 0, digest, "email:0:15"),
        (160, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_quality_classifier_holdout_accuracy_on_sample_corpus(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels_df = queries.read(spark, folder, "labels")
    rows = queries.quality_scores(spark, folder).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(correct) >= 0.93 * len(correct)
