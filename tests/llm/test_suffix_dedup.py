"""Tests for substring deduplication against a brute-force sliding window count."""

import random

import pytest

from chaintill.llm.suffix_dedup import remove_duplicate_substrings
from chaintill.llm.suffix_samples import SuffixSampler
from tests.builders import listed, table
from tests.llm.brute_force import brute_force_suffix_dedup
from tests.llm.corpora import replace_random_words, generate_prose

SCHEMA = "doc_id bigint, text string, kept int, ranges int"


def assert_matches_brute_force(
    spark, ids: list, texts: list, window: int, **options
) -> None:
    rows = [(doc_id, text, 0, i) for i, (doc_id, text) in enumerate(zip(ids, texts))]
    deduped_df = remove_duplicate_substrings(
        table(spark, SCHEMA, rows), window, **options
    ).orderBy("ranges")
    assert deduped_df.columns == ["doc_id", "text", "ranges", "removed", "kept"]
    assert listed(deduped_df, "removed", "kept") == brute_force_suffix_dedup(
        texts, window
    )


def test_removes_400_byte_duplicates_at_exact_offsets(spark):
    rng = random.Random(1)
    boilerplate = generate_prose(rng, 90)
    article = generate_prose(rng, 600)
    duplicate = generate_prose(rng, 80)
    letters = "".join(rng.choices("abcdefgh", k=1300))
    texts = [
        None,
        "",
        "short",
        "short",
        duplicate,
        duplicate,
        "a" * 400,
        "b" * 401,
        "ab " * 900,
    ]
    for length, start in ((399, 0), (400, 400), (401, 850)):
        texts += [
            f"{delimiter}{letters[start : start + length]}{delimiter}"
            for delimiter in "<>"
        ]
    texts += [
        f"{generate_prose(rng, rng.randint(0, 60))} {boilerplate}{generate_prose(rng, 5)}"
        for _ in range(25)
    ]
    texts += [
        article,
        *[replace_random_words(rng, article, num_edits) for num_edits in (1, 3, 6, 12)],
    ]
    texts += [
        f"{generate_prose(rng, 30_000)} {article[500:1100]}",
        f"{(passage := generate_prose(rng, 70))} - {passage}",
    ]
    # Matches must not cross document boundaries.
    texts += [boilerplate[:300], boilerplate[300:]]
    ids = [None, None, 2, 3, 4, 4, 6, 6, *range(8, len(texts))]
    assert_matches_brute_force(spark, ids, texts, 400, edges_per_task=8)


def test_matches_brute_force_on_two_letter_alphabet(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 500))) for _ in range(80)
    ]
    assert_matches_brute_force(spark, list(range(80)), texts, 24, edges_per_task=5)


def test_removes_entire_long_run_of_repeated_word(spark):
    docs_df = table(spark, SCHEMA, [(1, "<" + "again " * 300_000 + ">")])
    assert listed(remove_duplicate_substrings(docs_df), "removed", "kept") == [
        ([(1, 1_800_001)], b"<>")
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, SCHEMA, [])).collect() == []


def test_suffix_sample_is_sparse_with_one_anchor_per_window():
    text = generate_prose(random.Random(3), 3000).encode()
    sample, _ = SuffixSampler(400).sample(text)
    assert sample["windows"].sum() == len(text) - 399
    assert len(sample["start"]) < len(text) / 40
    with pytest.raises(ValueError):
        SuffixSampler(15)
