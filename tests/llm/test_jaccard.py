"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from chaintill.llm import jaccard
from chaintill.llm.jaccard import (
    SimilarityConfig,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from tests.builders import listed, table, values
from tests.llm.brute_force import (
    find_similar_pairs,
    shingles,
    find_connected_components,
)
from tests.llm.corpora import replace_random_words, generate_prose

SCHEMA = "doc_id bigint, text string, size int, component_id string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    samples = [None, "", " \t\n", "", "One two", "one\x0bTWO ", "one two three"]
    samples += ["Été", "été", "a\xa0b"]
    # Threshold cases for 4-word shingles: similarity 17/20 (exactly 0.85) and 17/21 (just below).
    tokens = [f"w{i}" for i in range(24)]
    samples += [" ".join(tokens[:20]), " ".join(tokens[:23])]
    samples += [" ".join(tokens[::-1][:20]), " ".join(tokens[::-1])]
    for length in (40, 100, 150, 300):
        original = generate_prose(rng, length)
        samples += [
            replace_random_words(rng, original, rng.randint(1, length // 30))
            for _ in range(25)
        ]
    mutated, boilerplate, long_text = (
        generate_prose(rng, 120),
        generate_prose(rng, 60),
        generate_prose(rng, 20_000),
    )
    samples += [(mutated := replace_random_words(rng, mutated, 2)) for _ in range(15)]
    samples += [
        f"{boilerplate} {generate_prose(rng, rng.randint(0, 40))}" for _ in range(30)
    ]
    return [
        *samples,
        long_text,
        replace_random_words(rng, long_text, 100),
        *[generate_prose(rng, 50) for _ in range(20)],
    ]


def test_clusters_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_PART", 6)
    texts = [*texts, texts[20], texts[-1], "alone without an id"]
    ids = [*random.Random(5).sample(range(1000), len(texts) - 3), None]
    ids += [ids[-2], None]
    rows = [(doc_id, text, i, "") for i, (doc_id, text) in enumerate(zip(ids, texts))]

    clustered_df = cluster_by_jaccard(
        table(spark, SCHEMA, rows), SimilarityConfig(4, 0.85)
    ).orderBy("size")

    shingle_sets = [shingles(text, 4) for text in texts]
    edges = find_similar_pairs(shingle_sets, 85)
    assert (10, 11) in edges and (12, 13) not in edges
    expected = list(zip(map(len, shingle_sets), find_connected_components(ids, edges)))
    assert listed(clustered_df, "n_shingles", "component_id") == expected


def test_large_cluster_needs_linear_comparisons_when_first_leader_is_dissimilar(
    spark, monkeypatch
):
    rng = random.Random(18)
    candidate_counts = []
    original_verify = jaccard._SimilarityJoin.verified
    base_text = generate_prose(rng, 150)
    boilerplate = generate_prose(rng, 60)
    texts = [f"{base_text} {i}" for i in range(200)]
    # Document 200 has all of the cluster's shared shingles; its others are even more frequent.
    texts += [f"{base_text} {boilerplate}", *[f"{boilerplate} {i}" for i in range(250)]]

    def count_and_verify(join, candidates_df):
        candidate_counts.append(
            candidates_df.select("node", "other_node").distinct().count()
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", count_and_verify)
    clustered_df = cluster_by_jaccard(
        table(spark, SCHEMA, enumerate(texts)), SimilarityConfig(1, 0.85)
    )

    assert values(clustered_df, "component_id") == [0] * 200 + [200] + [201] * 250
    assert len(candidate_counts) > 2 and sum(candidate_counts) < 3 * len(texts)


def test_finds_pair_in_large_bucket_when_leaders_have_no_matches(spark):
    # All texts share 80 of 92 words: enough to pass the prefix filter, but below the threshold.
    rng = random.Random(19)
    shared_words = [f"w{i}" for i in range(80)]
    texts = [
        " ".join(shared_words + [f"own{doc_id}-{n}" for n in range(12)])
        for doc_id in range(150)
    ]
    texts += [f"{texts[rng.randrange(150)]} more"]

    clustered_df = cluster_by_jaccard(
        table(spark, SCHEMA, enumerate(texts)), SimilarityConfig(1, 0.85)
    )

    edges = find_similar_pairs([shingles(text, 1) for text in texts], 85)
    assert len(edges) == 1
    expected = find_connected_components(list(range(len(texts))), edges)
    assert listed(clustered_df.orderBy("doc_id"), "component_id") == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    pairs_df, membership_df = find_jaccard_pairs(table(spark, SCHEMA, enumerate(texts)))

    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = {
        i: shingle_sets.index(shingle_set)
        for i, shingle_set in enumerate(shingle_sets)
        if shingle_set
    }
    canonical_pairs = {
        tuple(sorted(map(canonical_ids.get, edge)))
        for edge in find_similar_pairs(shingle_sets, 80)
    }
    assert values(membership_df) == sorted(canonical_ids.items())
    assert values(pairs_df) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in sorted(canonical_pairs)
        if i != j
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(table(spark, SCHEMA, [])).collect() == []
