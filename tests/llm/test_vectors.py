"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from chaintill.llm import neighbours
from chaintill.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from chaintill.llm.embedding_dedup import ForestConfig, near_duplicate_vectors
from chaintill.llm.neighbours import nearest_neighbours, plan_search
from tests.builders import listed, table, values
from tests.llm.brute_force import cosine_similarity_matrix, find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, content int, kept string"
DEGENERATE_VECTORS = [
    None,
    [],
    [0.0] * 24,
    [float("nan")] * 24,
    [float("-inf"), 1.0],
    [None, 1.0],
]


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((400, 24))
    perturbed = base[:150] + rng.uniform(0.1, 0.25, (150, 1)) * rng.standard_normal(
        (150, 24)
    )
    cluster = base[0] + 0.12 * rng.standard_normal((200, 24))
    vectors = np.vstack(
        [base, perturbed, cluster, base[[2] * 20], 1e30 * base[:4]]
    ).astype("f4")
    labels = np.arange(len(vectors)) % 2
    ids = [*range(len(vectors) - 2), None, 7]
    rows = [*zip(ids, vectors.tolist(), labels.tolist())]
    unlinked = [(vector, 0) for vector in DEGENERATE_VECTORS * 2] + [
        (rows[0][1], None)
    ] * 2
    rows += [(vec_id, *row) for vec_id, row in enumerate(unlinked, 1000)]
    df = table(spark, SCHEMA, [(*row, index) for index, row in enumerate(rows)])

    forest = ForestConfig(leaf_size=32, tile_size=48)
    result_df = near_duplicate_vectors(df, group_column="label", forest=forest).orderBy(
        "content"
    )

    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = find_connected_components(ids, np.argwhere(adjacency).tolist())
    expected = [
        *zip(
            adjacency.sum(axis=1), components, [a == b for a, b in zip(ids, components)]
        )
    ]
    expected += [(0, vec_id, True) for vec_id in range(1000, 1000 + len(unlinked))]
    assert listed(result_df, "n_links", "component_id", "kept") == expected


@pytest.mark.parametrize(
    ("noise", "threshold"),
    [((0.1, 0.1), 0.98), ((0.14, 0.14), 0.98), ((0.05, 1.2), 0.98), ((0.5, 0.5), 0.8)],
    ids=["tight", "at the threshold", "thinning out", "low threshold"],
)
def test_finds_all_links_when_group_is_a_single_cluster(spark, noise, threshold):
    rng = np.random.default_rng(9)
    cluster = 1 + np.linspace(*noise, 500)[:, None] * rng.standard_normal((500, 64))
    vectors = np.vstack(
        [cluster, cluster[::2] + 0.1 * rng.standard_normal((250, 64))]
    ).astype("f4")
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))

    # This leaf size forces a tree depth of at least ten.
    forest = ForestConfig(leaf_size=2, tile_size=200)
    result_df = near_duplicate_vectors(df, threshold, forest=forest).orderBy("vec_id")

    adjacency = (cosine_similarity_matrix(vectors) >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        [*range(len(vectors))], np.argwhere(adjacency).tolist()
    )
    assert listed(result_df, "n_links", "component_id") == [
        *zip(adjacency.sum(axis=1), components)
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_probing_starts_at_query_bucket_and_visits_each_bucket_once():
    vectors = np.random.default_rng(7).standard_normal((50, 5))
    hasher = CrossPolytopeHash(width=5, bits=6, tables=2)
    probes = hasher.probes(vectors, 1, 100)
    assert (probes[:, 0] == hasher.buckets(vectors, 1)).all()
    assert (np.sort(probes) == np.arange(64)).all()
    assert (hasher.probes(vectors, 1, 7) == probes[:, :7]).all()


def test_recall_meets_target_on_held_out_queries(spark):
    vectors = np.random.default_rng(8).standard_normal((2000, 48)).astype("f4")
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    plan = plan_search(df, df.filter("vec_id % 20 = 1"))

    actual = values(nearest_neighbours(df, df.filter("vec_id % 20 = 0"), plan=plan))

    exact = cosine_similarity_matrix(vectors) - 2 * np.eye(2000)
    expected = {
        (query, vec_id)
        for query in range(0, 2000, 20)
        for vec_id in np.argsort(-exact[query])[:5]
    }
    assert len(
        expected & {(query, vec_id) for query, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert [rank for _, rank, _, _ in actual] == [1, 2, 3, 4, 5] * 100
    assert actual == sorted(actual, key=lambda match: (match[0], -match[3]))
    assert all(
        abs(score - exact[query, vec_id]) < 1e-14 for query, _, vec_id, score in actual
    )
    assert plan.probes < 2**plan.hashing.bits / 4


def test_ties_in_split_bucket_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_PART_ROWS", 16)
    rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in (*range(60), 1, 1, None)]
    rows = table(spark, SCHEMA, [*rows, *enumerate(DEGENERATE_VECTORS, 100)])
    result_df = nearest_neighbours(
        rows, rows.filter("vec_id IN (0, 59) OR vec_id >= 100"), 3
    )
    assert values(result_df, "query_id", "rank", "vec_id") == [
        *[(0, rank, rank) for rank in (1, 2, 3)],
        *[(59, rank, rank - 1) for rank in (1, 2, 3)],
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = table(spark, SCHEMA, [(0, [1.0, 0.0]), (1, [-2.0]), (2, [0.0, 3.0])])
    assert values(nearest_neighbours(df, df.filter("vec_id = 0"))) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "operator", [near_duplicate_vectors, lambda df: nearest_neighbours(df, df)]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, SCHEMA, [])).collect() == []
