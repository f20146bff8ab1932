"""Tests comparing embedding deduplication with brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from kithgraph.llm.embedding_dedup import SearchConfig, group_near_duplicate_vectors
from kithgraph.llm.hnsw import HnswIndex
from kithgraph.llm.queries import near_vector_groups
from tests.llm.support import (
    create_partitioned_df,
    brute_force_components,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors, labels, threshold):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    ) & np.equal.outer(labels, labels)
    components = brute_force_components(
        list(range(len(vectors))), lambda a, b: adjacency[a, b]
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, vec_id == group_id)
        for vec_id, group_id in sorted(components.items())
    ]


@pytest.fixture(scope="module")
def planted():
    """Synthetic vectors and labels with planted duplicates.

    Includes singletons, pairs above and below the similarity threshold, a transitive chain, and
    many near and exact duplicates.
    """
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(700, 32)))
    perturbed_vectors = base_vectors[:200] + rng.uniform(
        0.2, 0.6, (200, 1)
    ) * normalize_vectors(rng.normal(size=(200, 32)))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    dense_cluster = base_vectors[300] + 0.1 * normalize_vectors(
        rng.normal(size=(400, 32))
    )
    vectors = np.vstack(
        [
            base_vectors,
            5 * perturbed_vectors,
            chain,
            dense_cluster,
            np.repeat(base_vectors[:2], 40, axis=0),
        ]
    )
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


def run_vector_grouping(spark, vectors, labels, search_config):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return collect_sorted_rows(
        group_near_duplicate_vectors(
            create_partitioned_df(spark, rows, VECTOR_SCHEMA), 0.93, search_config
        )
    )


def test_hnsw_index_finds_nearest_neighbours():
    vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(3000, 16))
    ).astype(np.float32)
    index = HnswIndex.build(vectors[200:], degree=24, beam=32)
    queries = vectors[:200]
    assert [len(layer) for layer in index.layers] == [11, 175, 2800]
    exact_neighbours = np.argsort(-queries @ index.vectors.T, axis=1)[:, :5]
    approx_neighbours = index.search(queries, 32)[0][:, :5]
    assert (
        np.mean(
            [
                len(set(a) & set(b)) / 5
                for a, b in zip(exact_neighbours, approx_neighbours)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("shard_size", [300, 5000])
def test_link_counts_and_groups_match_brute_force(either_session, planted, shard_size):
    actual = run_vector_grouping(either_session, *planted, SearchConfig(shard_size))
    assert actual == brute_force_groups(*planted, 0.93)


def test_recall_audit_increases_beam_width_when_below_target(spark, planted):
    vectors, labels = (values[:900] for values in planted)
    true_link_counts = np.array(
        [row[1] for row in brute_force_groups(vectors, labels, 0.93)]
    )

    def measure_recall(target_recall):
        rows = run_vector_grouping(
            spark,
            vectors,
            labels,
            SearchConfig(500, degree=4, beam=2, recall=target_recall),
        )
        assert all(
            row[1] <= link_count for row, link_count in zip(rows, true_link_counts)
        )
        return sum(row[1] for row in rows) / true_link_counts.sum()

    assert measure_recall(0) < 0.8 and measure_recall(0.99) > 0.97


def test_counts_thousands_of_near_duplicates_without_enumerating_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9000, 32))
    vectors[:3000] = vectors[0] * rng.uniform(1, 2, (3000, 1)) + rng.normal(
        0, 1e-6, (3000, 32)
    )
    actual = run_vector_grouping(
        spark, vectors, np.zeros(9000, int), SearchConfig(shard_size=5000)
    )
    assert [row[1:3] for row in actual] == [(2999, 0)] * 3000 + [
        (0, vec_id) for vec_id in range(3000, 9000)
    ]


def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [-infinity, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1.0, 0.0], 1)] * 2 + [
        (None, [1e300, -0.0], 1),
        (30, [1e-300, 0.0], 1),
    ]
    vectors_df = with_extra_columns(
        create_partitioned_df(spark, rows, VECTOR_SCHEMA), "node", "copies", "kept"
    )
    expected_duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert (
        collect_sorted_rows(group_near_duplicate_vectors(vectors_df, 0.93))
        == expected_singletons + expected_duplicates
    )


def test_empty_table_produces_no_groups(spark):
    assert (
        group_near_duplicate_vectors(
            create_partitioned_df(spark, [], VECTOR_SCHEMA), 0.93
        ).collect()
        == []
    )


def test_vector_groups_query_matches_brute_force(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[column] for row in rows]) for column in ("embedding", "label")
    )
    assert collect_sorted_rows(
        near_vector_groups(spark, medium_dir)
    ) == brute_force_groups(vectors, labels, 0.93)
