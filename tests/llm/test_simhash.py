"""Tests for SimHash grouping against brute-force comparison, and for threshold allocation."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from kithgraph.llm import pigeonhole
from kithgraph.llm.pigeonhole import CandidateEstimator, Partitioning
from kithgraph.llm.queries import near_copy_groups
from kithgraph.llm.simhash import (
    close_links,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from kithgraph.sources.scratch import materialize_with_stats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    prose,
    brute_force_components,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_fingerprint_cluster(rng, size, variable_bits):
    """Generate signed fingerprints by flipping up to five ``variable_bits`` of a random centre."""
    centre = rng.getrandbits(64) - 2**63
    flipped_bits = (
        tuple(rng.sample(variable_bits, rng.randint(0, 5))) for _ in range(size)
    )
    return {centre ^ pigeonhole.build_bitmask(bits) for bits in flipped_bits}


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c a b",
        "x" * 600_000,
        prose(random.Random(0), 150_000),
    ]
    actual = collect_sorted_rows(
        create_documents_df(spark, texts).select("doc_id", fingerprint())
    )
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 256), (1, 3), (2, 3), (2, 256), (3, 20)]
)
def test_connected_components_match_brute_force(spark, distance, bucket_size):
    rng = random.Random(distance)
    cluster_specs = [(150, 9), (40, 64), *[(4, 6)] * 40]
    nodes = sorted(
        set().union(
            *(
                make_fingerprint_cluster(rng, n, rng.sample(range(64), k))
                for n, k in cluster_specs
            )
        )
    )
    materialized_nodes = materialize_with_stats(
        create_partitioned_df(spark, [(node,) for node in nodes], "node long")
    )
    edges = {
        frozenset(edge)
        for edge in close_links(materialized_nodes, distance, bucket_size).collect()
    }
    assert all(hamming_distance(*edge) <= distance for edge in edges)
    assert brute_force_components(
        nodes, lambda *pair: frozenset(pair) in edges
    ) == brute_force_components(
        nodes, lambda *pair: hamming_distance(*pair) <= distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((50, 3, 4)).cumsum(axis=2)
    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 3), repeat=3)
        if sum(thresholds) == 2 - 3 + 1
    ]
    for row_costs, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)[0]):
        assert tuple(thresholds) == min(
            valid_allocations, key=lambda t: row_costs[[0, 1, 2], np.add(t, 1)].sum()
        )


def test_correlated_bits_are_grouped_and_their_partition_is_skipped():
    rng = np.random.default_rng(0)
    correlated_bits = tuple(range(0, 64, 3))
    mask = pigeonhole.build_bitmask(correlated_bits)
    fingerprints = (
        rng.integers(-(2**63), 2**63, 5000) & ~mask | rng.integers(0, 2, 5000) * mask
    )
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
    partitioning = Partitioning(
        pigeonhole.group_bits(bits.T @ bits, len(fingerprints), 3)
    )
    assert tuple(sorted(partitioning.partitions[0])) == correlated_bits
    thresholds = CandidateEstimator(
        partitioning, partitioning.histograms(fingerprints), 2
    ).thresholds(fingerprints)
    assert set(thresholds[:, 0]) == {-1} and set(thresholds.sum(axis=1)) == {0}


def test_large_corpus_uses_fewer_bit_partitions():
    assert [pigeonhole.partition_count(size, 2) for size in (10**6, 10**10)] == [3, 2]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    either_session,
):
    rng = random.Random(1)
    text_a, text_b, text_c, text_d = (prose(rng, 3000) for _ in range(4))
    assert (
        hamming_distance(plain_fingerprint(text_a), plain_fingerprint(f"{text_a} more"))
        <= 2
    )
    expected_rows = [(1, text_a), (2, text_b), (2, text_c), (3, None), (None, text_d)]
    duplicate_rows = [
        (9, f"{text_a} more"),
        (8, text_a.upper()),
        (None, text_a),
        (2, text_b),
        (2, text_a),
        (None, text_d),
    ]
    rows = [
        *duplicate_rows,
        *expected_rows,
        *((doc_id, "") for doc_id in range(10, 80)),
    ]
    docs_df = with_extra_columns(
        create_partitioned_df(either_session, rows), "kept", "own", "node"
    ).select("text", "*")
    docs_df = docs_df.toDF("first", *docs_df.columns[1:])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.drop("first")) == sorted(
        ((*row, "kept", "own", "node") for row in expected_rows[:-1]),
        key=lambda row: row[:2],
    ) + [(None, text_d, "kept", "own", "node")]


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(create_partitioned_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_partitioned_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        r["doc_id"]: plain_fingerprint(r["text"])
        for r in read_rows(medium_dir, "documents")
    }
    group_ids = brute_force_components(
        list(fingerprints),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    groups_df = near_copy_groups(spark, medium_dir)
    assert collect_sorted_rows(groups_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id, doc_id == group_id)
        for doc_id, group_id in sorted(group_ids.items())
    ]
    assert groups_df.filter(~col("kept")).count() > 50
