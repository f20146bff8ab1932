"""Test that two-hop and similarity queries are correct and subquadratic when hubs share friends."""

import random
from fractions import Fraction
from itertools import combinations, product
from math import comb

import pytest
from kithgraph.analytics.lookalikes import (
    find_similarity_candidates,
    find_similar_lists,
)
from kithgraph.analytics.reach import second_degree_counts
from kithgraph.settings import HUB_FRIENDS, LONG_LIST_IDS
from kithgraph.sources.scratch import materialize_with_stats
from tests.support import build_symmetric_lists, create_graph, collect_sorted_rows


def build_overlapping_hub_graph(num_users, hub_degree):
    """Build four hubs with random neighbors, three with identical ones, and some non-hub edges."""
    rng, hubs = random.Random(3), range(1000, 1004)
    edges = [
        (hub, user) for hub in hubs for user in rng.sample(range(num_users), hub_degree)
    ]
    edges += product(range(2000, 2003), rng.sample(range(num_users), hub_degree - 5))
    return build_symmetric_lists(
        [
            *edges,
            *(rng.sample(range(num_users), 2) for _ in range(num_users * 2)),
            hubs[:2],
        ]
    )


def test_similarity_search_has_few_candidates_and_high_recall_with_frequent_ids(spark):
    rng = random.Random(0)
    lists = {user: set(rng.sample(range(-200, 0), 20)) for user in range(8000)}
    similar_groups = [[user, 10_000 + user, 20_000 + user] for user in range(100)]
    for user, duplicate, near_duplicate in similar_groups:
        lists[duplicate] = lists[user]
        lists[near_duplicate] = {*sorted(lists[user])[:15], *range(5)}
    graph = create_graph(spark, lists)

    users = materialize_with_stats(graph.owners)
    assert (
        find_similarity_candidates(graph, users, Fraction(3, 5), 0.001).count()
        < comb(8000, 2) / 100
    )
    overlap_counts = {
        (a, b): len(lists[a] & lists[b])
        for group in similar_groups
        for a, b in combinations(group, 2)
    }
    expected = {
        (*pair, count, count / (40 - count)) for pair, count in overlap_counts.items()
    }
    actual = collect_sorted_rows(find_similar_lists(graph))
    assert {row for row in expected if row[3] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.98 * len(expected)
