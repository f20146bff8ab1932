"""Tests for graph algorithms on worst-case topologies, against pure-Python references."""

import logging
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from kithgraph.algorithms.cohesion import cores
from kithgraph.algorithms.components import find_connected_components
from kithgraph.analytics.structure import summary
from kithgraph.settings import TASK_LINKS
from tests.support import (
    build_symmetric_lists,
    bfs_distances,
    create_graph,
    collect_sorted_rows,
)


def exact_betweenness(friends):
    """Compute each user's normalized betweenness centrality directly from the definition."""
    distances = {user: bfs_distances(user, friends) for user in friends}
    path_counts = {}
    for source, hops in distances.items():
        for target in hops:
            predecessors = [
                user for user in friends[target] if hops[user] < hops[target]
            ]
            path_counts[source, target] = (
                sum(path_counts[source, user] for user in predecessors) or 1
            )
    betweenness = dict.fromkeys(friends, 0.0)
    for (source, target), count in path_counts.items():
        for user in distances[source].keys() - {source, target}:
            if (
                distances[source][user] + distances[user][target]
                == distances[source][target]
            ):
                betweenness[user] += (
                    path_counts[source, user] * path_counts[user, target] / count
                )
    num_ordered_pairs = (len(friends) - 1) * (len(friends) - 2)
    return {user: score / num_ordered_pairs for user, score in betweenness.items()}


def brandes_betweenness(friends):
    """Compute :func:`exact_betweenness` via Brandes' algorithm, to handle thousands of users."""
    user_index = {user: index for index, user in enumerate(friends)}
    num_users = len(friends)
    src, dst = np.array(
        [(user_index[u], user_index[v]) for u in friends for v in friends[u]]
    ).T
    betweenness = np.zeros(num_users)
    for root in range(num_users):
        path_counts = np.zeros(num_users)
        dependency = np.zeros(num_users)
        level_edges = []
        path_counts[root] = 1
        while (
            frontier_edges := np.flatnonzero(
                (path_counts > 0)[src] & (path_counts == 0)[dst]
            )
        ).size:
            level_edges.append((src[frontier_edges], dst[frontier_edges]))
            path_counts += np.bincount(
                dst[frontier_edges], path_counts[src[frontier_edges]], num_users
            )
        for parents, children in reversed(level_edges[1:]):
            dependency += np.bincount(
                parents,
                path_counts[parents]
                / path_counts[children]
                * (1 + dependency[children]),
                num_users,
            )
        betweenness += dependency
    return dict(zip(friends, betweenness / (num_users - 1) / (num_users - 2)))


def compute_modularity(community, friends):
    total_degree = sum(map(len, friends.values()))
    internal_degree = sum(
        community[u] == community[v] for u in friends for v in friends[u]
    )
    volumes = Counter(community[user] for user in friends for _ in friends[user])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_long_paths_are_contracted_into_connected_components(spark):
    session = spark.newSession()
    session.conf.set(TASK_LINKS.key, 100)
    shuffled_ids = random.Random(1).sample(range(1000, 2000), 1000)
    adjacency = build_symmetric_lists([*pairwise(range(1000)), *pairwise(shuffled_ids)])
    actual = collect_sorted_rows(
        find_connected_components(create_graph(session, adjacency))
    )
    assert actual == [(user, user // 1000 * 1000, 1000) for user in range(2000)]


def test_core_decomposition_converges_quickly_on_long_paths_and_ladder_graphs(
    spark, caplog
):
    clique = range(6)
    tail = range(1000, 2000)
    cycle = range(3000, 3050)
    rails = range(4000, 4300), range(5000, 5300)
    ladder_edges = [*zip(*rails), *pairwise([1, *rails[0]]), *pairwise([2, *rails[1]])]
    edges = [
        *combinations(clique, 2),
        *pairwise([0, *tail]),
        *pairwise([3, *cycle, 4]),
        *ladder_edges,
    ]
    with caplog.at_level(logging.INFO, "kithgraph.algorithms.cohesion"):
        core_numbers = dict(
            cores(create_graph(spark, build_symmetric_lists(edges)))
            .drop("friend_count")
            .collect()
        )
    cycle_core_numbers = dict.fromkeys([*cycle, *rails[0], *rails[1]], 2)
    assert (
        core_numbers
        == dict.fromkeys(clique, 5) | dict.fromkeys(tail, 1) | cycle_core_numbers
    )
    assert 0 < caplog.text.count("in pass") <= 8


def test_assortativity_is_null_for_regular_graph(spark):
    square = build_symmetric_lists(pairwise([1, 2, 3, 4, 1]))
    assert collect_sorted_rows(summary(create_graph(spark, square))) == [
        (4, 4, 0, 2, 0.0, None)
    ]
