"""Check sliced lists and their intersections against Python set operations."""

import math
import random
from collections import defaultdict
from itertools import chain, product

import pytest

from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.mutual import MutualFriends
from kithgraph.operators.overlap import overlaps, probes, join_pair_lists
from kithgraph.operators.skew import HotKeys
from kithgraph.plans.common import load_stored_graph
from tests.support import (
    build_symmetric_lists,
    create_df,
    create_graph,
    collect_sorted_rows,
    read_stored_lists,
)


def expected_common_friends(lists):
    """Return the sorted common friends of each linked pair (empty for one-way and self pairs)."""
    pairs = {(min(u, v), max(u, v)) for u, friends in lists.items() for v in friends}
    reciprocal_pairs = {
        (a, b) for a, b in pairs if a in lists.get(b, ()) and b in lists.get(a, ())
    }
    return sorted(
        (
            a,
            b,
            (
                sorted(lists[a] & lists[b])
                if a != b and (a, b) in reciprocal_pairs
                else []
            ),
        )
        for a, b in pairs
    )


@pytest.mark.parametrize("seed", range(2))
def test_mutual_friends_for_random_lists_of_varying_length(either_session, seed):
    rng = random.Random(seed)
    lengths = [0, 1, 2, 8, 9, 10, 25, 30]
    lists = {
        user: set(rng.sample(range(30), rng.choice(lengths))) for user in range(27)
    }
    mutual = MutualFriends.of_all_pairs(create_graph(either_session, lists))
    assert collect_sorted_rows(mutual.arrays()) == expected_common_friends(lists)


def test_int32_ids_and_null_user_ids_do_not_affect_friendships(cramped):
    star = [
        (0, list(range(1, 60))),
        *((user, [0]) for user in range(1, 50)),
        (None, [0, 1]),
    ]
    graph = FriendGraph(create_df(cramped, star, "user_id long, friends array<int>"))
    assert collect_sorted_rows(graph.friendships) == [
        (0, user) for user in range(1, 50)
    ]
    assert graph.pairs.count() == 59


def test_overlaps_supports_arbitrary_user_pairs(either_session, odd_dir):
    lists = defaultdict(set, read_stored_lists(odd_dir))
    pairs = list(product([0, 1, 2, 20, 53, 80, 81, 99, 12345], repeat=2))
    pairs_df = create_df(either_session, pairs, "user_a long, user_b long")
    hot_keys = HotKeys.find(pairs_df, "user_a", "user_b")
    result = overlaps(
        load_stored_graph(either_session, odd_dir).lists, pairs_df, hot_keys
    )
    assert collect_sorted_rows(result.arrays()) == [
        (a, b, sorted(lists[a] & lists[b])) for a, b in pairs
    ]


def test_join_pair_lists_returns_complete_lists_regardless_of_settings(spark, cramped):
    lists = {-length: set(range(length)) for length in (4096, 4097, 10_000)}
    lists[1] = {*lists, 2, 3}
    pairs = [(hub, user) for hub in lists if hub < 0 for user in (1, 2)]

    def run_join(session):
        pairs_df = create_df(session, pairs, "user_a long, user_b long")
        return collect_sorted_rows(
            join_pair_lists(create_graph(session, lists).lists, pairs_df)
        )

    rows = run_join(spark)
    assert rows == run_join(cramped)
    for hub, user in pairs:
        pair_rows, num_parts = [
            row[2:] for row in rows if row[:2] == (hub, user)
        ], math.ceil(-hub / 4096)
        assert [row[:2] for row in pair_rows] == [
            (part, num_parts) for part in range(num_parts)
        ]
        assert sorted(chain(*(row[2] for row in pair_rows))) == sorted(lists[hub])
        assert sorted(chain(*(row[3] for row in pair_rows))) == sorted(
            lists.get(user, ())
        )
    assert max(len(row[4]) for row in rows) == 4096


def test_hub_probes_use_few_ids_per_friend(cramped):
    rim = range(1, 601)
    wheel = build_symmetric_lists(
        [*((0, user) for user in rim), *((user, user % 600 + 1) for user in rim)]
    )
    graph = create_graph(cramped, wheel)
    probe_rows = probes(
        graph.lists, graph.pairs.select("user_a", "user_b"), graph.hot
    ).collect()

    assert max(len(row.members) for row in probe_rows) < 20
    assert len(probe_rows) <= 4 * len(rim)
    common_friends = defaultdict(list)
    for a, b, probe, members in probe_rows:
        common_friends[a, b] += set(probe) & set(members)
    assert sorted(
        (*pair, sorted(ids)) for pair, ids in common_friends.items()
    ) == expected_common_friends(wheel)
