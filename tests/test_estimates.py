"""Compare each estimate with the exact value computed by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cached_property

import pytest

from kithgraph.analytics import estimates
from kithgraph.plans import estimates as queries
from tests.support import (
    bfs_distances,
    create_df,
    get_reciprocal_friends,
    create_graph,
    read_rows,
    collect_sorted_rows,
    started,
    read_stored_lists,
)

QUERIES = [
    queries.approx_distance_distribution,
    queries.approx_network_reach,
    queries.approx_triangle_count,
    queries.approx_requested_overlap,
    queries.approx_mutual_count_quantiles,
    queries.approx_audience_sizes,
    queries.most_added_users,
]


class Network:
    """An in-memory reference graph for a dataset, with futures for its Spark query results."""

    def __init__(self, data_dir, futures):
        self.data_dir = data_dir
        self.answers = futures
        self.lists = read_stored_lists(data_dir)
        self.friends = get_reciprocal_friends(self.lists)

    def answer(self, query):
        return self.answers[query].result()

    @cached_property
    def users_by_hops(self):
        return {
            user: Counter(bfs_distances(user, self.friends).values())
            for user in self.friends
        }

    def reach(self, user, hops):
        return sum(
            self.users_by_hops[user][distance] for distance in range(1, hops + 1)
        )


@pytest.fixture(scope="module", params=["supplied", "odd"])
def network(request, spark, cramped, medium_dir, odd_dir):
    session, data_dir = (
        (cramped, odd_dir) if request.param == "odd" else (spark, medium_dir)
    )
    with started(
        QUERIES, lambda query: collect_sorted_rows(query(session, data_dir))
    ) as futures:
        yield Network(data_dir, futures)


def test_approx_network_reach_at_two_and_three_hops(network):
    rows = network.answer(queries.approx_network_reach)
    assert [row[:2] for row in rows] == sorted(
        (u, len(ids)) for u, ids in network.friends.items()
    )
    for hops in (2, 3):
        errors = [abs(row[hops] / network.reach(row[0], hops) - 1) for row in rows]
        assert sum(error <= 0.1 for error in errors) > 0.98 * len(rows)


def test_approx_distance_distribution_up_to_six_hops(network):
    rows = network.answer(queries.approx_distance_distribution)
    exact = {
        n: sum(network.reach(user, n) for user in network.friends) / 2
        for n in range(1, 7)
    }
    assert dict(rows) == pytest.approx(exact, rel=0.1)
    assert [estimate for _, estimate in rows] == sorted(
        estimate for _, estimate in rows
    )


def test_approx_triangle_count(network):
    friends = network.friends
    triangles = (
        sum(len(friends[u] & friends[v]) for u in friends for v in friends[u]) // 6
    )
    friendships = sum(map(len, friends.values())) // 2
    expected = [(friendships, pytest.approx(triangles, rel=0.05))]
    assert network.answer(queries.approx_triangle_count) == expected


def test_approx_overlap_of_requested_pairs(network):
    lists = network.lists
    requested = (
        (row["user_a"], row["user_b"])
        for row in read_rows(network.data_dir, "pair_requests")
    )
    pairs = {
        (min(a, b), max(a, b))
        for a, b in requested
        if a != b and a in lists and b in lists
    }

    def approx_jaccard(a, b):
        return pytest.approx(
            len(lists[a] & lists[b]) / len(lists[a] | lists[b]), abs=0.1
        )

    expected = [
        (a, b, len(lists[a]), len(lists[b]), approx_jaccard(a, b))
        for a, b in sorted(pairs)
    ]
    assert network.answer(queries.approx_requested_overlap) == expected


def test_approx_percentiles(network):
    lists, friends = network.lists, network.friends
    counts = [len(lists[u] & lists[v]) for u in friends for v in friends[u] if u < v]
    values = {
        "list_size": sorted(map(len, lists.values())),
        "mutual_count": sorted(counts),
    }
    rows = network.answer(queries.approx_mutual_count_quantiles)
    assert [row[:2] for row in rows] == [
        (m, pct) for m in values for pct in (25, 50, 75, 90, 99)
    ]
    for metric, pct, estimate in rows:
        sorted_values = values[metric]
        assert (
            100 * bisect_left(sorted_values, estimate) / len(sorted_values) <= pct + 0.1
        )
        assert (
            100 * bisect_right(sorted_values, estimate) / len(sorted_values)
            >= pct - 0.1
        )


def test_approx_audience_sizes(network):
    locations = {
        row["user_id"]: [
            (row[area] or "").strip(" ").upper() for area in ("state", "city")
        ]
        for row in read_rows(network.data_dir, "user_profiles")
    }
    audiences = defaultdict(set)
    for user, friends in network.lists.items():
        for state, city in (
            locations[friend] for friend in friends - {user} if friend in locations
        ):
            audiences["city", state, city].add(user)
            audiences["state", state, None].add(user)
    estimated = {
        row[:3]: row[3] for row in network.answer(queries.approx_audience_sizes)
    }
    exact = {area: len(users) for area, users in audiences.items()}
    assert estimated == pytest.approx(exact, rel=0.06, abs=1)


def test_most_added_users(network):
    events = {
        row["event_id"]: row for row in read_rows(network.data_dir, "friend_events")
    }
    adds = Counter(
        row["friend_id"] for row in events.values() if row["event_type"] == "add"
    )
    del adds[None]
    estimated = dict(network.answer(queries.most_added_users))
    assert {
        user for user, count in adds.items() if count >= 0.002 * adds.total()
    } <= estimated.keys()
    assert all(adds[user] >= 0.001 * adds.total() for user in estimated)
    assert estimated == pytest.approx(
        {user: adds[user] for user in estimated}, abs=0.001 * adds.total()
    )


def test_reach_is_independent_of_partitioning(spark, medium_dir):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    no_aqe_session.conf.set("spark.sql.shuffle.partitions", 5)
    results = [
        collect_sorted_rows(queries.approx_network_reach(s, medium_dir))
        for s in (spark, no_aqe_session)
    ]
    assert results[0] == results[1]


def test_minhash_sketches_have_bounded_size_and_estimate_jaccard(spark):
    lists = {
        1: set(range(6000)),
        2: set(range(6000)),
        3: set(range(3000, 9000)),
        4: {-1},
    }
    sketches = estimates.build_minhash_sketches(create_graph(spark, lists))
    assert (
        max(len(row.hashes) for row in sketches.collect())
        == estimates.MINHASH_SKETCH_SIZE
    )
    pairs = create_df(
        spark, [(1, 2), (1, 3), (1, 4), (1, 5)], "user_a long, user_b long"
    )
    assert collect_sorted_rows(
        estimates.estimate_jaccard_from_sketches(sketches, pairs)
    ) == [
        (1, 2, 6000, 6000, 1.0),
        (1, 3, 6000, 6000, pytest.approx(1 / 3, abs=0.1)),
        (1, 4, 6000, 1, 0.0),
    ]
