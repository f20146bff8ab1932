"""Wide lists are not buffered in Spark's Python UDF queue while small probes are unpacked."""

import pytest
from pyspark.sql.functions import col, expr, raise_error, timestamp_seconds, when

from kithgraph import FriendGraph, MutualFriends, settings
from kithgraph.analytics.closeness import connection_degrees
from kithgraph.jobs import lists
from kithgraph.operators import slices
from kithgraph.sources import sizes
from kithgraph.sources.store import TableStore
from kithgraph.sources.tables import SCHEMAS
from tests.support import (
    create_large_table_session,
    build_symmetric_lists,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

HUB, POPULAR = 1000, 2000

# A hub with a long list, a popular user with a wide list, and a chain connecting their friends.
LISTS = build_symmetric_lists(
    [(HUB, user) for user in range(60)]
    + [(POPULAR, user) for user in range(50, 90)]
    + [(user, user + 1) for user in range(99)]
)
EDGE_CASE_ROWS = [
    (None, [1, 2]),
    (3, None),
    (4, []),
    (5, [None, 5, 6, 6]),
    (5, [None, 5, 6, 6]),
]


@pytest.fixture
def graph(spark, monkeypatch):
    session = create_large_table_session(spark)
    session.conf.set(settings.LONG_LIST_IDS.key, 50)
    session.conf.set(settings.SLICE_IDS.key, 30)
    monkeypatch.setattr(sizes, "TASK_BYTES", 1000)
    rows = [(user, list(friends)) for user, friends in LISTS.items()] + EDGE_CASE_ROWS
    return FriendGraph(create_df(session, rows, SCHEMAS["friend_lists"]))


def fail_on_queued(monkeypatch, condition: str) -> None:
    """Patch `unpack_ids` to fail the query if a row matching `condition` reaches the UDF."""
    original_unpack = slices.unpack_ids

    def guarded_unpack(probe: str):
        return original_unpack(
            when(expr(condition), raise_error("queued")).otherwise(col(probe))
        )

    monkeypatch.setattr(slices, "unpack_ids", guarded_unpack)


def test_connection_degrees_does_not_queue_wide_lists(graph, monkeypatch):
    fail_on_queued(monkeypatch, "length > 30 AND size(members) > 0")
    expected = [
        (0, HUB, 1),
        (60, HUB, 2),
        (61, HUB, 3),
        (99, HUB, None),
        (90, POPULAR, 2),
        (5, POPULAR, 3),
        (5, 40, 2),
        (95, 98, 3),
        (-1, HUB, None),
        (-2, -1, None),
        (None, HUB, None),
    ]
    pairs = create_df(
        graph.spark, [row[:2] for row in expected], "user_a long, user_b long"
    )
    assert collect_sorted_rows(connection_degrees(graph, pairs)) == sort_rows(expected)


def test_all_pair_counts_do_not_queue_wide_lists(graph, monkeypatch, capsys):
    fail_on_queued(monkeypatch, "size(members) > 30")
    counts = MutualFriends.of_all_pairs(graph).counts()
    adjacency = LISTS | {5: LISTS[5] | {5}}
    expected = [
        (a, b, len(adjacency[a] & adjacency[b]))
        for a in adjacency
        for b in adjacency[a]
        if a < b
    ]
    assert collect_sorted_rows(counts) == sort_rows([*expected, (5, 5, 0)])
    counts.explain()
    assert (
        "unpacked(probe" not in capsys.readouterr().out
    ), "every unpacking must be guarded"


def test_unpacked_probes_do_not_double_bucket_count(graph, tmp_path):
    scanned_bytes = sizes.input_bytes(MutualFriends.of_all_pairs(graph).counts())
    graph.spark.conf.set(settings.BUCKET_BYTES.key, scanned_bytes * 2 // 3)
    lists.seed_counts(TableStore(graph.spark, str(tmp_path)), graph.source)
    assert len(list(tmp_path.glob("mutual_counts/*/bucket=*"))) == 1


def test_refreshing_one_way_pairs_does_not_fetch_lists(graph, tmp_path, monkeypatch):
    fail_on_queued(monkeypatch, "NOT reciprocal AND size(members) > 0")
    # Synthetic events, including an unreciprocated add, its duplicate, and a null friend_id.
    event_rows = [
        (1, 95, 97, "add"),
        (1, 95, 97, "add"),
        (2, 95, None, "add"),
        (3, 98, 99, "remove"),
    ]
    events = create_df(
        graph.spark,
        event_rows,
        "event_id long, user_id long, friend_id long, event_type string",
    ).withColumn("event_time", timestamp_seconds("event_id"))
    changes_df = lists.refresh_counts(graph.source, events, str(tmp_path))
    assert collect_sorted_rows(changes_df) == [(95, 96, 0, 1), (95, 97, None, 0)]
