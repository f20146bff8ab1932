"""Test that the youngest-friend query scales its partition count to keep partition size bounded."""

import re

from kithgraph.operators.profiles import find_youngest_friends
from kithgraph.plans.common import load_stored_graph
from kithgraph.sources import sizes
from tests.support import collect_sorted_rows, read_stored_lists


def test_ages_are_joined_and_aggregated_in_partitions_of_bounded_size(
    cramped, odd_dir, monkeypatch, capsys
):
    graph = load_stored_graph(cramped, odd_dir)
    num_partitions = cramped.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        sizes, "TASK_BYTES", sizes.input_bytes(graph.source) / (num_partitions - 0.5)
    )
    result_df = find_youngest_friends(
        graph, cramped.range(90).selectExpr("id AS user_id", "id % 7 AS age")
    )
    result_df.explain()
    plan = capsys.readouterr().out
    for key in ("friend_id", "user_id"):
        assert re.search(rf"partitioning\({key}\S+ \S+ {num_partitions}\)", plan)

    lists = read_stored_lists(odd_dir)
    friend_ages = {
        user: [(v % 7, v) for v in friend_ids if 0 <= v < 90]
        for user, friend_ids in lists.items()
    }
    assert collect_sorted_rows(result_df) == sorted(
        (user, *min(age_id_pairs))
        for user, age_id_pairs in friend_ages.items()
        if age_id_pairs
    )
