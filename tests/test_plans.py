"""Check the physical plan properties that queries need to scale to large tables."""

import re
from unittest.mock import Mock

import pytest

from kithgraph.operators import overlap
from kithgraph.plans import pairs, people, report_steps, structure
from kithgraph.plans.common import load_stored_graph
from kithgraph.settings import BROADCAST_ROWS
from kithgraph.sources.sizes import broadcast_if_few
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_mutual_friend_counts_uses_three_shuffles_and_reuses_one(
    large, small_dir, plan_of
):
    counts = pairs.mutual_friend_counts(large, small_dir)
    counts.collect()
    plan = plan_of(counts).partition("Initial Plan")[0]
    assert (plan.count("- Exchange"), plan.count("ReusedExchange")) == (3, 1)
    assert not re.search("Aggregate|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query", [people.mutual_friend_states, structure.user_clustering]
)
def test_lists_are_intersected_only_once(large, odd_dir, plan_of, query, monkeypatch):
    materialize_spy = Mock(wraps=overlap.materialize_if_large)
    monkeypatch.setattr(overlap, "materialize_if_large", materialize_spy)
    dfs = [
        query(large, odd_dir),
        *(call.args[0] for call in materialize_spy.call_args_list),
    ]
    assert "".join(map(plan_of, dfs)).count("array_intersect") == 1


def test_top_k_avoids_global_sort(large, small_dir, plan_of):
    plan = plan_of(report_steps.top_k_users(large, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert "partial_min" in plan


def test_per_state_ranking_applies_limit_before_shuffle(large, small_dir, plan_of):
    plan = plan_of(people.top_min_friend_age_per_state(large, small_dir))
    assert "row_number(), 10, Partial" in plan


def test_labels_read_only_three_profile_columns(large, small_dir, plan_of):
    plan = plan_of(pairs.friend_labels(large, small_dir))
    assert "ReadSchema: struct<user_id:bigint,first_name:string,state:string>" in plan


def test_two_hop_paths_are_exploded_after_shuffle(large, small_dir, plan_of):
    plan_tree = plan_of(structure.friend_suggestions(large, small_dir)).split("\n\n")[0]
    assert plan_tree.index("Generate") < plan_tree.index("Exchange")


def test_path_endpoints_are_shuffled_as_plain_arrays(large, small_dir, plan_of):
    plan = plan_of(structure.friend_suggestions(large, small_dir))
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\n(Input .*)", plan))
    assert "end_id#" in shuffle_inputs and " ends#" not in shuffle_inputs


def test_pinned_lists_avoid_reshuffle_and_are_unpersisted_on_exit(
    cramped, odd_dir, plan_of
):
    lists = load_stored_graph(cramped, odd_dir).friend_sets
    users_df = cramped.range(40).toDF("user_id")
    expected = collect_sorted_rows(lists.send(users_df))
    with lists.pinned():
        assert collect_sorted_rows(lists.send(users_df)) == expected
        downstream_plan, cache_scan, _ = plan_of(lists.send(users_df)).partition(
            "InMemoryTableScan"
        )
    assert cache_scan and "Exchange" not in downstream_plan
    assert "InMemoryTableScan" not in plan_of(lists.send(users_df))


def test_broadcasts_only_within_row_threshold(large, plan_of):
    def get_join_plan(max_rows):
        return plan_of(
            large.range(9).join(broadcast_if_few(large.range(3), max_rows), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(BROADCAST_ROWS.default)
    assert "Broadcast" not in get_join_plan(BROADCAST_ROWS.default + 1)
