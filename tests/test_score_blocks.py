"""Test that a PageRank iteration sends one message per block pair rather than one per edge."""

import pytest

from kithgraph.algorithms.diffusion import page_rank
from tests.support import create_graph, capture_scratch_tables

RING_WITH_HUB = {
    0: set(range(70)),
    **{user: {0, user % 60 + 1, -5} for user in range(1, 61)},
}


@pytest.mark.parametrize("lists", [RING_WITH_HUB, {1: {2}, 3: set()}])
def test_page_rank_matches_reference_and_sends_scores_as_arrays(
    cramped, lists, monkeypatch
):
    users = set(lists).union(*lists.values())
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(3):
        contributions = dict.fromkeys(users, 0)
        for user, score in scores.items():
            targets = lists.get(user, set()) - {user} or users
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            user: 0.15 / len(users) + 0.85 * total
            for user, total in contributions.items()
        }

    scratch_tables = capture_scratch_tables(monkeypatch)
    result_df = page_rank(create_graph(cramped, lists), iterations=3)
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-12)
    assert ("sums", "array<double>") in scratch_tables[-2].dtypes
    assert sum("score" in table.columns for table in scratch_tables) == 1
