"""Test that trends are ranked per range of weeks, so only top candidates expand to weekly rows."""

from unittest.mock import Mock

from kithgraph.streaming.activity import TrendingUsers
from tests.support import create_df, collect_sorted_rows


def test_only_top_candidates_are_expanded_to_weekly_windows(
    spark, tmp_path, monkeypatch
):
    daily_adds = [
        *((target, -1, 100) for target in range(300)),
        (299, -1, 102),
        (299, -2, 102),
    ]
    job = TrendingUsers(spark, str(tmp_path))
    ranking_spy = Mock(wraps=job._leaders)
    monkeypatch.setattr(job, "_leaders", ranking_spy)
    store = job.store()
    job.update(
        store, create_df(spark, daily_adds, "friend_id long, user_id long, day int")
    )

    top_ranked_df = store.read(job.output).filter("place = 1")
    assert [row[2:] for row in collect_sorted_rows(top_ranked_df)] == [(0, 1)] * 2 + [
        (299, 2)
    ] * 7
    assert ranking_spy.call_args_list[0].args[0].count() < 100
