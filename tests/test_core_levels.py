"""Tests for how much data k-core decomposition broadcasts through the driver."""

from kithgraph.algorithms import cohesion
from kithgraph.settings import BROADCAST_ROWS
from tests.support import collect_sorted_rows


def test_earlier_updates_are_not_rebroadcast_on_every_iteration(spark, monkeypatch):
    session = spark.newSession()
    broadcast_row_counts = []
    session.conf.set(BROADCAST_ROWS.key, 1000)
    monkeypatch.setattr(
        cohesion,
        "broadcast_if_few",
        lambda df, _: broadcast_row_counts.append(df.count()) or df,
    )

    def create_cores_df(core_number, start, end):
        columns = (
            "id AS user_id",
            "5L AS friend_count",
            f"{core_number}L AS core_number",
        )
        return session.range(start, end, numPartitions=1).selectExpr(*columns)

    state = cohesion._CoreNumberState(create_cores_df(5, 0, 200))
    state.lower(create_cores_df(4, 0, 100))
    for user in range(100, 108):
        state.lower(create_cores_df(4, user, user + 1))
        current_df = state.current()
    assert collect_sorted_rows(current_df) == [
        (user, 5, 4 if user < 108 else 5) for user in range(200)
    ]
    assert sum(broadcast_row_counts) < 200
