"""A frequently added user (a hot key) does not cause add timelines to be computed twice."""

from datetime import datetime

from kithgraph.learning.links import _get_first_adds
from kithgraph.sources.tables import SCHEMAS
from tests.support import create_df, collect_sorted_rows, capture_scratch_tables


def test_senders_are_scanned_once_with_hub_recipient(cramped, monkeypatch, capsys):
    adds = [*((user, 0) for user in range(1, 51)), (0, 1), (1, 2)]
    timestamps = [datetime(2020, 1, 1, 0, 0, second) for second in range(len(adds))]
    rows = [
        (i, *add, "add", timestamps[i], timestamps[i]) for i, add in enumerate(adds)
    ]
    scratch_tables = capture_scratch_tables(monkeypatch)
    result_df = _get_first_adds(create_df(cramped, rows, SCHEMAS["friend_events"]))
    for df in (*scratch_tables, result_df):
        df.explain()
    assert capsys.readouterr().out.count("max(last_sent_at") == 1

    expected = [
        (user, 0, None, user - 1 or None, None, user == 1) for user in range(1, 51)
    ]
    assert collect_sorted_rows(result_df) == sorted(
        [*expected, (1, 2, 1, None, 51_000_000, False)]
    )
