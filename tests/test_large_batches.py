"""Large event batches are merged without shuffling stored entries as individual rows."""

from kithgraph.jobs import lists
from kithgraph.jobs.merging import upsert_newer
from kithgraph.plans.common import table
from kithgraph.sources import sizes
from kithgraph.sources.store import Table, TableStore
from tests.support import create_df, collect_sorted_rows, capture_scratch_tables


def test_large_batch_upserts_only_newer_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_BYTES", 1000)
    target = Table("values", "id long, version long, value string", keys=("id",))
    store = TableStore(spark, str(tmp_path))
    existing_rows = [
        (0, None, "old"),
        (1, 4, "old"),
        (2, 5, "old"),
        (3, 6, "old"),
        (9, 1, "old"),
    ]
    store.replace(target, create_df(spark, existing_rows, target.schema))
    updates_df = spark.range(10_000).selectExpr(
        "id % 5 AS id", "id % 6 AS version", "'new' AS value"
    )
    scratch_tables = capture_scratch_tables(monkeypatch)

    upserted_rows = collect_sorted_rows(
        upsert_newer(store, target, updates_df, ["version"])
    )
    assert upserted_rows == [(0, 5, "new"), (1, 5, "new"), (4, 5, "new")]
    assert (
        collect_sorted_rows(upsert_newer(store, target, updates_df, ["version"])) == []
    )
    assert collect_sorted_rows(store.read(target)) == sorted(
        upserted_rows + existing_rows[2:]
    )
    assert not scratch_tables


def test_changes_are_applied_per_list_without_anti_join(
    cramped, odd_dir, tmp_path, monkeypatch, capsys
):
    friend_lists, events = (
        table(cramped, odd_dir, name) for name in ("friend_lists", "friend_events")
    )
    for parity in range(2):
        lists.merge_events(
            friend_lists, events.filter(f"event_id % 2 = {parity}"), str(tmp_path)
        )
    store = TableStore(cramped, str(tmp_path))
    scratch_tables = capture_scratch_tables(monkeypatch)

    expected = (
        store.read(lists.ENTRIES).filter("is_present").select("user_id", "friend_id")
    )
    assert collect_sorted_rows(
        lists.current_graph(store).lists.entries()
    ) == collect_sorted_rows(expected)
    scratch_tables[0].explain()
    assert "LeftAnti" not in capsys.readouterr().out
