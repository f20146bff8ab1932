"""Merges tolerate any batching, order, replay or interruption; repair output matches its report."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kithgraph import Tables, settings
from kithgraph.jobs import lists, profiles, repair
from kithgraph.plans import maintenance
from kithgraph.plans import sql_parts as sql
from kithgraph.sources import store as stores
from kithgraph.sources.store import TableStore
from kithgraph.sources.tables import SCHEMAS
from tests.network import START_TIME
from tests.support import (
    assert_same_table,
    build_symmetric_lists,
    create_df,
    create_graph,
    read_rows,
    collect_sorted_rows,
    run_sql,
    read_stored_lists,
)

FINAL_COUNTS_SQL = f"""
WITH {sql.STORED_EDGES_CTES}, {sql.EVENTS_CTES}, {sql.FINAL_EDGES_CTES}
SELECT * FROM {sql.mutual_counts_sql("final_entries")}"""


def split_log_newest_first(log_df, time_col):
    is_newer = f"{time_col} > TIMESTAMP '2020-01-02 12:00:00Z'"
    return log_df.filter(is_newer), log_df.filter(f"NOT {is_newer}")


def stop(*_):
    raise KeyboardInterrupt


def test_event_merge_handles_out_of_order_batches_interruption_and_replay(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_dir)
    store_dir = str(tmp_path)
    newer, older = split_log_newest_first(tables["friend_events"], "event_time")
    merged = lists.merge_events(tables["friend_lists"], newer, store_dir)
    published_rows = collect_sorted_rows(merged.drop("last_added_at"))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TableStore, "publish", stop)
        lists.merge_events(tables["friend_lists"], older, store_dir)
    assert (
        collect_sorted_rows(lists.current_graph(TableStore(spark, store_dir)).listed)
        == published_rows
    )

    expected = run_sql(maintenance.MERGE_FRIEND_EVENTS_SQL, odd_dir)
    for batch in (older, tables["friend_events"]):
        merged = lists.merge_events(tables["friend_lists"], batch, store_dir)
        assert_same_table(merged.toArrow(), expected)

    invalid_events_sql = """SELECT DISTINCT * FROM friend_events
        WHERE friend_id IS NULL OR coalesce(event_type, '') NOT IN ('add', 'remove')"""
    quarantined_df = TableStore(spark, store_dir).read(lists.INVALID_EVENTS)
    assert_same_table(quarantined_df.toArrow(), run_sql(invalid_events_sql, odd_dir))


def test_profile_merge_handles_out_of_order_batches_and_replay(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    store_dir = str(tmp_path)
    newer, older = split_log_newest_first(tables["profile_updates"], "changed_at")
    profiles.merge_updates(tables["user_profiles"], newer, store_dir)
    expected = run_sql(maintenance.UPSERT_PROFILES_SQL, odd_dir)
    for batch in (older, tables["profile_updates"]):
        merged = profiles.merge_updates(tables["user_profiles"], batch, store_dir)
        assert_same_table(merged.toArrow(), expected)

    deleted_df = (
        TableStore(spark, store_dir).read(profiles.PROFILES).filter("is_delete")
    )
    assert set(
        collect_sorted_rows(deleted_df.select("first_name", "address", "zipcode"))
    ) == {(None, None, None)}


def test_single_event_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    store_dir = str(tmp_path)
    overrides = {
        settings.BUCKET_BYTES: 1,
        settings.COMPACT_AFTER: 1,
        settings.RECOUNT_PERCENT: 10_000,
    }
    for setting, value in overrides.items():
        session.conf.set(setting.key, value)
    friend_lists = create_graph(
        session, build_symmetric_lists((user, user + 1) for user in range(0, 200, 2))
    ).source

    def apply_event(event_id, event_type):
        events = create_df(
            session,
            [(event_id, 0, 0, event_type, START_TIME, START_TIME)],
            SCHEMAS["friend_events"],
        )
        return collect_sorted_rows(
            lists.refresh_counts(friend_lists, events, store_dir)
        )

    assert apply_event(1, "add") == [(0, 0, None, 0), (0, 1, 0, 1)]
    paths_before = set(tmp_path.glob("*/*/bucket=*"))
    buckets_read = set()
    original_scan = TableStore._scan

    def scan_spy(*args):
        df = original_scan(*args)
        buckets_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(TableStore, "_scan", scan_spy)
    assert apply_event(2, "remove") == [(0, 0, 0, None), (0, 1, 1, 0)]
    buckets_written = {
        path.name for path in set(tmp_path.glob("*/*/bucket=*")) - paths_before
    }
    assert len({path.name for path in paths_before}) == 8
    assert len(buckets_written) == 1 and len(buckets_read) <= 2


@pytest.mark.parametrize("same_run", [True, False])
def test_expire_removes_or_reports_files_with_deleted_profile(
    cramped, tmp_path, monkeypatch, same_run
):
    # Synthetic profiles with only the id and first name populated.
    profile_rows = [(user, f"Name{user}", *[""] * 8) for user in range(9)]
    deletion = (1, 4, True, "Name4", *[""] * 8, START_TIME, START_TIME)
    profiles.merge_updates(
        create_df(cramped, profile_rows, SCHEMAS["user_profiles"]),
        create_df(cramped, [deletion], SCHEMAS["profile_updates"]),
        str(tmp_path),
    )
    if not same_run:
        monkeypatch.setattr(stores, "_own_pieces", {})
    store = TableStore(cramped, str(tmp_path))
    store.compact(profiles.PROFILES)
    store.publish()

    def find_deleted_profile_dirs():
        names_by_file = {
            f: pq.read_table(f)["first_name"].to_pylist()
            for f in tmp_path.rglob("*.parquet")
        }
        return {
            f"file:{file.parent}"
            for file, names in names_by_file.items()
            if "Name4" in names
        }

    assert store.expire(versions=2) == [] and find_deleted_profile_dirs()
    manual_cleanup_dirs = store.expire()
    assert (
        find_deleted_profile_dirs() <= set(manual_cleanup_dirs)
        and bool(find_deleted_profile_dirs()) != same_run
    )
    assert profiles.current_profiles(TableStore(cramped, str(tmp_path))).count() == 8


def test_incremental_recount_matches_full_recount(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set(lists.RECOUNT_PERCENT.key, 10_000)
    tables = Tables(session, odd_dir)
    store_dir = str(tmp_path)
    events = tables["friend_events"]
    for user_filter in ("user_id NOT IN (4, 71)", "user_id IN (4, 71)"):
        assert lists.refresh_counts(
            tables["friend_lists"], events.filter(user_filter), store_dir
        ).count()
    assert lists.refresh_counts(tables["friend_lists"], events, store_dir).count() == 0
    counts = TableStore(session, store_dir).read(lists.MUTUAL_COUNTS)
    assert_same_table(counts.toArrow(), run_sql(FINAL_COUNTS_SQL, odd_dir))


def test_hub_list_change_recounts_only_affected_pairs(cramped, tmp_path):
    star = build_symmetric_lists(
        [*((0, user) for user in range(1, 100)), (5, 6), (7, 500)]
    )
    event_rows = [
        (1, 0, 500, "add", START_TIME, START_TIME),
        (2, 0, 6, "remove", START_TIME, START_TIME),
    ]
    events = create_df(cramped, event_rows, SCHEMAS["friend_events"])
    changes_df = lists.refresh_counts(
        create_graph(cramped, star).source, events, str(tmp_path)
    )
    assert collect_sorted_rows(changes_df) == [
        (0, 5, 1, 0),
        (0, 6, 1, 0),
        (0, 7, 0, 1),
        (0, 500, None, 0),
    ]
    assert lists.affected_pairs(TableStore(cramped, str(tmp_path)), events).count == 4


def test_symmetrize_writes_one_row_per_user_and_is_idempotent(spark, odd_dir, tmp_path):
    repair.symmetrize(Tables(spark, odd_dir)["friend_lists"], f"{tmp_path}/once")
    repaired_df = spark.read.parquet(f"{tmp_path}/once")
    edges = [
        (u, v)
        for u, friends in read_stored_lists(odd_dir).items()
        for v in friends
        if u != v
    ]
    empty_lists = {row["user_id"]: () for row in read_rows(odd_dir, "friend_lists")}
    expected = empty_lists | build_symmetric_lists(edges)
    assert collect_sorted_rows(repaired_df) == sorted(
        (user, sorted(ids)) for user, ids in expected.items()
    )
    assert (
        repair.symmetrize(repaired_df, f"{tmp_path}/twice").filter("was_added").count()
        == 0
    )


def test_purge_removes_only_erased_users(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    output_dir = f"{tmp_path}/purged"
    report = repair.purge_deleted(
        tables["friend_lists"],
        tables["user_profiles"],
        tables["profile_updates"],
        output_dir,
    )
    erased_users = report.filter("is_erased").select("user_id")
    erased_ids = {user for (user,) in erased_users.collect()}

    expected_lists = {
        u: ids - erased_ids
        for u, ids in read_stored_lists(odd_dir).items()
        if u not in erased_ids
    }
    assert read_stored_lists(output_dir) == {
        user: ids for user, ids in expected_lists.items() if ids
    }
    expected_profiles = [
        row
        for row in collect_sorted_rows(tables["user_profiles"])
        if row[0] not in erased_ids
    ]
    assert (
        collect_sorted_rows(Tables(spark, output_dir)["user_profiles"])
        == expected_profiles
    )
    with pytest.raises(RuntimeError, match="erased users remain"):
        repair.check_erased(tables, erased_users)
