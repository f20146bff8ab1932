"""Streams end at the batch answer, however their input is cut up and wherever they stop."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from kithgraph import Tables
from kithgraph.plans import streams
from kithgraph.plans.common import AS_OF
from kithgraph.settings import BUCKET_BYTES, COMPACT_AFTER, KEPT_VERSIONS
from kithgraph.streaming import activity, friends, ingest
from tests.network import START_TIME, generate_edge_case_tables, write_table
from tests.support import (
    assert_same_table,
    build_symmetric_lists,
    create_graph,
    collect_sorted_rows,
    run_sql,
    get_selected_params,
    started,
)

# Each job with the stored tables that it starts from, and the statement of where it must end.
JOBS = {
    ingest.FriendshipIngest: ([], streams.STREAM_ADJACENCY_INGEST_SQL),
    ingest.ProfileIngest: (["user_profiles"], streams.STREAM_PROFILE_INGEST_SQL),
    friends.PairLookups: (
        ["friend_lists", "user_profiles"],
        streams.STREAM_PAIR_LOOKUPS_SQL,
    ),
    friends.TopPairs: (["friend_lists"], streams.STREAM_TOP_PAIRS_SQL),
    friends.YoungestFriends: (
        ["friend_lists", "user_profiles"],
        streams.STREAM_MIN_FRIEND_AGE_SQL,
    ),
    activity.HourlyActivity: ([], streams.STREAM_HOURLY_ACTIVITY_SQL),
    activity.AddBacks: ([], streams.STREAM_ADD_BACKS_SQL),
    activity.AddBursts: ([], streams.STREAM_ADD_BURSTS_SQL),
    activity.TrendingUsers: ([], streams.STREAM_TRENDING_USERS_SQL),
}

LATE_EVENTS_SQL = """
SELECT DISTINCT * FROM friend_events WHERE arrived_at > event_time + INTERVAL 24 HOUR"""


def run_until_crash(job, inbox, after_publishing):
    """Run the job until it dies in its next batch, just before or just after publishing it."""
    open_store = job.store

    def open_doomed_store():
        store = open_store()
        publish = store.publish

        def publish_and_die(batch_id):
            if after_publishing:
                publish(batch_id)
            raise RuntimeError("power cut")

        store.publish = publish_and_die
        return store

    job.store = open_doomed_store
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(inbox)


@pytest.fixture(scope="module")
def survivors(request, spark, odd_dir, tmp_path_factory):
    """Each job after three files out of order, two crashes and a restart for each step."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    for setting in (BUCKET_BYTES, COMPACT_AFTER, KEPT_VERSIONS):
        session.conf.set(setting.key, 1)
    tables = Tables(session, odd_dir)
    root = tmp_path_factory.mktemp("streams")

    def run(job_type):
        folder = root / job_type.__name__
        inbox = folder / "inbox.parquet"
        log = generate_edge_case_tables()[job_type.source]
        stored = [tables[name] for name in JOBS[job_type][0]]
        options = {"as_of": AS_OF} if job_type is friends.YoungestFriends else {}

        def restarted():
            return job_type(session, str(folder), *stored, **options)

        write_table(inbox / "0.parquet", job_type.source, log[0::3])
        restarted().catch_up(str(inbox))
        write_table(inbox / "1.parquet", job_type.source, log[1::3])
        run_until_crash(restarted(), str(inbox), after_publishing=False)
        run_until_crash(restarted(), str(inbox), after_publishing=True)
        write_table(inbox / "2.parquet", job_type.source, log[2::3])
        restarted().catch_up(str(inbox))
        return restarted()

    with started(get_selected_params(request, "job_type"), run) as running:
        yield running


@pytest.mark.parametrize("job_type", JOBS)
def test_batches_and_crashes_do_not_change_the_stored_table(
    survivors, odd_dir, job_type
):
    store = survivors[job_type].result().store()
    stored = store.read(store.table(job_type.output.name))
    assert_same_table(stored.toArrow(), run_sql(JOBS[job_type][1], odd_dir))


@pytest.mark.parametrize("job_type", [activity.HourlyActivity])
def test_events_over_a_day_late_are_set_aside_once(survivors, odd_dir, job_type):
    late = survivors[job_type].result().store().read(activity.LATE_EVENTS)
    assert_same_table(late.toArrow(), run_sql(LATE_EVENTS_SQL, odd_dir))


def make_add_event(number, minutes):
    time = START_TIME + timedelta(minutes=minutes)
    return (number, 1, 100 + number, "add", time, time)


def test_a_late_add_joins_two_flagged_sessions(spark, tmp_path):
    adds = [make_add_event(number, 5 * number) for number in range(21)]
    job = activity.AddBursts(spark, str(tmp_path))
    write_table(tmp_path / "inbox" / "0.parquet", job.source, adds[:10] + adds[11:])
    assert collect_sorted_rows(
        job.catch_up(f"{tmp_path}/inbox").select("add_count")
    ) == [(10,), (10,)]
    write_table(tmp_path / "inbox" / "1.parquet", job.source, adds[9:11])
    assert collect_sorted_rows(
        job.catch_up(f"{tmp_path}/inbox").select("add_count")
    ) == [(21,)]


def test_a_session_of_days_is_extended_and_older_ones_stay(cramped, tmp_path):
    old = [make_add_event(number, number) for number in range(10)]
    endless = [make_add_event(number, 5 * number) for number in range(100, 1000)]
    job = activity.AddBursts(cramped, str(tmp_path))
    for number, events in enumerate([old + endless[:-1], endless[-1:]]):
        write_table(tmp_path / "inbox" / f"{number}.parquet", job.source, events)
        bursts = job.catch_up(f"{tmp_path}/inbox")
    assert collect_sorted_rows(bursts.select("add_count", "target_count")) == [
        (10, 10),
        (900, 900),
    ]


def test_an_unchanged_pair_takes_the_place_of_a_fallen_leader(spark, tmp_path):
    lists = build_symmetric_lists([(1, 2), (1, 3), (2, 3), (7, 8), (7, 9), (8, 9)])
    job = friends.TopPairs(spark, str(tmp_path), create_graph(spark, lists).source, k=1)
    write_table(
        tmp_path / "inbox" / "0.parquet",
        job.source,
        [(0, 1, 3, "remove", START_TIME, START_TIME)],
    )
    assert collect_sorted_rows(job.catch_up(f"{tmp_path}/inbox")) == [(1, 2, 3, 1)]


def test_a_horizon_lets_go_of_older_state_and_rows(cramped, tmp_path):
    month = 30 * 24 * 60
    job = activity.HourlyActivity(cramped, str(tmp_path))
    on_time = [make_add_event(0, 0), make_add_event(1, month)]
    late = [make_add_event(2, 0), make_add_event(3, month - 1)]
    for number, events in enumerate([on_time, late]):
        write_table(tmp_path / "inbox" / f"{number}.parquet", job.source, events)
        job.start(f"{tmp_path}/inbox", horizon="10 days").awaitTermination()
    assert (
        collect_sorted_rows(job.result().select("add_count", "active_users"))
        == [(1, 1)] * 3
    )


def test_trends_keep_a_row_per_day_and_no_state_and_count_a_very_late_add(
    spark, tmp_path
):
    job = activity.TrendingUsers(spark, str(tmp_path))
    days = [START_TIME + timedelta(days=number) for number in range(99)]
    on_time = [
        (number, 1, 9, "add", days[n], days[n])
        for number, n in enumerate([0, 0, 3, 90])
    ]
    for number, events in enumerate([on_time, [(9, 2, 9, "add", days[8], days[98])]]):
        write_table(tmp_path / "inbox" / f"{number}.parquet", job.source, events)
        query = job.start(f"{tmp_path}/inbox")
        query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert job.store().read(activity.DAILY_ADDS).count() == 4
    counts = [row.adder_count for row in job.result().orderBy("window_start").collect()]
    assert counts == [1] * 8 + [2] * 2 + [1] * 12


def test_friendships_are_found_across_text_files_as_they_land(spark, tmp_path):
    job = ingest.FriendshipIngest(spark, f"{tmp_path}/job")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "b.txt").write_text("user\tfriends\n1\t2,3,x\n2\t1\n")
    assert collect_sorted_rows(job.catch_up(str(inbox))) == [(1, 2, None)]
    (inbox / "a.txt").write_text("3\t1,2,3\n2\t1\n")
    assert collect_sorted_rows(job.catch_up(str(inbox))) == [(1, 2, None), (1, 3, None)]


@pytest.mark.parametrize("stateful", [activity.HourlyActivity, friends.PairLookups])
def test_a_horizon_bounds_every_piece_of_state(cramped, odd_dir, tmp_path, stateful):
    tables = Tables(cramped, odd_dir)
    starts_from, statement = JOBS[stateful]
    job = stateful(cramped, str(tmp_path), *(tables[name] for name in starts_from))
    query = job.start(tables.path(job.source), horizon="1 day")
    query.awaitTermination()
    removed = [
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    ]
    assert removed and all(removed)
    assert_same_table(job.result().toArrow(), run_sql(statement, odd_dir))


def test_lines_without_a_time_take_no_horizon(spark, tmp_path):
    with pytest.raises(ValueError, match="no time"):
        ingest.FriendshipIngest(spark, f"{tmp_path}/job").start(
            str(tmp_path), horizon="1 day"
        )
