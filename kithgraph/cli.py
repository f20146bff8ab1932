"""Command-line interface with one subcommand per job."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from kithgraph.jobs import lists, loading, profiles, repair
from kithgraph.jobs.reports import REPORT_SIZE, ExportReports
from kithgraph.plans.catalog import get_all_queries
from kithgraph.session import session_builder
from kithgraph.sources.files import check_paths
from kithgraph.sources.store import TableStore
from kithgraph.sources.tables import Tables, write_table
from kithgraph.streaming.activity import (
    AddBacks,
    AddBursts,
    HourlyActivity,
    TrendingUsers,
)
from kithgraph.streaming.friends import PairLookups, TopPairs, YoungestFriends
from kithgraph.streaming.ingest import FriendshipIngest, ProfileIngest
from kithgraph.streaming.job import FILES_PER_BATCH

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# Maps each streaming job name to its class and the tables it is initialized from.
STREAMS = {
    "friendships": (FriendshipIngest, []),
    "profiles": (ProfileIngest, ["user_profiles"]),
    "pair-lookups": (PairLookups, ["friend_lists", "user_profiles"]),
    "top-pairs": (TopPairs, ["friend_lists"]),
    "youngest-friends": (YoungestFriends, ["friend_lists", "user_profiles"]),
    "hourly-activity": (HourlyActivity, []),
    "add-backs": (AddBacks, []),
    "add-bursts": (AddBursts, []),
    "trending-users": (TrendingUsers, []),
}


def user_id(text: str) -> int:
    """Parse a signed 64-bit user id from ASCII digits."""
    if not re.fullmatch("[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


ARGUMENTS = {
    "adjacency": {"help": "adjacency text: a file, a folder or a wildcard pattern"},
    "profiles": {"help": "profile text: a file, a folder or a wildcard pattern"},
    "input": {"help": "key-TAB-value text: a file, a folder or a wildcard pattern"},
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "output": {"help": "folder to write; must not exist"},
    "intermediate": {"help": "folder for the saved first stage; must not exist"},
    "folder": {"help": "folder that the job keeps from run to run"},
    "user_a": {"type": user_id, "help": "id of one user"},
    "user_b": {"type": user_id, "help": "id of the other user"},
    "table": {"help": "name of a table in that folder"},
    "job": {"choices": list(STREAMS)},
    "name": {"help": "name of a query, as the command 'queries' lists them"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day on which ages are taken, such as 2020-01-01 (default: today)",
    },
    "--top": {"type": int, "default": REPORT_SIZE, "help": "places in the ranking"},
    "--pair": {
        "type": user_id,
        "nargs": 2,
        "action": "append",
        "help": "one more wanted pair",
    },
    "--pair-table": {"help": "Parquet table of wanted pairs, with user_a and user_b"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad id instead of skipping it",
    },
    "--skip-unreadable-ages": {
        "dest": "unreadable_age",
        "action": "store_const",
        "const": None,
        "default": 0,
        "help": "leave out friends whose birth date is unreadable instead of giving them age 0",
    },
    "--follow": {
        "help": "folder to follow in place of the log; for friendships, adjacency text"
    },
    "--split-long-lists": {
        "action": "store_true",
        "help": "spread a long list over several rows",
    },
    "--single-file": {"action": "store_true", "help": "write one file"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping"
    },
    "--horizon": {
        "help": "forget state and ignore rows older than this, such as '30 days'"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "files to take at once",
    },
}

_commands: dict[str, tuple[Handler, list[str]]] = {}


def command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. ``usage`` is its name followed by ``ARGUMENTS`` keys."""

    def register(handler: Handler) -> Handler:
        name, *arguments = usage.split()
        _commands[name] = (handler, arguments)
        return handler

    return register


def _build_reports(spark: SparkSession, args: Arguments) -> ExportReports:
    profile_path, unreadable_age = vars(args).get("profiles"), vars(args).get(
        "unreadable_age", 0
    )
    return ExportReports(
        spark, args.adjacency, profile_path, args.strict, unreadable_age
    )


@command("mutual-friends adjacency output --pair --pair-table --strict")
def _mutual_friends(spark: SparkSession, args: Arguments) -> None:
    """Report the mutual friends of every linked pair, or of the requested pairs."""
    if args.pair and args.pair_table:
        raise ValueError("give either --pair or --pair-table")
    requested_pairs = args.pair
    if args.pair_table:
        check_paths(spark, [args.pair_table], [])
        requested_pairs = spark.read.parquet(args.pair_table)
    _build_reports(spark, args).write_mutual_friends(args.output, requested_pairs)


@command("top-pairs adjacency output intermediate --top --strict")
def _top_pairs(spark: SparkSession, args: Arguments) -> None:
    """Report the pairs with the most mutual friends."""
    _build_reports(spark, args).write_top_pairs(
        args.output, args.intermediate, args.top
    )


@command("mutual-friend-profiles adjacency output profiles user_a user_b --strict")
def _mutual_friend_profiles(spark: SparkSession, args: Arguments) -> None:
    """Report the names and states of two users' mutual friends."""
    _build_reports(spark, args).write_mutual_friend_profiles(
        args.output, args.user_a, args.user_b
    )


@command(
    "youngest-friends adjacency profiles intermediate output"
    " --as-of --top --strict --skip-unreadable-ages"
)
def _youngest_friends(spark: SparkSession, args: Arguments) -> None:
    """Report the users with the highest minimum friend age, and their addresses."""
    reports = _build_reports(spark, args)
    reports.write_top_users_by_min_friend_age(
        args.output, args.intermediate, args.as_of, args.top
    )


@command(
    "all-reports adjacency profiles folder user_a user_b --as-of --strict --skip-unreadable-ages"
)
def _all_reports(spark: SparkSession, args: Arguments) -> None:
    """Write all four reports, skipping any completed by an earlier run."""
    reports = _build_reports(spark, args)
    reports.write_all(args.folder, args.user_a, args.user_b, args.as_of).show(
        truncate=False
    )


@command("load-adjacency adjacency output --strict --split-long-lists")
def _load_adjacency(spark: SparkSession, args: Arguments) -> None:
    """Load adjacency text into a table of friend lists."""
    loading.load_adjacency(
        spark, args.adjacency, args.output, args.strict, args.split_long_lists
    )


@command("export-adjacency data output --split-long-lists")
def _export_adjacency(spark: SparkSession, args: Arguments) -> None:
    """Write the stored friend lists as adjacency text."""
    friend_lists = Tables(spark, args.data)["friend_lists"]
    loading.export_adjacency(friend_lists, args.output, args.split_long_lists)


@command("load-profiles profiles output")
def _load_profiles(spark: SparkSession, args: Arguments) -> None:
    """Load profile text into a table of profiles."""
    loading.load_profiles(spark, args.profiles, args.output)


@command("audit-lines adjacency profiles output")
def _audit_lines(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the lines that would be dropped or partially loaded, with the reason."""
    loading.quarantine_faulty_lines(spark, args.adjacency, args.profiles, args.output)


@command("sort-keyed input output --single-file")
def _sort_keyed(spark: SparkSession, args: Arguments) -> None:
    """Sort tab-separated key-value text by key."""
    loading.sort_keyed_text(spark, args.input, args.output, args.single_file)


@command("symmetrize data output --split-long-lists")
def _symmetrize(spark: SparkSession, args: Arguments) -> None:
    """Write a symmetric copy of the friend lists."""
    repair.symmetrize(
        Tables(spark, args.data)["friend_lists"], args.output, args.split_long_lists
    )


@command("purge data output --split-long-lists")
def _purge(spark: SparkSession, args: Arguments) -> None:
    """Write friend lists and profiles without the users who deleted their profile."""
    tables = Tables(spark, args.data)
    inputs = (
        tables[name] for name in ("friend_lists", "user_profiles", "profile_updates")
    )
    repair.purge_deleted(*inputs, args.output, args.split_long_lists)


@command("merge-events data folder")
def _merge_events(spark: SparkSession, args: Arguments) -> None:
    """Merge add and remove events into the stored friend lists."""
    tables = Tables(spark, args.data)
    lists.merge_events(tables["friend_lists"], tables["friend_events"], args.folder)


@command("merge-profiles data folder")
def _merge_profiles(spark: SparkSession, args: Arguments) -> None:
    """Merge profile updates into the stored profiles."""
    tables = Tables(spark, args.data)
    profiles.merge_updates(
        tables["user_profiles"], tables["profile_updates"], args.folder
    )


@command("refresh-counts data folder")
def _refresh_counts(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored mutual-friend counts from add and remove events."""
    tables = Tables(spark, args.data)
    lists.refresh_counts(tables["friend_lists"], tables["friend_events"], args.folder)


@command("stream job data folder --every --horizon --files-per-batch --as-of --follow")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on new log files in the data folder, resuming from its checkpoint."""
    tables = Tables(spark, args.data)
    job_class, seed_tables = STREAMS[args.job]
    options = {"as_of": args.as_of} if job_class is YoungestFriends else {}
    job = job_class(
        spark, args.folder, *(tables[name] for name in seed_tables), **options
    )
    path = args.follow or tables.path(job.source)
    job.start(path, args.files_per_batch, args.every, args.horizon).awaitTermination()


@command("export-table folder table output")
def _export_table(spark: SparkSession, args: Arguments) -> None:
    """Export the current snapshot of a merge or streaming job's table as plain Parquet."""
    check_paths(spark, [args.folder], [args.output])
    store = TableStore(spark, args.folder)
    write_table(store.read(store.table(args.table)), args.output)


@command("compact-table folder table")
def _compact_table(spark: SparkSession, args: Arguments) -> None:
    """Compact a stored table to drop superseded rows, and print the folders that can be deleted."""
    check_paths(spark, [args.folder], [])
    store = TableStore(spark, args.folder)
    store.compact(store.table(args.table))
    store.publish()
    for path in store.expire():
        print(path)


@command("query name data output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a data folder and write its result as Parquet."""
    query = get_all_queries().get(args.name)
    if query is None:
        raise ValueError(f"there is no query named {args.name}")
    check_paths(spark, [args.data], [args.output])
    write_table(query(spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Friendship jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 2 for usage errors and 1 for invalid paths or values."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:34}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    spark = session_builder(f"kithgraph {args.command}").getOrCreate()
    try:
        args.handler(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"kithgraph {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
