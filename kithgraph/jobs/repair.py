"""Jobs that write corrected copies of the stored tables. The inputs are never changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from kithgraph.functions.ids import ENTRY
from kithgraph.operators.frames import union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.lists import pack_lists
from kithgraph.operators.logs import get_latest_profile_updates
from kithgraph.sources.files import check_paths
from kithgraph.sources.scratch import materialize, materialize_with_stats
from kithgraph.sources.tables import Tables, write_table


def symmetrize(
    friend_lists: DataFrame, output_path: str, split_long_lists: bool = False
) -> DataFrame:
    """Write one friend list per user, adding missing reverse edges and removing self-loops.

    Returns ``(user_id, friend_id, was_added)`` for every entry of the written table.
    """
    graph = FriendGraph(friend_lists)
    check_paths(graph.spark, [], [output_path])
    entries = materialize(graph.links.selectExpr(*ENTRY, "NOT lists AS was_added"))
    write_table(
        pack_lists(union_all([entries, graph.owners]), split_long_lists), output_path
    )
    return entries


def check_erased(tables: Tables, erased_users: DataFrame) -> None:
    """Raise if any erased user still has a profile or a friend list, or appears in a list."""
    graph_users = FriendGraph(tables["friend_lists"]).users
    referenced_users = graph_users.unionByName(
        tables["user_profiles"].select("user_id")
    )
    if reference_count := referenced_users.join(
        erased_users, "user_id", "left_semi"
    ).count():
        raise RuntimeError(
            f"{reference_count} traces of erased users remain in {tables.folder}"
        )


def _build_purge_report(
    entries: DataFrame, erased_users: DataFrame, profiles: DataFrame
) -> DataFrame:
    inputs = [
        entries,
        erased_users.selectExpr("user_id", "true AS is_erased"),
        profiles.selectExpr("user_id", "true AS had_profile"),
    ]
    is_erased = count("is_erased") > 0
    entry_count = count("friend_id")
    removed_count = when(is_erased, entry_count).otherwise(count("is_gone"))
    return (
        union_all(inputs)
        .groupBy("user_id")
        .agg(
            is_erased.alias("is_erased"),
            (count("had_profile") > 0).alias("had_profile"),
            removed_count.alias("removed_count"),
            (entry_count - removed_count).alias("remaining_count"),
        )
        .filter("is_erased OR removed_count > 0")
    )


def purge_deleted(
    friend_lists: DataFrame,
    profiles: DataFrame,
    updates: DataFrame,
    output_path: str,
    split_long_lists: bool = False,
) -> DataFrame:
    """Write friend lists and profiles, excluding users whose latest update is a delete.

    Returns ``(user_id, is_erased, had_profile, removed_count, remaining_count)`` for each erased
    user and each user whose list contained one. Both tables are written under ``output_path``, with
    one row per list unless ``split_long_lists`` is set.
    """
    graph = FriendGraph(friend_lists)
    check_paths(graph.spark, [], [output_path])
    erased_users = materialize_with_stats(
        get_latest_profile_updates(updates).filter("is_delete").select("user_id")
    )
    erased_flags = erased_users.lookup.withColumn("is_gone", lit(True))
    entries = materialize(graph.hot.join_friend(graph.entries, erased_flags, "left"))

    purged_tables = Tables(graph.spark, output_path)
    remaining = union_all(
        [entries.filter("is_gone IS NULL").select(ENTRY), graph.owners.distinct()]
    )
    retained_entries = graph.hot.join(
        remaining, erased_users.lookup, "user_id", "left_anti"
    )
    write_table(
        pack_lists(retained_entries, split_long_lists),
        purged_tables.path("friend_lists"),
    )
    write_table(
        profiles.join(erased_users.lookup, "user_id", "left_anti"),
        purged_tables.path("user_profiles"),
    )
    check_erased(purged_tables, erased_users.lookup)
    return _build_purge_report(entries, erased_users.rows, profiles)
