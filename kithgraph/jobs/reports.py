"""Generate the four text reports from an adjacency export and a profile export."""

import json
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from kithgraph.operators import layouts
from kithgraph.operators.frames import create_literal_df, union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.logs import get_requested_pairs
from kithgraph.operators.mutual import (
    MutualFriends,
    compare_users,
    collect_sorted_labels,
)
from kithgraph.operators.parsing import parse_lists, parse_profiles
from kithgraph.operators.profiles import (
    get_profile_labels,
    compute_min_friend_ages,
    with_addresses,
)
from kithgraph.operators.ranking import by_mutual_count, top_pairs, top_users
from kithgraph.sources import files
from kithgraph.sources.scratch import (
    materialize,
    materialize_if_large,
    allocate_scratch_folder,
)
from kithgraph.sources.sizes import broadcast_if_few
from kithgraph.sources.text import (
    read_keyed_text,
    read_lines,
    read_ordered_lines,
    write_keyed_text,
)

REPORT_SIZE = 10


def pair_table(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Create a ``(user_a, user_b)`` DataFrame from literal id pairs."""
    ids = array(*(lit([id_a, id_b]) for id_a, id_b in pairs)).cast("array<array<long>>")
    return create_literal_df(spark, pair=explode(ids)).selectExpr(
        "pair[0] AS user_a", "pair[1] AS user_b"
    )


class ExportReports:
    """Writes reports for one text export, reusing intermediate results across reports.

    Each input is a text file, a folder of text files, or a ``.parquet`` table of captured lines.
    Every method fails fast if one of its output folders already exists.

    Args:
        strict: fail on a malformed id in the adjacency text instead of skipping it.
        unreadable_age: fallback age for friends with an unparseable birth date; None excludes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        adjacency_path: str,
        profile_path: str | None = None,
        strict: bool = False,
        unreadable_age: int | None = 0,
    ):
        inputs = (
            [adjacency_path] if profile_path is None else [adjacency_path, profile_path]
        )
        files.check_paths(spark, inputs, outputs=[])
        self.spark = spark
        self.adjacency_path = adjacency_path
        self.profile_path = profile_path
        self.strict = strict
        self.unreadable_age = unreadable_age
        self._count_lines: DataFrame | None = None

    def write_mutual_friends(
        self,
        output: str,
        requested: DataFrame | Iterable[tuple[int, int]] | None = None,
    ) -> None:
        """Write the mutual friends of each linked pair, optionally filtered to ``requested``.

        ``requested`` is literal pairs or a ``(user_a, user_b)`` DataFrame; ids may be in any order.
        """
        self._check(output)
        if requested is None:
            mutual = MutualFriends.of_all_pairs(self._graph)
        else:
            requested_df = (
                requested
                if isinstance(requested, DataFrame)
                else pair_table(self.spark, requested)
            )
            pairs = get_requested_pairs(requested_df, with_self_pairs=True)
            mutual = MutualFriends.of_wanted(self._graph, pairs)
        lines = layouts.format_pair_report(
            mutual.arrays(), layouts.format_id_list("mutual_friends")
        )
        # Materialize because a sort reads its input twice, first to sample range partition bounds.
        report = materialize(
            lines.selectExpr(
                "result_key", "result_value", "size(mutual_friends) AS count"
            )
        )
        if requested is None:
            self._count_lines = report.selectExpr(
                "result_key", "string(count) AS result_value"
            )
        write_keyed_text(report, output)

    def write_top_pairs(
        self, output: str, intermediate: str, k: int = REPORT_SIZE
    ) -> None:
        """Write the top ``k`` pairs by mutual friends, staging all counts in ``intermediate``."""
        self._check(output, intermediate, k=k)
        count = col("mutual_count")
        lines = self._count_lines
        if lines is None:
            lines = layouts.format_pair_report(
                MutualFriends.of_all_pairs(self._graph).counts(), count
            )
        write_keyed_text(lines, intermediate, order_by=None)

        staged = read_keyed_text(self.spark, intermediate)
        ranked = top_pairs(layouts.parse_pair_report(staged, "mutual_count", "long"), k)
        report = layouts.format_pair_report(ranked, count)
        write_keyed_text(report, output, order_by=by_mutual_count(), single_file=True)

    def write_mutual_friend_profiles(
        self, output: str, user_a: int, user_b: int
    ) -> None:
        """Write the names and states of two users' mutual friends. Each input is scanned once."""
        self._check(output, needs_profiles=True)
        comparison = compare_users(FriendGraph(self._lists()), user_a, user_b)
        pair_columns = {
            "user_a": lit(min(user_a, user_b)),
            "user_b": lit(max(user_a, user_b)),
        }
        mutual_labels = (
            get_profile_labels(self._profiles(comparison.common))
            .withColumnRenamed("user_id", "friend_id")
            .agg(collect_sorted_labels().alias("friend_labels"))
            .withColumns(pair_columns)
            .filter(lit(comparison.is_linked))
        )
        report = layouts.format_pair_report(
            mutual_labels, layouts.format_label_list("friend_labels")
        )
        write_keyed_text(report, output, order_by=None)

    def write_top_users_by_min_friend_age(
        self, output: str, intermediate: str, as_of: date, k: int = REPORT_SIZE
    ) -> None:
        """Write the top ``k`` users by minimum friend age, with their addresses.

        The ranking is staged in ``intermediate`` before addresses are joined.
        """
        self._check(output, intermediate, k=k, needs_profiles=True)
        min_ages = compute_min_friend_ages(
            self._graph, self._profiles(), as_of, self.unreadable_age
        )
        age_lines = layouts.format_user_report(
            top_users(min_ages, k), col("min_friend_age")
        )
        write_keyed_text(age_lines, intermediate, order_by=None)

        staged = layouts.parse_user_report(read_keyed_text(self.spark, intermediate))
        ranked = staged.select("user_id", "min_friend_age")
        enriched = with_addresses(ranked, self._profiles(broadcast_if_few(ranked, k)))
        report = layouts.format_user_report(enriched, layouts.format_address_and_age())
        write_keyed_text(report, output, single_file=True)

    def write_all(self, root: str, user_a: int, user_b: int, as_of: date) -> DataFrame:
        """Write each report to its own folder under ``root``, and return ``(report, line_count)``.

        Each report is written to a hidden staging folder and renamed on completion. A rerun with
        the same arguments skips the completed reports and writes the rest.
        """
        self._check(needs_profiles=True)
        self._claim(
            root, {"users": sorted([user_a, user_b]), "as_of": as_of.isoformat()}
        )
        scratch_path = allocate_scratch_folder(self.spark, "intermediate").path
        writers = {
            "mutual_friends_report": self.write_mutual_friends,
            "top_pairs_by_mutual_count": partial(
                self.write_top_pairs, intermediate=f"{scratch_path}/counts"
            ),
            "mutual_friend_profiles": partial(
                self.write_mutual_friend_profiles, user_a=user_a, user_b=user_b
            ),
            "top_users_by_min_friend_age": partial(
                self.write_top_users_by_min_friend_age,
                intermediate=f"{scratch_path}/ages",
                as_of=as_of,
            ),
        }
        for name, writer in writers.items():
            if not files.exists(self.spark, f"{root}/{name}/_SUCCESS"):
                self._publish(root, name, writer)
        return union_all(self._line_count(root, name) for name in writers)

    def _publish(self, root: str, name: str, writer: Callable[[str], None]) -> None:
        attempt_id = f"{name}-{uuid4().hex}"
        staging_path = f"{root}/_draft-{attempt_id}"
        final_path = f"{root}/{name}"
        writer(staging_path)
        if files.exists(self.spark, final_path):
            # Object stores rename file by file, so an interrupted run can leave a partial report.
            files.rename(self.spark, final_path, f"{root}/_unfinished-{attempt_id}")
        files.rename(self.spark, staging_path, final_path)

    def _line_count(self, root: str, name: str) -> DataFrame:
        lines = read_lines(self.spark, f"{root}/{name}")
        return lines.select(lit(name).alias("report"), F.count("*").alias("line_count"))

    def _claim(self, root: str, parameters: dict) -> None:
        """Write or validate the run manifest so a restart cannot mix reports across configs."""
        inputs = [
            files.qualify_path(self.spark, p)
            for p in (self.adjacency_path, self.profile_path)
        ]
        options = {"strict": self.strict, "unreadable_age": self.unreadable_age}
        manifest = {"inputs": inputs, **options, **parameters}
        manifest_path = f"{root}/_run.json"
        if not files.exists(self.spark, manifest_path):
            files.write_metadata_file(self.spark, manifest_path, json.dumps(manifest))
        elif (
            existing := json.loads(files.read_metadata_file(self.spark, manifest_path))
        ) != manifest:
            raise ValueError(
                f"{root} holds the reports of a run with other arguments: {existing}"
            )

    def _check(
        self, *outputs: str, k: int = REPORT_SIZE, needs_profiles: bool = False
    ) -> None:
        if k < 1:
            raise ValueError(f"a ranking needs at least one place, not {k}")
        if needs_profiles and self.profile_path is None:
            raise ValueError("this report needs a profile path")
        files.check_paths(self.spark, [], list(outputs))

    @cached_property
    def _graph(self) -> FriendGraph:
        """The friend graph, materialized if large so hub detection and reports share one parse."""
        return FriendGraph(materialize_if_large(self._lists()))

    def _lists(self) -> DataFrame:
        return parse_lists(read_lines(self.spark, self.adjacency_path), self.strict)

    def _profiles(self, users: DataFrame | None = None) -> DataFrame:
        return parse_profiles(read_ordered_lines(self.spark, self.profile_path), users)
