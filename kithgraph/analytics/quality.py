"""Data quality checks: invalid lines, integrity violations, field profiling and snapshot diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    min_by,
    size,
    struct,
    trim,
    when,
)

from kithgraph.functions.ids import ENTRY
from kithgraph.functions.numbers import or_zero
from kithgraph.operators.frames import create_literal_df, sum_by_key, union_all
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.parsing import (
    ADJACENCY_FORMAT,
    PROFILE_FORMAT,
    LineFormat,
    has_invalid_friend_id,
)
from kithgraph.operators.skew import skew_join
from kithgraph.sources.tables import PROFILE_FIELDS


def _is_blank(line_format: LineFormat) -> Column:
    return trim(line_format.content()) == ""


def _select_invalid_lines(
    lines: DataFrame, input_name: str, reason: Column
) -> DataFrame:
    input_name_col = lit(input_name).alias("input_name")
    with_reason = lines.select(
        input_name_col, "line_no", "file_name", reason.alias("reason"), "raw_line"
    )
    return with_reason.filter("reason IS NOT NULL")


def find_invalid_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Return ``(input_name, line_no, file_name, reason, raw_line)`` for each invalid line.

    ``reason`` is the first check that the line fails.
    """
    has_id = ADJACENCY_FORMAT.user_id().isNotNull()
    reason = (
        when(_is_blank(ADJACENCY_FORMAT), "blank")
        .when((size(ADJACENCY_FORMAT.fields()) == 1) & has_id, "no_friends")
        .when(~ADJACENCY_FORMAT.is_well_formed(), "field_count")
        .when(~has_id, "bad_id")
        .when(has_invalid_friend_id(), "bad_friend")
    )
    return _select_invalid_lines(lines, "adjacency", reason)


def find_invalid_profile_lines(lines: DataFrame) -> DataFrame:
    """Return invalid profile lines, with the same schema as :func:`find_invalid_adjacency_lines`.

    A valid line is reported as ``superseded`` if a later valid line has the same user id.
    """
    malformed_reason = (
        when(_is_blank(PROFILE_FORMAT), "blank")
        .when(~PROFILE_FORMAT.is_well_formed(), "field_count")
        .when(PROFILE_FORMAT.user_id().isNull(), "bad_id")
    )
    valid_lines = lines.filter(malformed_reason.isNull()).withColumn(
        "user_id", PROFILE_FORMAT.user_id()
    )
    duplicate_ids = (
        valid_lines.groupBy("user_id")
        .agg(F.max("line_no").alias("last_line_no"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    duplicate_lines = skew_join(valid_lines, duplicate_ids, "user_id")
    superseded_reason = when(col("line_no") < col("last_line_no"), "superseded")
    return union_all(
        [
            _select_invalid_lines(lines, "profile", malformed_reason),
            _select_invalid_lines(duplicate_lines, "profile", superseded_reason),
        ]
    )


def _count_violations(df: DataFrame, **violations: Column) -> DataFrame:
    totals = df.agg(*(or_zero(total).alias(name) for name, total in violations.items()))
    return totals.unpivot([], list(violations), "check_name", "violations")


def integrity_violations(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``(check_name, violations)`` for list symmetry, validity and referential integrity."""
    graph = FriendGraph(friend_lists)
    non_null_count = array_size(array_compact("friends"))
    user_references = [
        friend_lists.select(
            "user_id", lit(1).alias("owner"), non_null_count.alias("lister")
        ),
        profiles.selectExpr("user_id", "1 AS profile"),
        graph.listed.selectExpr("friend_id AS user_id", "1 AS listed"),
    ]
    # repeated_entry is all non-null entries (first check) minus distinct entries (second check).
    checks = [
        _count_violations(
            friend_lists,
            null_entry=F.sum(array_size("friends") - non_null_count),
            repeated_entry=F.sum(non_null_count),
        ),
        _count_violations(
            graph.pairs,
            repeated_entry=expr("-sum(if(reciprocal, 2, 1))"),
            self_link=expr("count_if(user_a = user_b)"),
            one_way_link=expr("count_if(a_lists_b != b_lists_a)"),
        ),
        _count_violations(
            sum_by_key("user_id", user_references),
            repeated_owner=expr("count_if(owner > 1)"),
            empty_list=expr("count_if(owner > 0 AND lister = 0)"),
            friend_without_list=expr("count_if(listed > 0 AND owner = 0)"),
            user_without_profile=expr("count_if(profile = 0)"),
            profile_without_list=expr("count_if(profile > 0 AND owner = 0)"),
        ),
    ]
    return sum_by_key("check_name", checks)


def field_quality(profiles: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, max length and most frequent value per text field."""
    value_counts = (
        profiles.unpivot([], PROFILE_FIELDS, "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("uses"))
    )
    field_names = explode(lit(PROFILE_FIELDS))
    all_fields = create_literal_df(
        profiles.sparkSession, field_name=field_names, uses=lit(0)
    )
    value, frequency = col("value"), col("uses")
    is_populated = trim(value) != ""
    return (
        union_all([value_counts, all_fields])
        .groupBy("field_name")
        .agg(
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            or_zero(F.sum(when(~is_populated, frequency))).alias("blank_count"),
            count_if(is_populated).alias("distinct_count"),
            F.max(when(is_populated, length(value))).cast("long").alias("max_length"),
            min_by(value, when(is_populated, struct(-frequency, value))).alias(
                "top_value"
            ),
            or_zero(F.max(when(is_populated, frequency))).alias("top_count"),
        )
    )


def diff_friend_lists(old: FriendGraph, new: FriendGraph) -> DataFrame:
    """Return ``(user_id, gained, lost, kept)`` for users whose list differs between two graphs."""
    tagged_entries = old.listed.withColumn("is_new", lit(False)).unionByName(
        new.listed.withColumn("is_new", lit(True))
    )
    in_old, in_new = col("in_old"), col("in_new")
    return (
        tagged_entries.groupBy(ENTRY)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("user_id")
        .agg(
            count_if(~in_old).alias("gained"),
            count_if(~in_new).alias("lost"),
            count_if(in_old & in_new).alias("kept"),
        )
        .filter("gained + lost > 0")
    )
