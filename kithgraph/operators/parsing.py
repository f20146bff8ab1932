"""Parse raw export lines into typed rows.

An adjacency line is ``<user id><TAB><friend id>,<friend id>,...``. A profile line is an id and nine
text fields, separated by commas. Trailing separators are ignored, and fields are never quoted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    desc,
    expr,
    format_string,
    raise_error,
    size,
    split,
    substring_index,
    when,
)

from kithgraph.functions.ids import parse_id, parse_id_list
from kithgraph.operators.ranking import top_per_group
from kithgraph.sources.tables import PROFILE_FIELDS


@dataclass(frozen=True)
class LineFormat:
    """Expressions for parsing a ``raw_line`` of ``field_count`` fields that starts with an id."""

    separator: str
    field_count: int

    def content(self) -> Column:
        """Strip trailing separators. Trimming scans the whole line, so it only runs if needed."""
        trim_sql = f"trim(TRAILING '{self.separator}' FROM raw_line)"
        return expr(f"if(endswith(raw_line, '{self.separator}'), {trim_sql}, raw_line)")

    def fields(self) -> Column:
        """Split the line into an array of fields."""
        return split(self.content(), self.separator)

    def is_well_formed(self) -> Column:
        """Check whether the line has the expected number of fields."""
        return size(self.fields()) == self.field_count

    def first_field(self) -> Column:
        """Extract the raw id without splitting the line, which keeps filters on it cheap."""
        return substring_index("raw_line", self.separator, 1)

    def last_field(self) -> Column:
        """Extract the last field, ignoring trailing separators."""
        return substring_index(self.content(), self.separator, -1)

    def user_id(self) -> Column:
        """Parse the first field as an id, returning null if it is invalid."""
        return parse_id(self.first_field())


ADJACENCY_FORMAT = LineFormat("\t", 2)
PROFILE_FORMAT = LineFormat(",", 1 + len(PROFILE_FIELDS))


def has_invalid_friend_id() -> Column:
    """Check whether a well-formed adjacency line has a non-empty token that is not a valid id."""
    tokens = array_remove(split(ADJACENCY_FORMAT.last_field(), ","), "")
    return size(array_compact(parse_id_list(ADJACENCY_FORMAT.last_field()))) < size(
        tokens
    )


def parse_lists(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid adjacency lines into ``(user_id, friends)``, passing other columns through.

    Lines with an invalid user id are skipped, and invalid tokens become nulls in ``friends``. In
    ``strict`` mode either one fails the job, though empty tokens are still allowed.
    """
    is_valid = (
        ADJACENCY_FORMAT.user_id().isNotNull() & ADJACENCY_FORMAT.is_well_formed()
    )
    if strict:
        has_invalid_id = ADJACENCY_FORMAT.is_well_formed() & (
            ADJACENCY_FORMAT.user_id().isNull() | has_invalid_friend_id()
        )
        error_message = format_string(
            "bad id in the adjacency line of '%s'", ADJACENCY_FORMAT.first_field()
        )
        is_valid = when(has_invalid_id, raise_error(error_message)).otherwise(is_valid)
    parsed_cols = {
        "user_id": ADJACENCY_FORMAT.user_id(),
        "friends": parse_id_list(ADJACENCY_FORMAT.last_field()),
    }
    return lines.filter(is_valid).withColumns(parsed_cols).drop("raw_line")


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse valid profile lines into ``position``, ``user_id`` and the raw text fields."""
    field_exprs = [
        f"get(fields, {index}) AS {name}"
        for index, name in enumerate(PROFILE_FIELDS, 1)
    ]
    return (
        lines.filter(
            PROFILE_FORMAT.user_id().isNotNull() & PROFILE_FORMAT.is_well_formed()
        )
        .withColumns(
            {"user_id": PROFILE_FORMAT.user_id(), "fields": PROFILE_FORMAT.fields()}
        )
        .selectExpr("position", "user_id", *field_exprs)
    )


def keep_last_line_per_user(profiles: DataFrame) -> DataFrame:
    """Deduplicate by ``user_id``, keeping the row with the highest ``position``."""
    return top_per_group(profiles, ["user_id"], [desc("position")], 1).drop("place")


def parse_profiles(lines: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Parse ``(position, raw_line)`` rows into profiles, keeping each user's last valid line.

    If distinct ``users`` are given, lines are filtered to those users before deduplication.
    """
    profiles = parse_profile_lines(lines)
    if users is not None:
        profiles = profiles.join(users, "user_id", "left_semi")
    return keep_last_line_per_user(profiles).drop("position")
