"""Text report formatting and parsing, between typed rows and ``(result_key, result_value)``.

======================  =========  ==============================================
Report                  Key        Value
======================  =========  ==============================================
mutual friends          ``a,b``    each id followed by a comma: ``7,31,``
mutual friend counts    ``a,b``    the count
mutual friend profiles  ``a,b``    ``[name:state,name:state]``
youngest friends        user id    ``address,city,state,age``, or ``null,age``
======================  =========  ==============================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    size,
    split,
    when,
)

from kithgraph.functions.ids import PAIR
from kithgraph.operators.profiles import ADDRESS_COLUMNS


def joined_ids_text(ids: str) -> Column:
    """Join an id array with commas, as in an adjacency list line."""
    return array_join(col(ids).cast("array<string>"), ",")


def format_id_list(ids: str) -> Column:
    """Format an id array with a trailing comma after each id."""
    return concat_ws(",", col(ids).cast("array<string>"), lit(""))


def format_label_list(labels: str) -> Column:
    """Format a label array as a comma-separated list in brackets."""
    return concat(lit("["), array_join(labels, ","), lit("]"))


def format_address_and_age() -> Column:
    """Format a user's address and ``min_friend_age``, using a single ``null`` for a missing address."""
    full_address = concat("address", lit(","), "city", lit(","), "state")
    return concat_ws(",", coalesce(full_address, lit("null")), "min_friend_age")


def format_pair_report(pairs: DataFrame, value: Column) -> DataFrame:
    """Add ``result_key`` and ``result_value`` for a report keyed by user pair."""
    key = concat_ws(",", *PAIR)
    return pairs.withColumns({"result_key": key, "result_value": value.cast("string")})


def format_user_report(users: DataFrame, value: Column) -> DataFrame:
    """Add ``result_key`` and ``result_value`` for a report keyed by user."""
    key = col("user_id").cast("string")
    return users.withColumns({"result_key": key, "result_value": value.cast("string")})


def parse_pair_report(
    report: DataFrame, value_col: str, data_type: str = "string"
) -> DataFrame:
    """Parse the lines of a pair report into ``(user_a, user_b, <value_col>)``."""
    ids = split("result_key", ",").cast("array<long>")
    value = col("result_value").cast(data_type)
    return report.select(
        ids[0].alias("user_a"), ids[1].alias("user_b"), value.alias(value_col)
    )


def parse_user_report(report: DataFrame) -> DataFrame:
    """Parse report lines, adding ``user_id``, address columns (null if absent) and ``min_friend_age``."""
    fields = split("result_value", ",")
    address = {
        name: when(size(fields) > len(ADDRESS_COLUMNS), fields[i])
        for i, name in enumerate(ADDRESS_COLUMNS)
    }
    return report.withColumns(
        {
            "user_id": col("result_key").cast("long"),
            **address,
            "min_friend_age": element_at(fields, -1).cast("long"),
        }
    )
