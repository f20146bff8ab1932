"""Column expressions for arrays of ids."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, expr, when


def split_where(array_col: str, condition: Column) -> Column:
    """Explode an array into single-element arrays if ``condition`` is true, else emit it whole."""
    singletons = expr(f"transform({array_col}, element -> array(element))")
    return explode_outer(when(condition, singletons).otherwise(array(array_col)))


def common_ids(members_col: str, probe_col: str) -> Column:
    """Intersect two arrays of distinct ids, preserving the order of the first.

    Scanning for a single id is much cheaper than building the hash sets for an intersection.
    """
    return expr(f"""CASE
            WHEN size({probe_col}) > 1 THEN array_intersect({members_col}, {probe_col})
            WHEN array_contains({members_col}, get({probe_col}, 0)) THEN {probe_col}
            ELSE array() END""")
