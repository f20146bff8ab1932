"""Column expressions for user ids and id pairs.

In text form, an id is a 64-bit integer in ASCII digits, with an optional sign, leading zeros and
surrounding spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, regexp_replace, split, xxhash64

ENTRY = ["user_id", "friend_id"]
PAIR = ["user_a", "user_b"]


def _replace_control_characters(text: Column) -> Column:
    """Replace control characters with ``?`` so that Spark's cast rejects rather than trims them."""
    return regexp_replace(text, r"\p{Cntrl}", "?")


def parse_id(text: Column) -> Column:
    """Parse ``text`` as an id, returning null if it is invalid."""
    return _replace_control_characters(text).try_cast("long")


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids into an array, with null for each invalid token."""
    return split(_replace_control_characters(text), ",").try_cast("array<long>")


def ordered_pair(src_col: str = "user_id", dst_col: str = "friend_id") -> list[Column]:
    """Return the smaller id as ``user_a`` and the larger as ``user_b``. Neither may be null."""
    return [
        expr(f"least({src_col}, {dst_col}) AS user_a"),
        expr(f"greatest({src_col}, {dst_col}) AS user_b"),
    ]


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket in ``[0, num_buckets)``, stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))
