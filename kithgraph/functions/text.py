"""Column expressions for normalizing user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, upper


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase, treating null as the empty string."""
    return upper(trim(or_empty(text)))


def normalize_and_collapse_spaces(text: Column | str) -> Column:
    """Apply :func:`normalize_text` and collapse consecutive spaces into one."""
    return regexp_replace(normalize_text(text), " {2,}", " ")
