"""Line-oriented text I/O: reading exports and writing tab-separated key-value reports.

Every reader accepts a text file, a directory or a glob pattern. A path that ends in ``.parquet``
is read as an export stored in a table of ``(line_no, file_name, raw_line)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from kithgraph.sources.scratch import materialize, materialize_with_stats
from kithgraph.sources.tables import LINE_SCHEMA

BYTE_ORDER_MARK = "\ufeff"


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table of lines rather than plain text."""
    return path.rstrip("/").endswith(".parquet")


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def _read_text_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file split and a ``place`` id that is consecutive within the split."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a row with a single ``raw_line`` column."""
    if is_line_table(path):
        return _read_line_table(spark, path).select("raw_line")
    return spark.read.text(path).selectExpr("value AS raw_line")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(position, raw_line)``, where ``position`` sorts by file name and then line order."""
    if is_line_table(path):
        return _read_line_table(spark, path).selectExpr(
            "line_no AS position", "raw_line"
        )
    position = "struct(file_path, file_block_start, place) AS position"
    return _read_text_with_positions(spark, path).selectExpr(position, "raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, file_name, raw_line)``, numbered from 1 across files in name order.

    Avoids a global sort of the text: the running total processes only one row per file split.
    """
    if is_line_table(path):
        return _read_line_table(spark, path)
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(_read_text_with_positions(spark, path))
    cumulative_lines = F.sum("lines").over(Window.orderBy(*split_keys))
    offsets = materialize_with_stats(
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_keys, (cumulative_lines - col("last_place")).alias("shift"))
    )
    with_offsets = lines.join(offsets.lookup, split_keys)
    return with_offsets.selectExpr("place + shift AS line_no", "file_name", "raw_line")


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Split each line at its first tab into ``(result_key, result_value)``, without trimming."""
    split_lines = read_lines(spark, path).select(
        split("raw_line", "\t", 2).alias("halves")
    )
    return split_lines.selectExpr(
        "halves[0] AS result_key", "coalesce(get(halves, 1), '') AS result_value"
    )


def format_keyed_line() -> Column:
    """Format a ``(result_key, result_value)`` row as a tab-separated line."""
    return concat("result_key", lit("\t"), "result_value")


def write_keyed_text(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = ("result_key",),
    single_file: bool = False,
) -> None:
    """Write ``(result_key, result_value)`` rows as text lines. Fails if ``path`` already exists.

    Reading the part files in name order gives the lines in ``order_by`` order. The default sorts
    keys lexicographically, so 100 precedes 99; ``None`` skips the sort. ``single_file`` writes all
    lines in one task and is intended for small reports.
    """
    if single_file:
        rows = rows.repartition(1)
    if order_by is not None:
        rows = (
            rows.sortWithinPartitions(*order_by)
            if single_file
            else rows.orderBy(*order_by)
        )
    # Readers strip one byte order mark (BOM) from the start of a file, so prepend another if the
    # first line starts with one. The low 33 bits of a row's id are its index within the file.
    is_first_line = monotonically_increasing_id() % (1 << 33) == 0
    needs_bom = is_first_line & col("result_key").startswith(BYTE_ORDER_MARK)
    line = concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), format_keyed_line())
    rows.select(line).write.mode("errorifexists").option("maxRecordsPerFile", 0).text(
        path
    )
