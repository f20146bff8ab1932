r"""Convert chat transcripts to training examples using prefix-target expansion.

Each assistant turn becomes a separate example. All preceding turns are the context, and the loss
mask covers only the reply, so every reply is trained on exactly once.

A turn is serialised as ``<turn>role<text>words</turn>`` plus a newline. Any of the three markers
inside a role or text is escaped with a backslash: ``</turn>`` becomes ``<\/turn>``, which in turn
becomes ``<\\/turn>``. Nothing else is changed, and the content cannot inject a fake turn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lead,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from kithgraph.llm.batches import text_of
from kithgraph.operators.frames import union_all

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|text|/turn)>)"

TASK_CHARS = 32_000_000


def escape(text: Column) -> Column:
    """Escape every turn marker in the text."""
    return regexp_replace(text, f"<{MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"<\\{MARKER_SUFFIX_PATTERN}", "<$1")


def _build_transcripts(turns: DataFrame, trained_role: str) -> DataFrame:
    """Build each conversation's ``transcript`` and its example boundaries (``cuts``)."""
    header = concat(lit(OPEN), escape(col("role")), lit(BODY))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted_turns = (
        turns.select(
            "conv_id", "turn", *(text_of(name).alias(name) for name in ("role", "text"))
        )
        .withColumn("is_last", lead(lit(1)).over(turn_window).isNull())
        .withColumn("block", concat(header, escape(col("text")), lit(CLOSE)))
        .withColumn("end", F.sum(length("block")).over(cumulative_window))
    )
    is_reply = col("role") == trained_role
    loss_end = col("end") - len(CLOSE)
    reply_start = col("end") - length("block") + length(header)
    boundary = struct(
        "end",
        when(is_reply, reply_start).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_reply.alias("has_reply"),
        "is_last",
    )
    blocks = sort_array(collect_list(struct("end", "block")))["block"]
    return formatted_turns.groupBy("conv_id").agg(
        array_join(blocks, "").alias("transcript"),
        sort_array(collect_list(when(is_reply | col("is_last"), boundary))).alias(
            "cuts"
        ),
    )


def _build_examples(transcripts: DataFrame) -> DataFrame:
    """Build the examples whose index modulo ``tasks`` equals the row's ``task``."""
    metadata_fields = ["loss_start", "loss_end", "has_reply", "is_last"]
    example_indices = expr("explode(sequence(task, size(cuts) - 1, tasks))")
    return transcripts.withColumn("example", example_indices).selectExpr(
        "conv_id",
        "example",
        "left(transcript, int(cuts[example].end)) AS text",
        *(f"cuts[example].{name} AS {name}" for name in metadata_fields),
    )


def expand_by_length(
    turns: DataFrame, trained_role: str = "assistant", task_chars: int = TASK_CHARS
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of :func:`expand_replies`, split into regular and long conversations.

    The first DataFrame is still partitioned by ``conv_id``, so grouping by it needs no shuffle.
    """
    num_tasks_sql = f"ceil(double(length(transcript)) * size(cuts) / {task_chars})"
    transcripts = _build_transcripts(turns, trained_role).withColumn(
        "tasks", expr(f"int(least({num_tasks_sql}, size(cuts)))")
    )
    regular_transcripts = transcripts.filter("tasks = 1").withColumn("task", lit(0))
    long_transcripts = (
        transcripts.filter("tasks > 1")
        .withColumn("task", expr("explode(sequence(0, tasks - 1))"))
        .repartition(
            turns.sparkSession.sparkContext.defaultParallelism, "conv_id", "task"
        )
    )
    return _build_examples(regular_transcripts), _build_examples(long_transcripts)


def expand_replies(
    turns: DataFrame, trained_role: str = "assistant", task_chars: int = TASK_CHARS
) -> DataFrame:
    """Build one example per reply from ``(conv_id, turn, role, text)``, ignoring other columns.

    Returns ``(conv_id, example, text, loss_start, loss_end, has_reply, is_last)``. The mask covers
    the zero-based code point range ``[loss_start, loss_end)``. A conversation that does not end in
    a reply gets a final example with an empty mask, so that no turn is lost; filter on
    ``has_reply`` to exclude these from training.

    Null roles and texts are treated as empty. Rows are ordered by turn, nulls last, then by role
    and text. Duplicate rows are separate turns, and rows with a null ``conv_id`` form one
    conversation.

    The last example holds the whole conversation, which must therefore fit in one value. The total
    size of the examples can be far larger, so above ``task_chars`` they are split across tasks.
    """
    return union_all(expand_by_length(turns, trained_role, task_chars))


def parse_turns(text: Column) -> Column:
    """Parse a formatted transcript into an array of ``(role, text)`` structs."""

    def parse_turn(block: Column) -> Column:
        role, content = (split_part(block, lit(BODY), lit(part)) for part in (1, 2))
        role = substr(role, lit(len(OPEN) + 1))
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, CLOSE), ""), parse_turn)


def read_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples into ``(conv_id, turns, trained_text, n_examples, formatted_chars)``.

    ``turns`` is parsed from the last example, and ``trained_text`` concatenates the text covered by
    each loss mask.
    """
    target_text = expr(
        "substring(text, int(loss_start) + 1, int(loss_end - loss_start))"
    )
    parsed_examples = examples.select(
        "conv_id",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        struct("example", unescape(target_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    return parsed_examples.groupBy("conv_id").agg(
        flatten(collect_list("turns")).alias("turns"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained_text"),
        count("*").alias("n_examples"),
        F.sum("chars").alias("formatted_chars"),
    )
