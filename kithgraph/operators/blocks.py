"""Iterative score propagation over adjacency lists, without reshuffling ids on each iteration.

Users are hash-partitioned into *blocks* of bounded size. The edges between two blocks are the same
in every iteration, so the destination block caches their target ids in a *routing table*. Each
iteration then shuffles one plain array of sums per pair of blocks. A long list is never collected
into one task: each block stores its own part and receives only the owner's per-edge contribution.

Task code is defined in nested functions so that executors do not need this package installed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, transform, when

from kithgraph.algorithms.iteration import run_iterations
from kithgraph.functions.ids import hash_bucket
from kithgraph.operators.frames import union_all
from kithgraph.operators.slices import SlicedLists
from kithgraph.sources.scratch import materialize
from kithgraph.sources.sizes import is_small, estimate_task_count

# Computes new scores from each user's incoming sum and the total score of dangling users (no out-edges).
ScoreUpdateFn = Callable[[np.ndarray, float], np.ndarray]

# A message's id identifies its sender: the source block, or the owner of a long list.
_MESSAGE_SCHEMA = (
    "block long, kind string, id long, sums array<double>, unshared double"
)


def _build_block_state(
    users: DataFrame, lists: SlicedLists, num_blocks: int
) -> DataFrame:
    """Build each block's state: its users, their adjacency lists and its inbound routing table."""

    def get_block_id(user_id: Column | str) -> Column:
        return hash_bucket(num_blocks, user_id)

    block_lists = (
        lists.rows.filter("slice = 0")
        .withColumn("block", get_block_id("user_id"))
        .withColumn("members", when(lists.is_long, F.array()).otherwise(col("members")))
        .repartition(num_blocks, "block")
    )
    recipients_by_kind = {"block": block_lists.selectExpr("block AS id", "members")}
    if lists.any_long:
        recipients_by_kind["hub"] = lists.long_rows.selectExpr(
            "user_id AS id", "members"
        )
    state_by_kind = {
        kind: df.selectExpr("id", "explode(members) AS member")
        .groupBy("id", get_block_id("member").alias("block"))
        .agg(expr("sort_array(collect_set(member)) AS members"))
        for kind, df in recipients_by_kind.items()
    }
    users_by_block = users.groupBy(get_block_id("user_id").alias("block"))
    state_by_kind["users"] = users_by_block.agg(
        expr("sort_array(collect_list(user_id)) AS members")
    )
    lists_agg = expr(
        "sort_array(collect_list(struct(user_id, length, members))) AS lists"
    )
    state_by_kind["lists"] = (
        block_lists.groupBy("block")
        .agg(lists_agg)
        .selectExpr(
            "block",
            "lists.user_id AS owners",
            "lists.length AS lengths",
            "transform(lists, list -> size(list.members)) AS sizes",
            "flatten(lists.members) AS members",
        )
    )
    target_blocks = when(col("kind") == "lists", transform("members", get_block_id))
    return (
        union_all(
            df.withColumn("kind", lit(kind)) for kind, df in state_by_kind.items()
        )
        .repartition(num_blocks, "block")
        .sortWithinPartitions("block")
        .withColumn("targets", target_blocks)
    )


def propagate_scores(
    users: DataFrame, lists: SlicedLists, num_iterations: int, update_fn: ScoreUpdateFn
) -> DataFrame:
    """Return ``(user_id, score)`` after repeatedly splitting each score evenly over the user's out-edges.

    ``users`` must contain every owner and member of ``lists`` exactly once. All scores start at 1.
    """
    spark = users.sparkSession
    min_blocks = 1 if is_small(lists.rows) else spark.sparkContext.defaultParallelism
    num_blocks = max(
        estimate_task_count(lists.rows), estimate_task_count(users), min_blocks
    )

    def filter_by_kind(state: pa.Table, *kinds: str) -> pa.Table:
        return state.filter(pc.is_in(state["kind"], pa.array(kinds)))

    def get_values(state: pa.Table, kind: str, column: str) -> np.ndarray:
        return filter_by_kind(state, kind)[column].combine_chunks().flatten().to_numpy()

    def index_by_sender(
        table: pa.Table, column: str
    ) -> dict[tuple[str, int], np.ndarray]:
        senders = zip(table["kind"].to_pylist(), table["id"].to_pylist())
        return {
            sender: array.values.to_numpy()
            for sender, array in zip(senders, table[column])
        }

    def compute_scores(state: pa.Table, inbox: pa.Table) -> pa.Table:
        user_ids = get_values(state, "users", "members")
        if not inbox.num_rows:
            return pa.table({"user_id": user_ids, "score": np.ones(len(user_ids))})
        routing_table = index_by_sender(
            filter_by_kind(state, "block", "hub"), "members"
        )
        sums = index_by_sender(inbox, "sums")
        incoming_totals = np.zeros(len(user_ids))
        for sender in sorted(routing_table):
            incoming_totals[np.searchsorted(user_ids, routing_table[sender])] += sums[
                sender
            ]
        dangling_mass = np.sort(inbox["unshared"].to_numpy()).sum()
        return pa.table(
            {"user_id": user_ids, "score": update_fn(incoming_totals, dangling_mass)}
        )

    def build_messages(state: pa.Table, inbox: pa.Table) -> pa.Table:
        user_ids, scores = (
            column.to_numpy() for column in compute_scores(state, inbox).columns
        )
        owner_indices = np.searchsorted(user_ids, get_values(state, "lists", "owners"))
        contributions = scores[owner_indices] / get_values(state, "lists", "lengths")
        sizes = get_values(state, "lists", "sizes")
        target_ids, target_indices = np.unique(
            get_values(state, "lists", "members"), return_inverse=True
        )
        target_blocks = np.zeros(len(target_ids), np.int64)
        target_blocks[target_indices] = get_values(state, "lists", "targets")
        sums = np.bincount(target_indices, np.repeat(contributions, sizes))[
            np.argsort(target_blocks, kind="stable")
        ]
        sums_by_block = np.split(
            sums.astype(float),
            np.bincount(target_blocks, minlength=num_blocks).cumsum()[:-1],
        )
        dangling_mass = np.delete(scores, owner_indices).sum()
        messages = [
            (target, "block", source, block_sums, dangling_mass)
            for source in state["block"][:1].to_pylist()
            for target, block_sums in enumerate(sums_by_block)
        ]
        for hub_id, contribution in zip(
            user_ids[owner_indices[sizes == 0]], contributions[sizes == 0]
        ):
            messages += [
                (target, "hub", hub_id, [contribution], 0.0)
                for target in range(num_blocks)
            ]
        rows = [dict(zip(inbox.column_names, message)) for message in messages]
        return pa.Table.from_pylist(rows, inbox.schema)

    def map_blocks(func: Callable, messages: DataFrame, schema: str) -> DataFrame:
        messages_by_block = messages.repartition(num_blocks, "block").groupBy("block")
        state_by_block = block_state.toDF(*block_state.columns).groupBy("block")
        return state_by_block.cogroup(messages_by_block).applyInArrow(func, schema)

    block_state = _build_block_state(users, lists, num_blocks).persist()
    try:
        # Materialize the cache first; until then, Spark cannot tell that the state needs no shuffle.
        block_state.count()
        empty_df = spark.createDataFrame([], _MESSAGE_SCHEMA).limit(0)
        final_messages = run_iterations(
            lambda df: map_blocks(build_messages, df, _MESSAGE_SCHEMA),
            empty_df,
            num_iterations,
        )
        return materialize(
            map_blocks(compute_scores, final_messages, "user_id long, score double")
        )
    finally:
        block_state.unpersist()
