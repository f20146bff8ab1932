"""Fixed-count iteration with periodic checkpoints to bound the size of the query plan."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kithgraph.sources.scratch import materialize_with_stats

# Steps in one plan reuse the graph's shuffle; losing an executor recomputes at most this many.
CHECKPOINT_INTERVAL = 5


def run_iterations(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` for the given number of iterations. It should read its input only once."""
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            checkpoint = (
                checkpoint.succeeded_by(state)
                if checkpoint
                else materialize_with_stats(state)
            )
            state = checkpoint.rows
    return state
