"""Node embeddings that give similar vectors to users who are close in the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, sqrt

from kithgraph.algorithms.iteration import run_iterations
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.neighbourhoods import Neighbourhoods
from kithgraph.operators.slices import members_sql
from kithgraph.sources.sizes import is_small


def embed_users(graph: FriendGraph, dimensions: int = 32, steps: int = 3) -> DataFrame:
    """Return ``(user_id, embedding)`` for each user with a friend; dot products give similarity.

    Each vector is initialised randomly from the user id, then repeatedly replaced by a weighted sum
    of itself and its neighbours. The result is a random projection of short-walk reachability
    (Chen et al., 2019). Neighbours are down-weighted by degree so that hubs do not dominate the
    embeddings. Unlike word2vec, no single machine holds all the vectors.

    Initial vectors depend only on id and degree, so the first step shuffles just those. On large
    graphs, later steps pre-aggregate each neighbourhood's messages before the shuffle.
    """
    friends = graph.friend_sets
    dim_columns = [f"x{i}" for i in range(dimensions)]
    norm = expr("sqrt(" + " + ".join(f"{dim} * {dim}" for dim in dim_columns) + ")")
    sums = [expr(f"sum(vector[{i}]) AS {dim}") for i, dim in enumerate(dim_columns)]

    def scale_vectors(
        vectors: DataFrame, divisor: Column, output_column: str
    ) -> DataFrame:
        values = ", ".join(f"float({dim} * factor)" for dim in dim_columns)
        return vectors.withColumn("factor", 1 / divisor).selectExpr(
            "user_id", f"array({values}) AS {output_column}"
        )

    def weight_by_degree(vectors: DataFrame) -> DataFrame:
        return scale_vectors(vectors, norm * sqrt("circle"), "vector")

    def sum_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("user_id").agg(count("*").alias("circle"), *sums)

    def init_vectors(df: DataFrame, id_column: str) -> DataFrame:
        components = [
            f"xxhash64('{dim}', {id_column}) * pow(2, -63) AS {dim}"
            for dim in dim_columns
        ]
        return df.selectExpr("user_id", "length + 1 AS circle", *components)

    def propagate(vectors: DataFrame) -> DataFrame:
        if neighbourhoods is None:
            return sum_messages(
                friends.send(weight_by_degree(vectors), with_owner=True)
            )
        return sum_messages(
            neighbourhoods.deliver(
                neighbourhoods.place(weight_by_degree(vectors)), "vector"
            )
        )

    if steps < 1:
        return scale_vectors(
            init_vectors(friends.lengths(), "user_id"), norm, "embedding"
        )
    receivers = f"explode({members_sql(with_owner=True)}) AS user_id"
    edges = friends.rows.selectExpr("user_id AS sender", "length", receivers)
    to_hub = graph.hot.holds("user_id")
    first_hop = sum_messages(
        weight_by_degree(
            init_vectors(edges.filter(~to_hub).repartition("user_id"), "sender")
        )
    )
    if graph.hot:
        first_hop = first_hop.unionByName(
            sum_messages(weight_by_degree(init_vectors(edges.filter(to_hub), "sender")))
        )
    neighbourhoods = (
        None if steps == 1 or is_small(friends.rows) else Neighbourhoods(friends)
    )
    return scale_vectors(
        run_iterations(propagate, first_hop, steps - 1), norm, "embedding"
    )
