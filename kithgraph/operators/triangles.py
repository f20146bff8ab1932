"""Enumerate each triangle in the friend graph exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    inline,
    size,
    struct,
)

from kithgraph.functions.ids import ordered_pair
from kithgraph.operators.frames import explode_computed
from kithgraph.operators.graph import FriendGraph
from kithgraph.operators.lists import collect_lists
from kithgraph.operators.skew import HotKeys
from kithgraph.sources.scratch import materialize

VERTEX_COLUMNS = ["first", "second", "third"]

# The edges of a triangle, each followed by its opposite vertex.
TRIANGLE_EDGES = [
    ("first", "second", "third"),
    ("first", "third", "second"),
    ("second", "third", "first"),
]


def explode_triangle_edges() -> Column:
    """Explode a triangle into three ``(user_a, user_b, apex)`` rows."""
    edges = (
        struct(*ordered_pair(a, b), col(apex).alias("apex"))
        for a, b, apex in TRIANGLE_EDGES
    )
    return inline(array(*edges))


class Triangles:
    """Enumerates triangles by orienting each edge toward its higher-degree endpoint.

    With m edges, no vertex has more than sqrt(2m) higher-degree neighbors, and a hub has almost
    none. This bounds every array here, and the total work by m^1.5 (Schank and Wagner, 2005).

    Attributes:
        upward: ``(user_id, above)``, each user's higher-degree neighbors, sorted by id.
    """

    def __init__(self, graph: FriendGraph):
        self._hot = graph.hot
        is_forward_edge = "own_count < their_count OR (own_count = their_count AND user_id < friend_id)"
        forward_lists = collect_lists(
            graph.counted_friends.filter(is_forward_edge), HotKeys()
        )
        self.upward = materialize(forward_lists.withColumnRenamed("friends", "above"))

    def listed(self) -> DataFrame:
        """Return triangles as ``(first, second, third)``, with vertices in ascending degree order."""
        return explode_computed(self._fans(), "thirds", "third").select(VERTEX_COLUMNS)

    def with_fourths(self) -> DataFrame:
        """Return triangles with ``fourths``, the higher-degree neighbors of all three vertices.

        This enumerates every 4-clique exactly once.
        """
        triangles = explode_computed(self._fans(), "thirds", "third")
        fourth_vertices = coalesce(array_intersect("thirds", "above"), array()).alias(
            "fourths"
        )
        return self._with_above(triangles, "third", "left").select(
            *VERTEX_COLUMNS, fourth_vertices
        )

    def _fans(self) -> DataFrame:
        """Return ``(first, second, thirds)``: edges with the vertices that close their triangles."""
        edges = self.upward.filter(size("above") > 1).select(
            col("user_id").alias("first"),
            col("above").alias("above_first"),
            explode("above").alias("second"),
        )
        third_vertices = array_intersect("above_first", "above").alias("thirds")
        return self._with_above(edges, "second", "inner").select(
            "first", "second", third_vertices
        )

    def _with_above(self, df: DataFrame, vertex_col: str, how: str) -> DataFrame:
        return self._hot.join(
            df, self.upward.withColumnRenamed("user_id", vertex_col), vertex_col, how
        )
