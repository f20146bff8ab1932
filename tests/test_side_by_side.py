"""Test that a hub's adjacency list, repeated for each of its pairs, compresses well on disk."""

import random

from kithgraph.operators.layouts import joined_ids_text
from kithgraph.operators.overlap import join_pair_lists
from tests.support import build_symmetric_lists, create_graph


def test_repeated_hub_list_compresses_in_parquet(spark, tmp_path):
    neighbors = random.Random(0).sample(range(10**7, 10**8), 5000)
    graph = create_graph(
        spark, build_symmetric_lists((5 * 10**7, neighbor) for neighbor in neighbors)
    )
    pair_lists_df = join_pair_lists(
        graph.lists, graph.pairs.select("user_a", "user_b"), layout=joined_ids_text
    )
    pair_lists_df.write.parquet(str(tmp_path / "rows"))

    written_df = spark.read.parquet(str(tmp_path / "rows"))
    uncompressed_bytes = written_df.selectExpr(
        "sum(octet_length(friends_a || friends_b))"
    ).first()[0]
    assert uncompressed_bytes == 5000 * (5000 * 9 - 2 + 8)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("rows/part-*"))
        < uncompressed_bytes / 100
    )
