"""Test that pruning low-support edges in a k-truss processes only the affected triangles."""

from itertools import combinations
from math import comb

from kithgraph.algorithms.cohesion import truss
from kithgraph.sources import scratch
from tests.support import build_symmetric_lists, create_graph, collect_sorted_rows


def test_unaffected_triangles_are_not_rewritten(spark, monkeypatch):
    clique_edges = list(combinations(range(20), 2))
    peripheral_edges = [
        (20, 0),
        (20, 1),
        (20, 2),
        (21, 0),
        (21, 1),
        (21, 20),
        (22, 21),
        (22, 20),
        (22, 0),
    ]
    row_counts, saved_cls = [], scratch.Saved
    monkeypatch.setattr(
        scratch, "Saved", lambda *args: row_counts.append(args[1]) or saved_cls(*args)
    )
    actual = collect_sorted_rows(
        truss(
            create_graph(spark, build_symmetric_lists(clique_edges + peripheral_edges))
        )
    )
    assert actual == [(*edge, 18) for edge in clique_edges]
    assert max(row_counts) < comb(20, 3) / 5
