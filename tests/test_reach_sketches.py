"""HLL sketches propagate three hops without being materialized or losing accuracy."""

from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union

from kithgraph.analytics import estimates
from tests.support import (
    build_symmetric_lists,
    bfs_distances,
    create_df,
    create_graph,
    collect_sorted_rows,
    capture_scratch_tables,
)


def test_reach_matches_direct_sketches_without_materializing_them(cramped, monkeypatch):
    ring = ((user, user % 300 + 1) for user in range(1, 301))
    friends = build_symmetric_lists([*ring, *((0, user) for user in range(1, 151))])
    scratch_tables = capture_scratch_tables(monkeypatch)
    result_df = estimates.network_reach(create_graph(cramped, friends))

    distances = [
        (u, v, hops) for u in friends for v, hops in bfs_distances(u, friends).items()
    ]
    sketch_sql = f"hll_sketch_agg(other_id, {estimates.REACH_PRECISION})"
    sketches = (expr(f"{sketch_sql} FILTER (WHERE hops <= {hops})") for hops in (2, 3))
    reach_cols = [
        hll_sketch_estimate(hll_union(sketch, sketch)) - 1 for sketch in sketches
    ]
    by_user = create_df(
        cramped, distances, "user_id long, other_id long, hops long"
    ).groupBy("user_id")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        by_user.agg(expr("count_if(hops = 1)"), *reach_cols)
    )
    assert not any("sketch" in table.columns for table in scratch_tables)
