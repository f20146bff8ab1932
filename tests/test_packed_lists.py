"""Large graphs shuffle their lists in packed form without changing query results."""

from pyspark.sql.functions import col

from kithgraph.functions.packing import pack_ids, unpack_ids
from kithgraph.plans import streams
from kithgraph.plans.catalog import get_query_sql
from kithgraph.sources import sizes
from tests.support import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    capture_scratch_tables,
)


def test_packing_round_trips_and_uses_one_byte_per_consecutive_id(spark):
    lists = [
        list(range(100)),
        None,
        [],
        [-(2**63), -1, 0, 2**63 - 1],
        [9, 3, 3, 2**53 + 1],
        [128],
    ]
    df = create_df(spark, list(enumerate(lists)), "number long, ids array<long>")
    for partitioned_df in (
        df.coalesce(1),
        df.repartitionById(6, col("number").cast("int")),
    ):
        packed_df = partitioned_df.withColumn("ids", pack_ids("ids"))
        assert collect_sorted_rows(
            packed_df.withColumn("ids", unpack_ids("ids"))
        ) == list(enumerate(lists))
        assert len(collect_sorted_rows(packed_df)[0][1]) == 100


def test_top_pairs_match_sql_with_packed_lists(cramped, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr(sizes, "TASK_BYTES", 1000)
    scratch_tables = capture_scratch_tables(monkeypatch)
    query = streams.stream_top_pairs
    assert_same_table(
        query(cramped, odd_dir).toArrow(), run_sql(get_query_sql(query), odd_dir)
    )
    next(table for table in scratch_tables if "new_count" in table.columns).explain()
    assert "unpacked(" in capsys.readouterr().out
