"""Test that the partition count scales with input size, keeping partition size bounded."""

import re

import pytest

from kithgraph.plans import people
from kithgraph.plans.catalog import get_query_sql
from kithgraph.plans.common import table
from kithgraph.sources import sizes
from tests.support import assert_same_table, run_sql

QUERIES = [
    people.age_mixing_matrix,
    people.mutual_friend_states,
]


@pytest.mark.parametrize("query", QUERIES)
def test_pairs_are_grouped_in_partitions_of_bounded_size(
    spark, odd_dir, query, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table_bytes = sizes.input_bytes(table(session, odd_dir, "friend_lists"))
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(sizes, "TASK_BYTES", table_bytes / (num_partitions - 0.5))
    result_df = query(session, odd_dir)
    result_df.explain()
    assert re.search(
        rf"partitioning\(user_a\S+ user_b\S+ {num_partitions}\)",
        capsys.readouterr().out,
    )
    assert_same_table(result_df.toArrow(), run_sql(get_query_sql(query), odd_dir))
