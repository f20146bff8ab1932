"""Event replay does not materialize event ids or the state changes of non-skewed entries."""

from kithgraph.plans.catalog import get_query_sql
from kithgraph.plans.history import mutual_count_at_request_time
from tests.support import (
    create_large_table_session,
    assert_same_table,
    run_sql,
    capture_scratch_tables,
)


def test_point_in_time_counts_use_single_narrow_step_table(spark, odd_dir, monkeypatch):
    scratch_tables = capture_scratch_tables(monkeypatch)
    result_df = mutual_count_at_request_time(create_large_table_session(spark), odd_dir)
    assert_same_table(
        result_df.toArrow(),
        run_sql(get_query_sql(mutual_count_at_request_time), odd_dir),
    )
    table_columns = [
        table.columns for table in scratch_tables if "request_id" not in table.columns
    ]
    assert [columns for columns in table_columns if "step" in columns] == [
        ["user_id", "friend_id", "time", "step"]
    ]
