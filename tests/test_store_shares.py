"""Test that a large load is sorted and written in partitions of bounded size."""

from kithgraph.sources import sizes
from kithgraph.sources.store import Table, TableStore
from tests.support import collect_sorted_rows


def test_large_load_writes_each_bucket_with_multiple_tasks(
    cramped, tmp_path, monkeypatch
):
    table = Table("numbers", "user_id long, number long", keys=("user_id", "number"))
    df = cramped.range(1200).selectExpr("id % 20 AS user_id", "id AS number")
    monkeypatch.setattr(sizes, "TASK_BYTES", sizes.input_bytes(df) // 12)
    store = TableStore(cramped, str(tmp_path))

    assert collect_sorted_rows(store.replace(table, df)) == collect_sorted_rows(df)
    assert store.read(table, only=cramped.range(1).toDF("user_id")).count() == 60
    buckets = tmp_path.glob("numbers/*/bucket=*")
    assert [len(list(bucket.glob("part-*"))) for bucket in buckets] == [4, 4, 4]
