"""Test that salting hot keys changes partitioning without changing results."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from kithgraph.operators import skew
from kithgraph.operators.overlap import Overlaps
from kithgraph.operators.skew import HotKeys
from kithgraph.settings import HOT_KEY_ROWS
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session with 32 shuffle partitions and with broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(HOT_KEY_ROWS.key, 1000)
    return session


def create_skewed_df(session, num_rows):
    """Create an ``(id, key, time)`` DataFrame in which a third of the rows have key 0."""
    key_expr = "if(id % 3 = 0, 0, id) AS key"
    return session.range(num_rows).selectExpr(
        "id", key_expr, "timestamp_seconds(id DIV 2) AS time"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    skewed_df = create_skewed_df(cramped, 90).withColumn(
        "key", expr("if(id % 3 = 1, NULL, key)")
    )
    lookup_df = create_df(
        cramped, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key long, tag string"
    )
    hot_keys = HotKeys.find(skewed_df, "key")
    assert len(hot_keys.salts) == 2
    assert collect_sorted_rows(
        hot_keys.join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_salted_join_matches_integer_keys_of_different_widths(cramped):
    skewed_df = create_skewed_df(cramped, 90)
    lookup_df = cramped.range(3).selectExpr("int(id) AS key")
    assert (
        HotKeys.find(skewed_df, "key").join(skewed_df, lookup_df, "key").count() == 32
    )


def test_salted_join_distributes_hot_key_across_partitions(spread_out):
    skewed_df = create_skewed_df(spread_out, 30_000)
    lookup_df = spread_out.range(30_000).toDF("key")
    assert largest_task_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_task_share(
            HotKeys.find(skewed_df, "key").join(skewed_df, lookup_df, "key")
        )
        < 0.1
    )


def test_salt_budget_is_allocated_by_key_frequency(cramped, monkeypatch):
    df = cramped.range(3000).selectExpr("id % 3 = 0 AS key")
    assert sorted(HotKeys.find(df, "key").salts.values()) == [256, 512]
    monkeypatch.setattr(skew, "SALT_BUDGET", 50)
    assert sorted(HotKeys.find(df, "key").salts.values()) == [16, 32]


def test_frequent_mutual_friend_is_distributed_across_partitions(spread_out):
    pairs_df = create_skewed_df(spread_out, 30_000).selectExpr(
        "id user_a", "id user_b", "array(key) common"
    )
    names_df = spread_out.range(30_000).selectExpr(
        "id AS user_id", "string(id) AS name"
    )
    assert largest_task_share(Overlaps(pairs_df).described(names_df)) < 0.1
    assert (
        largest_task_share(
            Overlaps(pairs_df).ids_outer(names_df).filter("name IS NOT NULL")
        )
        < 0.1
    )


def test_hot_key_detection_skips_small_input(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 1)
    assert not HotKeys.find(create_skewed_df(session, 90), "key")


def test_setting_must_be_positive(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 0)
    with pytest.raises(ValueError, match="at least 1"):
        HOT_KEY_ROWS.get(session)
