"""Tests for the shuffle file cleanup used when passing large values between neighbours."""

from kithgraph.sources.scratch import freeing_shuffles


def test_freeing_shuffles_preserves_session_config(spark):
    session = spark.newSession()
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with freeing_shuffles(session):
        assert session.conf.get(key) == "true"
    assert session.conf.get(key, None) is None
    session.conf.set(key, False)
    with freeing_shuffles(session):
        assert session.conf.get(key) == "false"
