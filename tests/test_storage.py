"""Tests for scratch tables and the versioned table store."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kithgraph.sources.scratch import (
    materialize,
    materialize_with_stats,
    allocate_scratch_folder,
    scratch_scope,
)
from kithgraph.sources.store import Table, TableStore
from tests.support import create_df, collect_sorted_rows

NOTES_TABLE = Table("notes", "id long, note string", keys=("id",))


def test_materialize_with_stats_collects_metrics_during_write(spark):
    materialized = materialize_with_stats(spark.range(5), total=F.sum("id"))
    assert (materialized.count, materialized.totals) == (5, {"total": 10})
    assert collect_sorted_rows(materialized.rows) == [(i,) for i in range(5)]


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 1


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(wraps=spark, _jvm=spark._jvm, _jsc=spark._jsc)
    session.conf = {"spark.checkpoint.dir": str(tmp_path)}
    assert Path(allocate_scratch_folder(session, "table").path).is_relative_to(tmp_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(conf={})
    session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(session, "table")


def test_upserts_and_deletes_apply_across_versions_and_compaction(
    either_session, tmp_path
):
    changes = [
        ({1: "a", 2: "b", 3: "c"}, [9]),
        ({2: "d"}, [3]),
        ({3: "e", 4: "f"}, [1, 4]),
        ({1: "g"}, [2]),
    ]
    expected = {}
    for version, (notes, deleted_keys) in enumerate(changes):
        store = TableStore(either_session, str(tmp_path))
        assert store.version == version
        updates_df = create_df(either_session, list(notes.items()), NOTES_TABLE.schema)
        store.upsert(
            NOTES_TABLE,
            updates_df,
            create_df(either_session, [(key,) for key in deleted_keys], "id long"),
        )
        store.publish()
        expected = {
            key: note for key, note in expected.items() if key not in deleted_keys
        } | notes
        assert collect_sorted_rows(store.read(NOTES_TABLE)) == sorted(expected.items())
    assert collect_sorted_rows(
        store.read(NOTES_TABLE, only=either_session.range(2, 4))
    ) == [(3, "e")]


def test_small_upserts_are_compacted_without_rewriting_large_base(cramped, tmp_path):
    store = TableStore(cramped, str(tmp_path))
    notes_df = cramped.range(9000).selectExpr("id", "md5(string(id)) AS note")
    base_files = set(store.replace(NOTES_TABLE, notes_df).inputFiles())
    for note in "abcde":
        store.upsert(
            NOTES_TABLE,
            create_df(cramped, [(7, note)], NOTES_TABLE.schema),
            cramped.range(20, 30),
        )
    assert base_files < set(store.read(NOTES_TABLE).inputFiles())
    assert (
        len({Path(file).parents[1] for file in store.read(NOTES_TABLE).inputFiles()})
        == 2
    )
    assert store.read(NOTES_TABLE).count() == 8990
    assert collect_sorted_rows(store.read(NOTES_TABLE, only=cramped.range(7, 8))) == [
        (7, "e")
    ]


def test_appended_segments_are_compacted_without_rewriting_oldest(cramped, tmp_path):
    def append_notes(keys):
        for key in keys:
            store = TableStore(cramped, str(tmp_path))
            store.append(
                NOTES_TABLE, create_df(cramped, [(key, "a")], NOTES_TABLE.schema)
            )
            store.publish()
        return {Path(file).parent for file in store.read(NOTES_TABLE).inputFiles()}

    [oldest_segment] = append_notes(range(3))
    segments = append_notes(range(3, 7))
    assert len(segments) == 3 and oldest_segment in segments
    assert collect_sorted_rows(
        TableStore(cramped, str(tmp_path)).read(NOTES_TABLE)
    ) == [(n, "a") for n in range(7)]


def test_writes_are_invisible_until_published_and_concurrent_writer_fails(
    spark, tmp_path
):
    writer = TableStore(spark, str(tmp_path))
    concurrent_writer = TableStore(spark, str(tmp_path))
    writer.replace(NOTES_TABLE, create_df(spark, [(1, "a")], NOTES_TABLE.schema))
    assert collect_sorted_rows(TableStore(spark, str(tmp_path)).read(NOTES_TABLE)) == []
    writer.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    assert collect_sorted_rows(TableStore(spark, str(tmp_path)).read(NOTES_TABLE)) == [
        (1, "a")
    ]
