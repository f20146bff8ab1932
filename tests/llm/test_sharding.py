"""Tests for histogram-sort sharding: exact counts, balanced shard sizes and a single shuffle."""

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from kithgraph.llm.queries import document_shards
from kithgraph.llm.sharding import KeyHistogram, range_index, shard_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows


def bytes_by_shard(rows):
    """Return total bytes per shard, asserting that each shard's slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_range_index_matches_bisect_right(spark):
    boundaries = [-(2**63), -5, 0, 0, 3, 9, 2**63 - 1, 2**63]
    keys = [-(2**63), *range(-7, 12), 2**63 - 1]
    keys_df = create_partitioned_df(spark, [(key,) for key in keys], "key long")
    assert collect_sorted_rows(
        keys_df.select("key", range_index(col("key"), boundaries))
    ) == [(key, bisect_right(boundaries, key)) for key in keys]


def test_splitters_have_exact_counts_and_meet_tolerance_on_clustered_keys(spark):
    rng = random.Random(0)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(2000),
        *(rng.getrandbits(62) for _ in range(1000)),
    ]
    rows = [(key, rng.randint(1, 9)) for key in keys]
    histogram = KeyHistogram(
        create_partitioned_df(spark, rows, "k long, s long"), col("k"), col("s")
    )
    target_shard_bytes = histogram.total_bytes / 7
    for split_index, splitter in enumerate(histogram.splitters(7, tolerance=0.003), 1):
        sizes_below = [size for key, size in rows if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert (
            abs(sum(sizes_below) - split_index * target_shard_bytes)
            <= 0.003 * target_shard_bytes
        )


@pytest.mark.parametrize("task_bytes", [2000, 10**9])
def test_only_oversized_duplicate_groups_are_split_across_shards(spark, task_bytes):
    texts = ["the same"] * 1500 + [f"text {i // 2}" for i in range(3000)]
    docs_df = create_documents_df(spark, texts)
    rows = shard_documents(
        docs_df, 6, "text", tolerance=0.01, task_bytes=task_bytes
    ).collect()
    shard_sizes = bytes_by_shard(rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(6), shard_sizes.total() / 6), rel=0.02
    )
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shard_count_by_text["the same"] > 1
    assert task_bytes < shard_sizes[0] or shard_count_by_text.most_common(2)[1][1] == 1


@pytest.mark.parametrize("repeated", [(7, "the same"), (None, None)])
def test_oversized_group_of_identical_rows_is_split_across_shards(spark, repeated):
    rows = [repeated] * 2000 + [(doc_id, f"text {doc_id}") for doc_id in range(3000)]
    sharded_rows = shard_documents(
        create_partitioned_df(spark, rows), 12, "text", tolerance=0.01
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    shard_sizes = bytes_by_shard(sharded_rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(12), shard_sizes.total() / 12), rel=0.02
    )


def test_sharding_shuffles_once_and_is_independent_of_input_partitioning(spark, capsys):
    docs_df = create_documents_df(spark, ["x" * (i % 50) for i in range(500)])
    sharded_df = shard_documents(docs_df, 4)
    assert get_physical_plan(sharded_df, capsys).count("Exchange") == 1
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        shard_documents(docs_df.repartition(5), 4)
    )
    assert collect_sorted_rows(sharded_df) != collect_sorted_rows(
        shard_documents(docs_df, 4, seed=1)
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_all_edge_case_rows_are_assigned_a_shard(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (4, "one"),
        (99, "long " * 400_000),
    ]
    docs_df = with_extra_columns(
        create_partitioned_df(spark, rows), "shard", "SLOT", "part", "sort_key"
    )
    sharded_rows = shard_documents(docs_df, shards).collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    assert all(row.size == len((row.text or "").encode()) + 8 for row in sharded_rows)
    assert {(row.part, row.sort_key) for row in sharded_rows} == {("part", "sort_key")}
    assert set(bytes_by_shard(sharded_rows)) <= set(range(shards))


def test_empty_table_produces_empty_shards(spark):
    assert shard_documents(create_partitioned_df(spark, []), 3).count() == 0


def test_shards_query_is_balanced_within_largest_document_size(spark, medium_dir):
    text_bytes_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    rows = document_shards(spark, medium_dir).collect()
    assert sorted((r.doc_id, r.text_crc32) for r in rows) == sorted(
        (doc_id, zlib.crc32(text_bytes))
        for doc_id, text_bytes in text_bytes_by_id.items()
    )
    shard_sizes = bytes_by_shard(rows)
    max_doc_size = max(row.size for row in rows)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(24), shard_sizes.total() / 24), abs=max_doc_size
    )
