"""Tests for token stores against the tokenizers library, and for their perfect hash index."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from kithgraph.llm import perfect_hash
from kithgraph.llm.queries import stored_tokens
from kithgraph.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    prose,
    get_vocabulary_path,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def get_reference_token_ids(texts, tokenizer_file=BYTE_LEVEL_TOKENIZER_FILE, end_id=0):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write a store with several shards and index parts; return its path and key-ordered tokens."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 30_000,
        *(prose(rng, 150) for _ in range(200)),
    ]
    texts += [
        "".join(rng.choices(" \n\t\xa0's.ré1", k=rng.randint(1, 30)))
        for _ in range(300)
    ]
    keys = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 10**6), len(texts) - 3)]
    docs_df = with_extra_columns(
        create_partitioned_df(spark, list(zip(keys, texts))), "shard", "offset"
    )
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    tokenizer_path = get_vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE)
    write_token_store(
        docs_df, str(store_dir), tokenizer_path, shard_bytes=100_000, index_keys=50
    )
    return store_dir, dict(sorted(zip(keys, get_reference_token_ids(texts))))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(size):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(size) * 1024 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.slot_indices(
        fingerprints, pilots[perfect_hash.bucket_indices(fingerprints, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(perfect_hash.compute_fingerprints(np.array([1, 2, 1])))


def test_shards_contain_only_token_ids_in_key_order(written):
    store_dir, expected = written
    shards = sorted(store_dir.glob("shard-*"))
    assert len(shards) > 2
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert stored_ids.tolist() == [
        token for token_ids in expected.values() for token in token_ids
    ]


def test_scan_returns_all_documents_and_ignores_failed_task_files(spark, written):
    store_dir, expected = written
    (store_dir / "index-000000-lost.bin").write_bytes(
        b"made-up debris of a failed attempt"
    )
    store = TokenStore(spark, str(store_dir))
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert collect_sorted_rows(store.scan()) == list(
        zip(expected, offsets, expected.values())
    )


def test_get_and_fetch_return_tokens_only_for_existing_keys(spark, written):
    store_dir, expected = written
    store = TokenStore(spark, str(store_dir))
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert [store.get(key) for key in range(-300, 0)] == [None] * 300
    sample_keys = list(expected)[::7]
    keys_df = create_partitioned_df(
        spark,
        [(key,) for key in [*sample_keys, *sample_keys, None, *range(-300, 0)]],
        "doc_id long",
    )
    assert collect_sorted_rows(store.fetch(keys_df).drop("start")) == [
        (key, expected[key]) for key in sample_keys
    ]


def test_store_supports_null_and_duplicate_keys_and_four_byte_token_ids(
    spark, tmp_path
):
    docs_df = create_partitioned_df(
        spark, [(None, "d"), (1, "b"), (2, "c"), (1, "a"), (1, "b")]
    )
    store = write_token_store(
        docs_df,
        f"{tmp_path}/s",
        get_vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE),
        end_id=70_000,
    )
    token_ids = get_reference_token_ids("abbcd", end_id=70_000)
    assert collect_sorted_rows(store.scan()) == list(
        zip([1, 1, 1, 2, None], range(0, 10, 2), token_ids)
    )
    assert store.get(1).tolist() == sum(token_ids[:3], [])


def test_non_byte_level_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    tokenizer_file = "word_bpe_49k.json"
    store = write_token_store(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        f"{tmp_path}/s",
        get_vocabulary_path(tokenizer_file),
    )
    stored_ids = [store.get(key).tolist() for key in range(len(EDGE_CASE_TEXTS))]
    assert stored_ids == get_reference_token_ids(EDGE_CASE_TEXTS, tokenizer_file)


def test_empty_store_has_no_keys_and_is_not_overwritten(spark, tmp_path):
    args = (
        create_partitioned_df(spark, []),
        f"{tmp_path}/s",
        get_vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE),
    )
    store = write_token_store(*args)
    assert store.get(0) is None and store.keys().count() == 0
    assert store.fetch(spark.range(3).toDF("doc_id")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_query_matches_tokenizers_library(spark, medium_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")
        )
    )
    token_ids = get_reference_token_ids(texts.values())
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_sorted_rows(stored_tokens(spark, medium_dir)) == list(expected)
