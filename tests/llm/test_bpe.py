"""Tests for tree-reduction BPE: parity with tiktoken and the monoid laws."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import word_cache
from kithgraph.llm.batches import lists
from kithgraph.llm.bpe import BytePairCodec, MergeTree
from kithgraph.llm.queries import byte_pair_round_trip
from kithgraph.llm.word_cache import SPLIT_PATTERN, WordCache, unpack_token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    get_physical_plan,
    get_vocabulary_path,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    encoding_kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **encoding_kwargs).encode_ordinary


def make_tree_encoder(ranks):
    cache = WordCache(MergeTree(ranks).encode_words)
    return lambda texts: lists(*cache(pa.array(texts, pa.string()))).to_pylist()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoders(codec):
    return make_tree_encoder(codec.ranks), make_tiktoken_encoder(codec.ranks)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(" \n\t\x1c\x85\xa0 　'stlreé漢1٣.-😀́—、"), max_size=5))
def test_matches_tiktoken_on_mixed_whitespace_and_unicode(encoders, texts):
    tree_encode, tiktoken_encode = encoders
    assert tree_encode(texts) == list(map(tiktoken_encode, texts))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_on_random_vocabularies_with_cascading_merges(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(40)]
    assert make_tree_encoder(ranks)(texts) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def join(tree, left, right):
    packed_ids = pa.array([np.array(ids, np.int32).tobytes() for ids in (left, right)])
    return unpack_token_ids(tree.join(packed_ids))[0].tolist()


def test_join_expands_window_to_cover_cascading_merges():
    tree = MergeTree(BYTE_RANKS | {b"aa": 256})
    a = ord("a")
    aa = 256
    assert join(tree, [a], [aa] * 100) == [aa] * 100 + [a]


def test_join_is_associative_with_empty_encoding_as_identity(codec, encoders):
    tree = MergeTree(codec.ranks)
    tiktoken_encode = encoders[1]
    left, middle, right = map(tiktoken_encode, ["unbel", "ievablene", "sses"])
    assert join(tree, join(tree, left, middle), right) == tiktoken_encode(
        "unbelievablenesses"
    )
    assert join(tree, left, join(tree, middle, right)) == tiktoken_encode(
        "unbelievablenesses"
    )
    assert join(tree, [], left) == left == join(tree, left, [])


def test_adjacent_texts_are_tokenized_independently(encoders):
    tree_encode, tiktoken_encode = encoders
    texts = ["one\n\n", "two  ", "three", "", "s"]
    assert tree_encode(texts) == list(map(tiktoken_encode, texts))


def test_cache_overflow_does_not_affect_encoding(codec, encoders, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 4)
    tree_encode = make_tree_encoder(codec.ranks)
    for text in ["a b c d e f g", "g f e x y z a", "a a a"]:
        assert tree_encode([text]) == [encoders[1](text)]


@pytest.mark.parametrize("chunk_bytes", [1, 3, 16])
def test_chunk_size_does_not_affect_encoding(encoders, monkeypatch, chunk_bytes):
    monkeypatch.setattr(word_cache, "CHUNK_BYTES", chunk_bytes)
    (tree_encode, tiktoken_encode), rng = encoders, random.Random(chunk_bytes)
    texts = [
        "".join(rng.choices("  \n\t\xa0'stlré漢1.", k=rng.randrange(60)))
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], ""]
    assert tree_encode(texts) == list(map(tiktoken_encode, texts))


def test_round_trips_edge_case_and_very_long_texts(spark, codec, encoders, capsys):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        " " + "a" * 100_001,
        long_word,
        "many words " * 300_000,
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    expected = [
        (doc_id, encoders[1](text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    for result_df in (codec.round_trip(docs_df), codec.decode(codec.encode(docs_df))):
        assert (
            collect_sorted_rows(result_df.select("doc_id", "token_ids", "decoded"))
            == expected
        )
    plan = get_physical_plan(codec.round_trip(docs_df), capsys)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    assert codec.round_trip(create_partitioned_df(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [None, [104, None], [-1], [256], [], [104, 195]]
    encoded_df = create_partitioned_df(
        spark, list(enumerate(token_id_lists)), "n long, token_ids array<int>"
    )
    decoded = collect_sorted_rows(
        BytePairCodec(BYTE_RANKS).decode(encoded_df).select("n", "decoded")
    )
    assert [text for _, text in decoded] == [None, None, None, None, b"", b"h\xc3"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, medium_dir, encoders):
    def compute_count_and_hashes(text):
        token_ids = encoders[1](text)
        return len(token_ids), *(
            sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, token_ids)), text)
        )

    docs = read_rows(medium_dir, "documents")
    expected = sorted(
        (row["doc_id"], *compute_count_and_hashes(row["text"])) for row in docs
    )
    assert collect_sorted_rows(byte_pair_round_trip(spark, medium_dir)) == expected
