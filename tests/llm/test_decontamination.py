"""Tests comparing automaton-based decontamination with brute-force n-gram matching."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from kithgraph.llm.decontamination import Benchmark
from kithgraph.llm.queries import benchmark_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    get_physical_plan,
    prose,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, ngram_size):
    """Yield the expected ``(n_words, n_hit, item_ids)`` for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        spans = (
            range(offset, offset + n)
            for n in ngram_lengths
            for offset in range(len(words) - n + 1)
        )
        matched_spans = [
            span for span in spans if words[span.start : span.stop] in item_ids_by_ngram
        ]
        matched_ids = set().union(
            *(
                item_ids_by_ngram[words[span.start : span.stop]]
                for span in matched_spans
            )
        )
        yield len(words), len(set().union(*matched_spans)), sorted(matched_ids)


@pytest.mark.parametrize("automaton_words", [40, 10**6])
def test_overlapping_and_nested_ngrams_match_brute_force(
    either_session, automaton_words
):
    rng = random.Random(0)

    def generate_text(num_words):
        words = rng.choices(["a", "B", "ab", "É", "é", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, generate_text(rng.randint(2, 9))) for item_id in range(20)]
    items += [
        (3, generate_text(5)),
        items[4],
        (100, items[4][1]),
        (None, "one"),
        (8, None),
        (9, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(0, 40)) for _ in range(150)),
    ] * 2
    benchmark = Benchmark(
        create_partitioned_df(either_session, items, ITEM_SCHEMA),
        ["text"],
        4,
        automaton_words,
    )
    actual = (
        benchmark.overlaps(create_documents_df(either_session, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.n_words, r.n_hit, r.item_ids) for r in actual] == list(
        brute_force_contamination(texts, items, 4)
    )


def test_span_offsets_refer_to_original_text(spark):
    items_df = create_partitioned_df(
        spark,
        [(1, "what is ünï code", "forty two")],
        "item_id long, q string, a string",
    )
    texts = ["😀 é", "😀😀 So: WHAT -- is\nünï, Code? It's Forty-Two.", "code forty"]
    overlaps_df = (
        Benchmark(items_df, ["q", "a"])
        .overlaps(create_documents_df(spark, texts))
        .orderBy("doc_id")
    )
    assert [
        [row.text[s.start : s.end] for s in row.spans] for row in overlaps_df.collect()
    ] == [
        [],
        ["WHAT -- is\nünï, Code", "Forty-Two"],
        [],
    ]


def test_contamination_threshold_is_five_percent_of_words(spark, capsys):
    benchmark = Benchmark(create_partitioned_df(spark, [(1, "needle")], ITEM_SCHEMA))
    texts = ["needle" + " hay" * 19, "needle" + " hay" * 20, None]
    docs_df = with_extra_columns(create_documents_df(spark, texts), "n_hit", "overlap")
    clean_df = benchmark.keep_clean(docs_df)
    assert collect_sorted_rows(clean_df) == [
        (doc_id, texts[doc_id], "n_hit", "overlap") for doc_id in (1, 2)
    ]
    assert collect_sorted_rows(
        benchmark.overlaps(docs_df).select("doc_id", "n_hit", "contaminated")
    ) == [
        (0, 1, True),
        (1, 1, False),
        (2, 0, False),
    ]
    for plan in (
        get_physical_plan(df, capsys) for df in (clean_df, benchmark.overlaps(docs_df))
    ):
        assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_finds_passage_at_end_of_very_long_text(spark):
    rng = random.Random(1)
    passage = prose(rng, 20, "east")
    text = f"{prose(rng, 300_000, 'south')} {passage}"
    benchmark = Benchmark(create_partitioned_df(spark, [(1, passage)], ITEM_SCHEMA))
    [result] = benchmark.overlaps(create_documents_df(spark, [text])).collect()
    assert (result.n_words, result.n_hit) == (300_020, 20)
    assert [text[span.start : span.end] for span in result.spans] == [passage]


def test_handles_empty_tables(spark):
    empty_benchmark = Benchmark(create_partitioned_df(spark, [], ITEM_SCHEMA))
    assert empty_benchmark.keep_clean(
        create_documents_df(spark, EDGE_CASE_TEXTS)
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        Benchmark(create_partitioned_df(spark, [(1, "a")], ITEM_SCHEMA))
        .overlaps(create_partitioned_df(spark, []))
        .collect()
        == []
    )


def test_overlaps_query_matches_brute_force(spark, medium_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")
    )
    items = [tuple(row.values()) for row in read_rows(medium_dir, "benchmark")]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_hit and n_words <= 20 * n_hit,
        )
        for n_words, n_hit, item_ids in brute_force_contamination(
            [text for _, text in docs], items, 13
        )
    ]
    assert [
        row[1:-1] for row in collect_sorted_rows(benchmark_overlaps(spark, medium_dir))
    ] == expected
    assert any(row[-1] for row in expected)
