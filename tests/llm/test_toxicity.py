"""Tests for CRF inference against brute-force enumeration, and for scores on held-out texts.

The insults here are nonsense words, made up for the tests.
"""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithgraph.llm import crf, toxicity
from kithgraph.llm.queries import toxicity_scores
from kithgraph.llm.toxicity import fit_tagger, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    get_physical_plan,
    prose,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

INSULTS = ["grubnik", "zwatt", "blörk", "quaggy"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randint(5, 150)) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_partitioned_df(
        spark, [*enumerate(texts), (5, texts[5]), (1, None), (None, "no id")]
    )
    return fit_toxicity(
        with_extra_columns(docs_df, "label", "toxic"),
        create_partitioned_df(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("bond", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(bond):
    offsets = np.array([0, 0, 1, 8, 8, 13, 15])
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    marginals, log_partition = [], 0
    for doc_emissions in np.split(emissions, offsets[1:-1]):
        tags = np.array(list(product([0, 1], repeat=len(doc_emissions))))
        weights = np.exp(
            tags @ doc_emissions + bond * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals += list(weights @ tags / weights.sum())
        log_partition += np.log(weights.sum())
    posterior = crf.forward_backward(emissions, bond, offsets)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.log_partition() == pytest.approx(log_partition)


@pytest.mark.parametrize("at_once", [1, 4, 7])
@pytest.mark.parametrize("bond", [-3.0, 2.5])
def test_windowed_marginals_match_full_sequence_marginals(monkeypatch, at_once, bond):
    monkeypatch.setattr(crf, "SOLVED_AT_ONCE", at_once)
    offsets = np.array([0, 0, 1, 8, 8, 13, 50])
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    expected = crf.forward_backward(emissions, bond, offsets).marginals()
    assert crf.LinearChainCRF(np.zeros(0), 0.0, bond).marginals(
        emissions, offsets
    ) == pytest.approx(expected)


def test_long_sequence_peak_memory_is_under_twice_the_output_size():
    emissions = np.zeros(5_000_000, np.float32)
    tracemalloc.start()
    marginals = crf.LinearChainCRF(np.zeros(0), 0.0, 1.0).marginals(
        emissions, np.array([0, len(emissions)])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * marginals.nbytes


def test_long_sequence_with_extreme_emissions_does_not_overflow():
    emissions = np.repeat([500.0, -500.0], 100_000)
    marginals = crf.forward_backward(emissions, 8.0, np.array([0, 200_000])).marginals()
    assert np.allclose(marginals, emissions > 0)


def test_tagger_learns_transition_weight_from_annotated_spans(spark):
    rng = random.Random(1)
    rows = [
        (
            [*prose(rng, 6).split(), "old", last_word],
            [False] * 6 + [last_word == "zwatt"] * 2,
            True,
        )
        for last_word in ["zwatt", "house", "boat"] * 30
    ]
    tagged_df = create_partitioned_df(
        spark, rows, "words array<string>, tags array<boolean>, has_cue boolean"
    )
    assert fit_tagger(tagged_df).bond > 2


def test_classifies_unseen_texts_without_shuffle(spark, model, capsys):
    rng = random.Random(2)
    texts = [
        generate_text(rng, word_count)
        for word_count in (8, 60, 900, 50_000)
        for generate_text in (prose, insulting)
    ]
    docs_df = with_extra_columns(create_documents_df(spark, texts), "score")
    non_toxic_df = model.keep_harmless(docs_df, 0.3).select("doc_id", "score")
    assert collect_sorted_rows(non_toxic_df) == [
        (doc_id, "score") for doc_id in (0, 2, 4, 6)
    ]
    plan = get_physical_plan(model.assess(docs_df), capsys)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_span_offsets_index_into_original_text(spark, model):
    long_text = prose(random.Random(3), 200_000)
    texts = ["😀 İ skol, GRUBNIK-zwatt! olden 12 Blörk", f"{long_text} quaggy"]
    scored_rows = (
        model.assess(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [[row.text[s.start : s.end] for s in row.spans] for row in scored_rows] == [
        ["GRUBNIK-zwatt", "Blörk"],
        ["quaggy"],
    ]


def test_scores_and_spans_are_independent_of_window_size(spark, model, monkeypatch):
    rng = random.Random(4)
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, f"{prose(rng, 700)} {insulting(rng, 900)} zwatt quaggy"],
    )
    expected = model.assess(docs_df).drop("text").orderBy("doc_id").collect()
    monkeypatch.setattr(toxicity, "WINDOW", 32)
    monkeypatch.setattr(crf, "SOLVED_AT_ONCE", 5)
    windowed = model.assess(docs_df).drop("text").orderBy("doc_id").collect()
    assert [row.spans for row in windowed] == [row.spans for row in expected]
    assert np.allclose([row[:-1] for row in windowed], [row[:-1] for row in expected])


def test_edge_case_texts_get_low_scores(spark, model):
    scored_rows = model.assess(
        with_extra_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "SCORE", "spans"
        )
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.3 and row.spans == [] for row in scored_rows)
    assert model.assess(create_partitioned_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = create_documents_df(spark, ["some words", "other words " * 300, None])
    assert (
        fit_toxicity(docs_df, create_partitioned_df(spark, labels, LABEL_SCHEMA))
        .keep_harmless(docs_df, 0.3)
        .count()
        == 3
    )


def test_query_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_rows(medium_dir, "labels")
    held_out = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scored_rows = toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    outcomes = [
        (row.predicted, held_out[row.doc_id])
        for row in scored_rows
        if row.doc_id in held_out
    ]
    assert len(outcomes) == len(held_out)
    assert outcomes.count((1, 1)) >= 5 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1)) + 1
    )
