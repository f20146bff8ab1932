"""Tests for language identification on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from kithgraph.llm import language
from kithgraph.llm.language import fit_language_model
from kithgraph.llm.queries import document_languages
from kithgraph.llm.sampling import sample_per_label
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_partitioned_df,
    get_physical_plan,
    prose,
    with_extra_columns,
)
from tests.support import read_rows, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"

# The synthetic language "twin" uses two scripts, while "solo" uses one.
LANGUAGE_BY_DIALECT = {"north": "twin", "east": "twin", "south": "solo"}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    labelled_texts = [
        (prose(rng, rng.randint(3, 80), dialect), lang)
        for dialect, lang in LANGUAGE_BY_DIALECT.items()
        for _ in range(40)
    ]
    return [
        *labelled_texts,
        *[labelled_texts[0]] * 60,
        (None, "solo"),
        ("123", "digits"),
        ("words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        with_extra_columns(
            create_partitioned_df(spark, examples, LABELLED_SCHEMA), "label", "weight"
        )
    )


def test_fits_separate_centroids_per_script(spark, model):
    rng = random.Random(1)
    cases = [
        (dialect, num_words)
        for dialect in LANGUAGE_BY_DIALECT
        for num_words in (2, 10, 300, 200_000)
    ]
    docs_df = create_documents_df(
        spark, [prose(rng, num_words, dialect).upper() for dialect, num_words in cases]
    )
    predictions = model.identify(docs_df).drop("text").orderBy("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in predictions] == [
        (LANGUAGE_BY_DIALECT[dialect], False) for dialect, _ in cases
    ]
    # A single centroid shared by two unrelated scripts could score at most sqrt(0.5), about 0.71.
    assert all(
        row.score > 0.8
        for row, (_, num_words) in zip(predictions, cases)
        if num_words == 300
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_extra_columns(
        create_documents_df(spark, [None, "", " \n", "12 + 3", "😀́"]), "score"
    )
    predictions_df = model.identify(docs_df).select("lang_pred", "score", "rejected")
    assert collect_sorted_rows(predictions_df) == [("und", 0.0, True)] * 5


def test_unknown_language_is_rejected_but_assigned_a_known_label(spark, model, capsys):
    texts = [
        "καλημέρα σε όλους τους φίλους μας",
        "qxzw uuqx zzwq bqxx",
        "marisola neiato",
    ]
    docs_df = with_extra_columns(create_documents_df(spark, texts), "rejected")
    assert {row.lang_pred for row in model.identify(docs_df).collect()} <= {
        "twin",
        "solo",
    }
    assert collect_sorted_rows(model.keep_known(docs_df)) == [(2, texts[2], "rejected")]
    plan = get_physical_plan(model.identify(docs_df), capsys)
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_window_size_does_not_affect_predictions(spark, model, monkeypatch):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, prose(random.Random(2), 200)]
    )
    expected = collect_sorted_rows(model.identify(docs_df))
    monkeypatch.setattr(language, "WINDOW", 7)
    assert collect_sorted_rows(model.identify(docs_df)) == expected


def test_model_does_not_depend_on_partitioning(spark, examples, model):
    refitted_model = fit_language_model(
        create_partitioned_df(spark, examples[::-1], LABELLED_SCHEMA).repartition(5)
    )
    assert refitted_model.languages == model.languages and np.array_equal(
        refitted_model.centroids, model.centroids
    )


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_language_model(
        create_partitioned_df(
            spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
        )
    )
    assert collect_sorted_rows(
        tied_model.identify(create_documents_df(spark, ["same"])).select("lang_pred")
    ) == [("a",)]


def test_handles_empty_tables(spark, model):
    assert model.identify(create_partitioned_df(spark, [])).collect() == []
    predictions_df = fit_language_model(
        create_partitioned_df(spark, [], LABELLED_SCHEMA)
    ).identify(create_documents_df(spark, ["words"]))
    assert collect_sorted_rows(
        predictions_df.select("lang_pred", "score", "rejected")
    ) == [("und", 0.0, True)]


def test_downsamples_frequent_labels_and_keeps_all_rare_label_rows(spark):
    labelled_df = spark.range(10_000).selectExpr(
        "id", "if(id < 30, 'rare', 'frequent') AS label"
    )
    label_counts = dict(
        sample_per_label(labelled_df, "id", 400).groupBy("label").count().collect()
    )
    assert label_counts == {"rare": 30, "frequent": pytest.approx(400, rel=0.15)}


def test_language_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )
    assert np.mean([row.rejected for row in predictions]) < 0.005
