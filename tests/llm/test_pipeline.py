"""Tests that each corpus pipeline stage filters out exactly the expected documents."""

from hashlib import sha256

import pytest

import corpus_pipeline
from kithgraph.llm.queries import benchmark_overlaps, near_copy_groups, table
from kithgraph.sources.scratch import materialize
from tests.llm.support import create_partitioned_df, with_extra_columns
from tests.support import read_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def cases(spark, medium_dir):
    """Texts based on the provided dataset, keyed by the stage that should drop them (or None)."""
    candidate_docs = (
        table(spark, medium_dir, "documents")
        .join(table(spark, medium_dir, "labels"), "doc_id")
        .join(benchmark_overlaps(spark, medium_dir), "doc_id")
        .join(near_copy_groups(spark, medium_dir), "doc_id")
        .filter("quality = 1 AND n_hit = 0 AND kept AND lang = 'en' AND n_chars > 1000")
        .orderBy("doc_id")
        .collect()
    )
    clean_texts = [row.text for row in candidate_docs if not row.toxic][:20]
    benchmark_text = read_rows(medium_dir, "benchmark")[2]["text"]
    return {
        None: [*clean_texts[1:], f"{clean_texts[0]}\n" * 500],
        "language_id": [None, "", "12345 !!!", "καλημέρα σε όλους τους φίλους μας"],
        "toxicity": [row.text for row in candidate_docs if row.toxic][:5],
        "simhash_near_dedup": [
            clean_texts[1],
            clean_texts[1],
            clean_texts[2].upper().replace(" ", "\n"),
        ],
        "benchmark_decontamination": [f"{clean_texts[3][:500]} {benchmark_text}"],
    }


def test_each_stage_drops_only_expected_documents(spark, medium_dir, cases):
    stage_text_pairs = [
        (drop_stage, text) for drop_stage, texts in cases.items() for text in texts
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, (_, text) in enumerate(stage_text_pairs)
    ]
    docs_df = with_extra_columns(
        create_partitioned_df(spark, rows, SCHEMA),
        "score",
        "rejected",
        "fingerprint",
        "n_tokens",
    )
    input_columns = docs_df.columns
    expected_ids = set(range(len(stage_text_pairs)))
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, medium_dir))
        expected_ids -= {
            doc_id
            for doc_id, (drop_stage, _) in enumerate(stage_text_pairs)
            if drop_stage == stage_name
        }
        assert sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        ) == sorted(expected_ids), stage_name
    for row in docs_df.collect():
        assert (
            row.decoded_sha256
            == sha256(stage_text_pairs[row.doc_id][1].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_table(spark, small_dir, stage):
    assert (
        stage(spark, create_partitioned_df(spark, [], SCHEMA), small_dir).collect()
        == []
    )


def test_full_pipeline_deduplicates_and_retains_most_documents(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, f"{tmp_path}/encoded"])
    encoded_rows = spark.read.parquet(f"{tmp_path}/encoded").collect()
    assert len({row.decoded_sha256 for row in encoded_rows}) == len(encoded_rows)
    assert 0.6 < len(encoded_rows) / len(read_rows(small_dir, "documents")) < 0.95
