"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. The data
directory ``sf_dir`` holds the training data and the benchmark. Every stage except the last only
filters ``docs`` and leaves the remaining rows unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm import queries
from kithgraph.llm.decontamination import Benchmark
from kithgraph.llm.simhash import drop_near_duplicates
from kithgraph.session import session_builder
from kithgraph.sources.files import check_paths
from kithgraph.sources.scratch import materialize_with_stats


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the model's languages."""
    return queries.language_model(spark, sf_dir).keep_known(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return queries.toxicity_model(spark, sf_dir).keep_harmless(
        docs, queries.TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return Benchmark(queries.table(spark, sf_dir, "benchmark")).keep_clean(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded text."""
    return queries.encode_and_digest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = (
            checkpoint.succeeded_by(result)
            if checkpoint
            else materialize_with_stats(result)
        )
        docs = checkpoint.rows
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a data folder, and write the encoded documents as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to write; must not exist")
    args = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    check_paths(spark, [args.data], [args.output])
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
