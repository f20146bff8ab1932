"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and uses fixed operator parameters.

The data directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet tables. Vocabulary files are read from ``$TOKENIZER_DIR`` by default.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, to_json

from kithgraph.llm.bpe import BytePairCodec
from kithgraph.llm.chat import expand_by_length, read_examples
from kithgraph.llm.decontamination import Benchmark
from kithgraph.llm.embedding_dedup import group_near_duplicate_vectors
from kithgraph.llm.language import LanguageModel, fit_language_model
from kithgraph.llm.sharding import shard_documents
from kithgraph.llm.simhash import group_near_duplicates
from kithgraph.llm.token_store import write_token_store
from kithgraph.llm.toxicity import ToxicityModel, fit_toxicity
from kithgraph.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    build_seed_labels,
)
from kithgraph.operators.frames import union_all
from kithgraph.sources.scratch import allocate_scratch_folder

SITE_RULES = [
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
]

# Hostname keywords that indicate unwanted sites. They provide seed labels for URL rule mining.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino escort pills poker porn spam xxx".split()
)

NUM_SHARDS = 24
MIN_COSINE_SIMILARITY = 0.93
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _held_out_for_language() -> Column:
    return _is_in_fold(0, 5)


def _held_out_for_toxicity() -> Column:
    return _is_in_fold(2, 4)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on an 80% training split of the documents."""
    return fit_language_model(
        table(spark, data_dir, "documents").filter(~_held_out_for_language())
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on a 75% training split of the labels."""
    labels = table(spark, data_dir, "labels").filter(~_held_out_for_toxicity())
    return fit_toxicity(table(spark, data_dir, "documents"), labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the crawl."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(build_seed_labels(pages, SITE_RULES, BLOCKED_HOST_WORDS))
    classified = classify_urls(pages, SITE_RULES, mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 size-balanced shards, with a checksum of its text."""
    return shard_documents(
        table(spark, data_dir, "documents"), NUM_SHARDS, group="text"
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of the turns and trained text parsed from each conversation's examples."""
    lines_expr = "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    return union_all(map(read_examples, expand_by_length(turns))).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(trained_text)) AS loss_chars",
        "sha2(trained_text, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap counts, matched items and spans."""
    benchmark = Benchmark(table(spark, data_dir, "benchmark"))
    return benchmark.overlaps(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "to_json(spans) AS spans",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum by key."""
    store = write_token_store(
        table(spark, data_dir, "documents"),
        allocate_scratch_folder(spark, "tokens").path,
        _vocabulary_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return store.scan(packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def encode_and_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded bytes."""
    codec = BytePairCodec.from_file(
        _vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(docs).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    return encode_and_digest(table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out of training."""
    predictions = language_model(spark, data_dir).identify(
        table(spark, data_dir, "documents")
    )
    held_out = _held_out_for_language().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "distance", "rejected"
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group within its label."""
    return group_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    return (
        toxicity_model(spark, data_dir)
        .assess(table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            _held_out_for_toxicity().alias("held_out"),
            "score",
            (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            to_json("spans").alias("spans"),
        )
    )
