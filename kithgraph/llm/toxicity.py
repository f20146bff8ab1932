"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on tagged words. When only document labels are available, the tags are inferred:
a word in a toxic document is tagged if it, or one of its prefixes, is significantly overrepresented
in toxic documents. Documents are scored by a logistic regression on sums of their word marginals,
fitted to the labels. Inference takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from kithgraph.llm import batches, crf
from kithgraph.llm.batches import text_of, text_udf, with_fields
from kithgraph.llm.letters import SEPARATOR, concat_texts, normalize_code_points
from kithgraph.llm.sampling import collect_deterministic_sample, sample_per_label
from kithgraph.operators.frames import explode_computed
from kithgraph.sources.scratch import materialize, materialize_with_stats, scratch_scope

WORD = r"[\p{L}\p{M}]+"

# The CRF is trained on snippets of up to 24 words, which limits the size of a training row.
SNIPPET = rf"(?:{WORD}+[^\p{{L}}\p{{M}}]*+){{1,24}}"

# SQL expressions for candidate toxicity cues: the word with a "." end marker, and its prefixes.
CUES = [
    "word || '.'",
    *(f"left(word || '.', {length})" for length in crf.PREFIX_LENGTHS),
]

# Minimum ratio of a cue's frequency in toxic texts to its frequency in non-toxic texts.
CUE_RATIO = 8

# Maximum size of the tagging lexicon. Only the most significant cues are kept.
LEXICON_SIZE = 20_000

# Minimum marginal probability for a word to be included in a toxic span.
SPAN_PROBABILITY = 0.5

# A score reflects both the whole text and its most toxic passage of this many words.
PASSAGE_WORDS = 300

# Long texts are processed in chunks of this many code points. Words longer than this are split.
WINDOW = 1 << 20

FIGURES = ["n_words", "toxic_words", "worst_passage"]
ASSESSMENT_TYPE = (
    "struct<score: double, n_words: long, toxic_words: double, worst_passage: double, "
    "spans: array<struct<start: long, end: long>>>"
)


def _compute_word_emissions(
    tagger: crf.LinearChainCRF, text: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start, end and emission score. ``text`` must end with a separator."""
    chunk_results, offset = [], 0
    while offset < len(text):
        code_points = normalize_code_points(text[offset : offset + WINDOW])
        chunk_size = len(code_points) - int(np.argmax(code_points[::-1] == SEPARATOR))
        starts, ends, _ = batches.find_runs(
            code_points[:chunk_size] != SEPARATOR, np.array([0, chunk_size])
        )
        emissions = tagger.emissions(crf.features(code_points, starts, ends))
        chunk_results.append(
            (
                (offset + starts).astype(np.int32),
                (offset + ends).astype(np.int32),
                emissions,
            )
        )
        offset += chunk_size
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _max_passage_toxicity(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum expected number of toxic words in any passage of each text."""
    max_toxicity = np.zeros(len(bounds) - 1)
    for offset in range(0, len(marginals), crf.SOLVED_AT_ONCE):
        chunk = marginals[offset : offset + crf.SOLVED_AT_ONCE + PASSAGE_WORDS]
        chunk_bounds = (bounds - offset).clip(0, len(chunk))
        text_indices = batches.owners(chunk_bounds)
        prefix_sums = np.append(0, np.cumsum(chunk))
        starts = np.maximum(
            np.arange(len(chunk)) + 1 - PASSAGE_WORDS, chunk_bounds[text_indices]
        )
        np.maximum.at(max_toxicity, text_indices, prefix_sums[1:] - prefix_sums[starts])
    return max_toxicity


def _build_score_features(
    n_words: np.ndarray, toxic_words: np.ndarray, worst_passage: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for scoring. Neither feature grows with a non-toxic text's length."""
    toxic_percent = 100 * toxic_words / np.maximum(n_words, 100)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(toxic_percent), np.log1p(worst_passage)]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger (``chain``) and logistic coefficients that score its marginals (``curve``)."""

    chain: crf.LinearChainCRF
    curve: np.ndarray

    def assess(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, ``n_words``, ``toxic_words``, ``worst_passage`` and ``spans`` columns.

        The score estimates the probability that the text would be labelled toxic, based on the
        expected number of toxic words in the whole text and in its most toxic passage. Spans are
        ``[start, end)`` code point ranges. A text that is null or has no letters has zero words
        and is scored as having no toxic words. Duplicate rows get identical results.
        """
        return with_fields(docs, self._assessed(text), ["score", *FIGURES, "spans"])

    def keep_harmless(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        return docs.filter(self._assessed(text)["score"] < threshold)

    def _assessed(self, text: str) -> Column:
        tagger, coefficients = self.chain, self.curve

        def score_batch(texts: pa.Array) -> pa.Array:
            padded_text, text_bounds = concat_texts(texts.to_pylist())
            starts, ends, emissions = _compute_word_emissions(tagger, padded_text)
            bounds = np.searchsorted(starts, text_bounds)
            marginals = tagger.marginals(emissions, bounds)
            totals = batches.segment_sums(marginals, bounds), _max_passage_toxicity(
                marginals, bounds
            )
            metrics = dict(zip(FIGURES, (np.diff(bounds), *totals)))
            run_starts, run_ends, span_bounds = batches.find_runs(
                marginals >= SPAN_PROBABILITY, bounds
            )
            text_offsets = text_bounds[batches.owners(span_bounds)] + 1
            spans = batches.to_struct_array(
                start=starts[run_starts] - text_offsets,
                end=ends[run_ends - 1] - text_offsets,
            )
            score = _logistic(_build_score_features(*metrics.values()) @ coefficients)
            return batches.to_struct_array(
                score=score, **metrics, spans=batches.lists(spans, span_bounds)
            )

        return text_udf(lambda: score_batch, ASSESSMENT_TYPE)(text_of(text))


def _select_toxic_cues(snippets: DataFrame) -> list[str]:
    """Select toxicity cues with a likelihood-ratio test, corrected for multiple comparisons.

    A word is counted once per distinct pair of neighbouring words, so repeated lines and
    near-duplicates of a single toxic text do not turn all of its words into cues.
    """
    contexts = (
        snippets.selectExpr("label", "words", "posexplode(words) AS (at, word)")
        .selectExpr("label", "word", "hash(get(words, at - 1), get(words, at + 1))")
        .distinct()
    )
    count_aggs = [
        count_if("label").alias("toxic"),
        count_if(~col("label")).alias("clean"),
    ]
    word_counts = materialize_with_stats(
        contexts.groupBy("word").agg(*count_aggs),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    toxic_total = word_counts.totals["toxic"]
    clean_total = word_counts.totals["clean"]
    if not toxic_total or not clean_total:
        return []
    log_likelihood_ratio = " + ".join(
        f"coalesce({name} * ln({name} / (toxic + clean) / {total / (toxic_total + clean_total)}D), 0)"
        for name, total in word_counts.totals.items()
    )
    cues = (
        word_counts.rows.withColumn(
            "cue", explode(array_distinct(array(*map(expr, CUES))))
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(f"toxic / {toxic_total} >= {CUE_RATIO} * clean / {clean_total}")
        .filter(f"{log_likelihood_ratio} >= {math.log(word_counts.count * len(CUES))}")
        .orderBy(expr(log_likelihood_ratio).desc(), "cue")
    )
    return [row["cue"] for row in cues.take(LEXICON_SIZE)]


def tag_words(labelled_docs: DataFrame) -> DataFrame:
    """Split texts with a boolean ``label`` into snippets and return ``(words, tags, has_cue)``.

    Words in non-toxic texts are never tagged, so cues that occur there serve as negative examples.
    """
    docs_with_snippets = labelled_docs.withColumn(
        "snippets", regexp_extract_all(lower("text"), lit(SNIPPET), 0)
    )
    words = regexp_extract_all("snippet", lit(WORD), 0).alias("words")
    snippets = materialize(
        explode_computed(docs_with_snippets, "snippets", "snippet").select(
            "label", words
        )
    )
    lexicon = ", ".join(f"'{cue}'" for cue in ["", *_select_toxic_cues(snippets)])
    is_cue = " OR ".join(f"{cue} IN ({lexicon})" for cue in CUES)
    return snippets.selectExpr(
        "*", f"transform(words, word -> {is_cue}) AS cues"
    ).selectExpr(
        "words",
        "transform(cues, cue -> cue AND label) AS tags",
        "array_max(cues) AS has_cue",
    )


def fit_tagger(
    tagged_snippets: DataFrame, max_snippets: int = 3000, l2_penalty: float = 0.3
) -> crf.LinearChainCRF:
    """Train a CRF on the output of :func:`tag_words` or on manual annotations in the same schema.

    Args:
        max_snippets: maximum number of rows to sample for each value of ``has_cue``.
    """
    sample = pa.concat_tables(
        collect_deterministic_sample(tagged_snippets.filter(condition), max_snippets)
        for condition in ("has_cue", "NOT has_cue")
    )
    words = sample["words"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    padded_text, word_bounds = concat_texts(
        words.flatten().to_numpy(zero_copy_only=False)
    )
    hashed_features = crf.features(
        normalize_code_points(padded_text), word_bounds[:-1] + 1, word_bounds[1:] - 1
    )
    bounds = batches.lengths_to_bounds(words.value_lengths().to_numpy())
    return crf.LinearChainCRF.fit(
        hashed_features,
        tags.flatten().to_numpy(zero_copy_only=False),
        bounds,
        l2_penalty,
    )


def _fit_calibration_curve(sample: pa.Table, l2_penalty: float = 0.1) -> np.ndarray:
    """Fit a weighted logistic regression. A synthetic empty, non-toxic text anchors low scores."""
    features = _build_score_features(*(np.append(sample[name], 0) for name in FIGURES))
    labels = np.append(sample["label"], False)
    sample_weights = np.append(sample["weight"], 1)

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        gradient = (sample_weights * (_logistic(logits) - labels)) @ features
        return (
            loss + l2_penalty * (coefficients @ coefficients) / 2,
            gradient + l2_penalty * coefficients,
        )

    return crf.minimise(objective, features.shape[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 1500,
    max_snippets: int = 3000,
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` rows and binary (0 or 1) ``(doc_id, toxic)`` labels.

    Null labels and ids are ignored, a document with conflicting labels is treated as toxic, and
    duplicate texts count once. Without toxic examples, every text gets the same low score.

    Args:
        texts_per_label: maximum number of documents to sample per class.
        max_snippets: see :func:`fit_tagger`.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    with scratch_scope():
        sampled_labels = materialize_with_stats(
            sample_per_label(doc_labels, "doc_id", texts_per_label)
        )
        texts = docs.select("doc_id", text_of("text").alias("text")).join(
            sampled_labels.lookup, "doc_id"
        )
        labelled_docs = materialize(texts.drop("doc_id").distinct())
        tagger = fit_tagger(materialize(tag_words(labelled_docs)), max_snippets)
        scored_docs = ToxicityModel(tagger, np.zeros(3)).assess(labelled_docs)
        metrics = scored_docs.select(*FIGURES, "label", "weight")
        return ToxicityModel(
            tagger,
            _fit_calibration_curve(
                collect_deterministic_sample(metrics, 2 * texts_per_label)
            ),
        )
