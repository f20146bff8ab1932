"""Nearest-centroid language identification.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, so that its scripts and registers need not share one mean. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected if
it lies outside that centroid's radius. The model has a fixed size, and inference is a single pass
with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, xxhash64

from kithgraph.llm import batches
from kithgraph.llm.batches import text_of, text_udf, with_fields
from kithgraph.llm.letters import SEPARATOR, concat_texts, normalize_code_points
from kithgraph.llm.sampling import sample_per_label
from kithgraph.sources.scratch import materialize_with_stats

UNDETERMINED = "und"
LONGEST_GRAM = 4
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

# Knuth's multiplier for 32-bit multiplicative hashing.
HASH_MULTIPLIER = np.uint32(2654435761)

# The n-grams of a very long text are counted this many code points at a time.
WINDOW = 1 << 20

CLUSTERING_PASSES = 10


class _SparseVectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def weighted(self, idf: np.ndarray) -> _SparseVectors:
        """Convert counts to L2-normalized TF-IDF. Sublinear TF keeps repeats from dominating."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(batches.segment_sums(weights**2, self.bounds), dtype=np.float32)
        return self._replace(values=weights / np.repeat(norms, np.diff(self.bounds)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per vector and one column per centroid."""
        row_slices = map(slice, self.bounds, self.bounds[1:])
        return np.array(
            [self.values[s] @ centroids.take(self.features[s], 0) for s in row_slices]
        )

    def centroids(self, assignments: np.ndarray) -> np.ndarray:
        """Return L2-normalized centroids, with one column per non-empty cluster."""
        clusters, dense_ids = np.unique(assignments, return_inverse=True)
        flat_indices = (
            self.features * len(clusters) + dense_ids[batches.owners(self.bounds)]
        )
        totals = np.bincount(
            flat_indices, self.values, FEATURES * len(clusters)
        ).reshape(FEATURES, -1)
        return (totals / np.linalg.norm(totals, axis=0)).astype(np.float32)


def _ngram_keys(code_points: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Pack the text index and hash of each n-gram starting in the first ``WINDOW`` code points."""
    is_letter = code_points != SEPARATOR
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    is_ngram = is_letter
    for length in range(1, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * HASH_MULTIPLIER
        if length == 2:
            is_ngram = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            is_ngram = is_letter[length - 2 : -1] & (
                is_ngram[:-1] if length > 3 else True
            )
        packed_keys = (
            text_ids[: len(hashes)] << FEATURE_BITS | hashes >> 32 - FEATURE_BITS
        )
        keys.append(packed_keys[:WINDOW][is_ngram[:WINDOW]])
    return np.concatenate(keys)


def _count_ngrams(texts: list[str]) -> _SparseVectors:
    """Count each text's hashed character n-grams within space-padded words."""
    (padded, bounds), window_counts = concat_texts(texts), []
    for start in range(0, len(padded), WINDOW):
        code_points = normalize_code_points(
            padded[start : start + WINDOW + LONGEST_GRAM]
        )
        text_ids = batches.owners(bounds.clip(start, start + len(code_points)))
        window_counts.append(
            np.unique(_ngram_keys(code_points, text_ids), return_counts=True)
        )
    keys, counts = map(np.concatenate, zip(*window_counts))
    if len(window_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    vector_bounds = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(bounds)))
    return _SparseVectors(
        (keys % FEATURES).astype(np.int32), counts.astype(np.int32), vector_bounds
    )


def _spherical_k_means(vectors: _SparseVectors, num_clusters: int) -> np.ndarray:
    """Fit centroids, initialized deterministically from quantiles of similarity to the mean."""
    num_vectors = len(vectors.bounds) - 1
    similarity_to_mean = vectors.cosines(vectors.centroids(np.zeros(num_vectors)))[:, 0]
    assignments = (
        similarity_to_mean.argsort(kind="stable").argsort()
        * num_clusters
        // num_vectors
    )
    for _ in range(CLUSTERING_PASSES):
        centroids = vectors.centroids(assignments)
        previous = assignments
        assignments = vectors.cosines(centroids).argmax(axis=1)
        if np.array_equal(previous, assignments):
            break
    return centroids


class _Centroids:
    """Nearest-centroid search with a distance normalized for text length.

    A vector with few features has low similarity to every centroid. The distance is therefore
    ``1 - cosine / max_cosine``, where ``max_cosine`` is the upper bound for that many features.
    """

    def __init__(self, centroids: np.ndarray):
        self._centroids = np.ascontiguousarray(centroids)
        self._reachable = np.sqrt(np.cumsum(np.sort(centroids.T)[:, ::-1] ** 2, axis=1))

    def nearest(
        self, vectors: _SparseVectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, cosine similarity and distance of each vector's nearest centroid."""
        cosines = vectors.cosines(self._centroids)
        index = cosines.argmax(axis=1)
        cosine = cosines.max(axis=1).astype(np.float64)
        max_cosine = self._reachable[index, np.maximum(np.diff(vectors.bounds) - 1, 0)]
        return index, cosine.clip(0, 1), (1 - cosine / max_cosine).clip(0, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights, plus the language and radius of each column of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity), ``distance`` and ``rejected`` columns.

        Rejected texts still get their nearest language, with ties broken by name. Texts that are
        null or contain no letters are labelled ``und`` and rejected with score 0, as is every text
        if the model is empty. Duplicate rows get the same prediction.
        """
        fields = ["lang_pred", "score", "distance", "rejected"]
        return with_fields(docs, self._verdict(text), fields)

    def keep_known(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, preserving the input schema."""
        return docs.filter(~self._verdict(text)["rejected"])

    def _verdict(self, text: str) -> Column:
        idf, is_fitted = self.idf, len(self.languages) > 0
        labels = pa.array([UNDETERMINED, *self.languages])
        radii = np.append(-1, self.radii)
        centroid_matrix = (
            self.centroids if is_fitted else np.ones((FEATURES, 1), np.float32)
        )

        def make_predictor():
            centroids = _Centroids(centroid_matrix)

            def predict(batch: pa.Array) -> pa.Array:
                texts = batch.to_pylist()
                index, cosine, distance = centroids.nearest(
                    _count_ngrams(texts).weighted(idf)
                )
                is_scorable = np.array(
                    [is_fitted and any(map(str.isalpha, text)) for text in texts]
                )
                index = np.where(is_scorable, index + 1, 0)
                return batches.to_struct_array(
                    lang_pred=labels.take(index),
                    score=np.where(is_scorable, cosine, 0.0),
                    distance=np.where(is_scorable, distance, 1.0),
                    rejected=distance > radii[index],
                )

            return predict

        return_type = "struct<lang_pred: string, score: double, distance: double, rejected: boolean>"
        return text_udf(make_predictor, return_type)(text_of(text))


def _ngram_counts_to_arrow(texts: pa.Array) -> pa.Array:
    features, counts, bounds = _count_ngrams(texts.to_pylist())
    return batches.to_struct_array(
        features=batches.lists(features, bounds), counts=batches.lists(counts, bounds)
    )


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    texts_per_language: int = 2000,
    min_similarity_ratio: float = 0.25,
) -> LanguageModel:
    """Fit a model on the distinct ``(text, lang)`` rows with a language and at least one letter.

    Args:
        centroids: maximum number of centroids per language.
        texts_per_language: approximate cap on each language's sample, which one task clusters.
        min_similarity_ratio: a text is rejected if its similarity (``1 - distance``) is below this
            fraction of the median similarity of its language's training texts.
    """
    labelled = docs.select(text_of("text").alias("text"), expr("string(lang) AS label"))
    sampled_docs = sample_per_label(labelled, "text", texts_per_language).distinct()
    ngram_udf = text_udf(
        lambda: _ngram_counts_to_arrow,
        "struct<features: array<int>, counts: array<int>>",
    )
    sample = materialize_with_stats(
        sampled_docs.filter(col("text").rlike(r"\p{L}"))
        .select(
            "label", xxhash64("text").alias("order"), ngram_udf("text").alias("grams")
        )
        .select("label", "order", "grams.*")
    )
    feature_counts = (
        sample.rows.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    doc_freq = np.zeros(FEATURES)
    counts_table = feature_counts.toArrow()
    doc_freq[counts_table["feature"].to_numpy()] = counts_table["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count) / (1 + doc_freq))).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        features = group["features"].combine_chunks()
        counts = group["counts"].combine_chunks()
        csr_arrays = (features.values, counts.values, features.offsets)
        vectors = _SparseVectors(*(array.to_numpy() for array in csr_arrays)).weighted(
            idf
        )
        centroid_matrix = _spherical_k_means(vectors, centroids)
        median_distance = np.median(_Centroids(centroid_matrix).nearest(vectors)[2])
        metadata = {
            "lang": group["label"][0],
            "radius": 1 - min_similarity_ratio * (1 - median_distance),
        }
        return pa.table(
            {name: [v] for name, v in metadata.items()}
            | {"centroids": [centroid_matrix.tobytes()]}
        )

    by_language = sample.rows.filter("size(features) > 0").groupBy("label")
    fitted = by_language.applyInArrow(
        fit_centroids, "lang string, radius double, centroids binary"
    )
    labels = []
    radii = []
    centroid_matrices = [np.zeros((FEATURES, 0), np.float32)]
    for row in fitted.toArrow().sort_by("lang").to_pylist():
        centroid_matrices.append(
            np.frombuffer(row["centroids"], np.float32).reshape(FEATURES, -1)
        )
        labels += [row["lang"]] * centroid_matrices[-1].shape[1]
        radii += [row["radius"]] * centroid_matrices[-1].shape[1]
    sample.discard()
    return LanguageModel(idf, np.hstack(centroid_matrices), labels, np.array(radii))
