"""Near-duplicate detection with SimHash (Charikar, 2002) and exact Hamming distance search.

Texts are read once, and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated
before the search. Each one probes the bit partitions from :mod:`kithgraph.llm.pigeonhole` with its
own thresholds, and the resulting candidates are verified on all bits.

Oversized buckets skip pairwise comparison. Fingerprints that belong to or probe such a bucket use
a meet-in-the-middle search instead: two fingerprints are within distance d if and only if flipping
up to d/2 bits of each (rounded up for one, down for the other) can make them equal. This finds the
same groups with a fixed number of rows per fingerprint.
"""

import re
from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode_outer,
    struct,
)
from xxhash import xxh64_intdigest

from kithgraph.llm import batches, pigeonhole
from kithgraph.llm.batches import unused_column_name, text_of, text_udf
from kithgraph.llm.groups import propagate_component_min
from kithgraph.llm.pigeonhole import (
    BITS,
    CandidateEstimator,
    Partitioning,
    to_bit_matrix,
    enumerate_flip_masks,
    build_bitmask,
)
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import Saved, materialize, materialize_with_stats
from kithgraph.sources.sizes import can_broadcast_rows

SEED = 42

# Long texts are tokenized in chunks and their shingles hashed in batches.
TEXT_PART = re.compile(rb"(?s).{1,262144}\S*")
SHINGLE_BATCH_SIZE = 65_535


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in TEXT_PART.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(*(islice(it, offset, None) for offset, it in enumerate(word_iters))),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(xxh64_intdigest, _shingles(text, shingle_words), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += to_bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return (
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8").item()
    )


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a text column as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return text_udf(lambda: fingerprint_batch, "long")(text_of(text))


def _sum_over_batches(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape arrays."""
    initial = count_fn(np.zeros(0, np.int64)).astype(np.int64)

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subtotal = sum(
            (
                count_fn(batch["node"].to_numpy()).astype(np.int64)
                for batch in record_batches
            ),
            initial,
        )
        cells = np.flatnonzero(subtotal)
        yield pa.record_batch({"cell": cells, "count": subtotal.flat[cells]})

    partial_sums = nodes.select("node").mapInArrow(
        sum_partition, "cell long, count long"
    )
    cells, counts = partial_sums.groupBy("cell").sum("count").toArrow().columns
    return np.bincount(cells.to_numpy(), counts.to_numpy(), initial.size).reshape(
        initial.shape
    )


def _bit_cooccurrence(fingerprints: np.ndarray) -> np.ndarray:
    bits = to_bit_matrix(fingerprints).astype(np.float64)
    return bits.T @ bits


def _long_array(values: list[int]) -> str:
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<long>)"


def _index_and_probes(nodes: Saved, distance: int) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's index buckets and probe buckets, both as ``(node, part, value)``."""
    num_partitions = pigeonhole.partition_count(nodes.count, distance)
    partitions = pigeonhole.group_bits(
        _sum_over_batches(nodes.rows, _bit_cooccurrence), nodes.count, num_partitions
    )
    partitioning = Partitioning(partitions)
    histograms = _sum_over_batches(nodes.rows, partitioning.histograms)

    @arrow_udf("array<int>")
    def compute_thresholds(node_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = CandidateEstimator(partitioning, histograms, distance)
        for batch in node_batches:
            thresholds = estimator.thresholds(batch.to_numpy())
            yield batches.lists(
                thresholds.ravel(), np.arange(0, thresholds.size + 1, num_partitions)
            )

    masks = _long_array([build_bitmask(bits) for bits in partitions])
    index = nodes.rows.selectExpr("node", f"posexplode({masks}) AS (part, mask)")
    # Flip masks are sorted by popcount, so those within a threshold form a prefix.
    masks_by_part = f"array({', '.join(_long_array(enumerate_flip_masks(bits, distance)) for bits in partitions)})"
    mask_counts = [
        [len(enumerate_flip_masks(bits, t)) for t in range(-1, distance + 1)]
        for bits in partitions
    ]
    prefix_length = (
        f"int(array({', '.join(map(_long_array, mask_counts))})[part][threshold + 1])"
    )
    probes = (
        nodes.rows.select(
            "node",
            posexplode_outer(compute_thresholds("node")).alias("part", "threshold"),
        )
        .selectExpr(
            "node",
            "part",
            f"explode(slice({masks_by_part}[part], 1, {prefix_length})) AS flip",
        )
        .selectExpr("node", "part", f"(node ^ flip) & {masks}[part] AS value")
    )
    return index.selectExpr("node", "part", "node & mask AS value"), probes


def _links_by_midpoints(nodes: DataFrame, distance: int) -> DataFrame:
    """Return edges connecting distinct ``nodes`` within ``distance``, without pairwise comparison.

    Every node that reaches a midpoint is within ``distance`` of each node that reaches it in at
    most ``distance // 2`` bit flips, so one edge to the smallest such node is enough. The number
    of nodes per midpoint is bounded by the number of flip masks.
    """
    masks = _long_array(
        enumerate_flip_masks(tuple(range(BITS)), distance - distance // 2)
    )
    nearby_node = expr(f"if(bit_count(flip) <= {distance // 2}, node, NULL)")
    return (
        nodes.selectExpr("node", f"explode({masks}) AS flip")
        .select(
            "node",
            F.min(nearby_node)
            .over(Window.partitionBy(expr("node ^ flip")))
            .alias("other"),
        )
        .filter("node != other")
    )


def _broadcast_or_salted_join(
    left: DataFrame, right: Saved, on: str | list[str], how: str
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough; otherwise salt the hot keys."""
    if can_broadcast_rows(left.sparkSession, right.count):
        return left.join(right.lookup, on, how)
    return skew_join(left, right.rows, on, how)


def close_links(nodes: Saved, distance: int, bucket_size: int) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints within ``distance`` bits.

    Every such pair is connected, either directly or through other edges.
    """
    bucket_keys = ["part", "value"]
    index, probes = _index_and_probes(nodes, distance)
    hot_buckets = materialize_with_stats(
        index.groupBy(bucket_keys)
        .count()
        .filter(col("count") > bucket_size)
        .drop("count")
    )
    if hot_buckets.count:
        probes = materialize(probes)
        hot_bucket_nodes = _broadcast_or_salted_join(
            index.union(probes), hot_buckets, bucket_keys, "left_semi"
        ).select("node")
        index, probes = (
            _broadcast_or_salted_join(df, hot_buckets, bucket_keys, "left_anti")
            for df in (index, probes)
        )
    edges = (
        probes.join(index.withColumnRenamed("node", "other").hint("merge"), bucket_keys)
        .filter(f"other < node AND bit_count(node ^ other) <= {distance}")
        .select("node", "other")
    )
    if hot_buckets.count:
        edges = edges.union(_links_by_midpoints(hot_bucket_nodes.distinct(), distance))
    return edges.distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if they differ in at most ``distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the row with that id. Null and empty
    texts share the fingerprint 0. Other columns are ignored.

    Null ids sort last. If several rows in a component share the smallest id, those with the
    smallest fingerprint are flagged.

    Args:
        bucket_size: larger buckets use the meet-in-the-middle search. Does not affect the result.
    """
    if shingle_words < 1 or not 0 <= distance < BITS:
        raise ValueError(
            f"cannot compare {shingle_words}-word shingles within {distance} bits"
        )
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "node")
    min_doc_ids = fingerprints.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize_with_stats(min_doc_ids.select("node", sort_key.alias("first")))
    components = propagate_component_min(
        nodes.rows, close_links(nodes, distance, bucket_size), "first"
    )
    return skew_join(fingerprints, components, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        col("first").eqNullSafe(sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group, preserving the input schema.

    Only the ids to drop are joined to the texts, so the texts are not shuffled as long as those ids
    can be broadcast. Rows with a null or duplicate id are also matched by fingerprint.
    """
    groups = group_near_duplicates(docs, shingle_words, distance, bucket_size)
    keep_flags = materialize(groups.select("doc_id", "fingerprint", "kept"))
    is_ambiguous = (count("*") > 1) | isnull("doc_id")
    id_flags = keep_flags.groupBy("doc_id").agg(
        is_ambiguous.alias("unclear"), bool_and("kept").alias("kept")
    )
    flagged_ids = materialize_with_stats(
        id_flags.filter("unclear OR NOT kept").drop("kept"), unclear=count_if("unclear")
    )
    unambiguous_docs = _broadcast_or_salted_join(
        docs.filter("doc_id IS NOT NULL"), flagged_ids, "doc_id", "left_anti"
    )
    if not flagged_ids.totals["unclear"]:
        return unambiguous_docs.to(docs.schema)

    fingerprint_col, canonical_id_col, canonical_fingerprint_col = (
        unused_column_name(docs, n) for n in ("own", "kept_id", "kept_print")
    )
    ambiguous_ids = materialize_with_stats(flagged_ids.rows.filter("unclear"))
    duplicate_id_docs = _broadcast_or_salted_join(
        docs, ambiguous_ids, "doc_id", "left_semi"
    )
    ambiguous_docs = duplicate_id_docs.unionByName(docs.filter("doc_id IS NULL"))
    candidates = ambiguous_docs.withColumn(
        fingerprint_col, fingerprint("text", shingle_words)
    ).dropDuplicates(["doc_id", fingerprint_col])
    canonical_keys = (
        keep_flags.filter("kept")
        .drop("kept")
        .distinct()
        .toDF(canonical_id_col, canonical_fingerprint_col)
    )
    join_condition = expr(
        f"doc_id <=> {canonical_id_col} AND {fingerprint_col} = {canonical_fingerprint_col}"
    )
    resolved_docs = candidates.join(canonical_keys, join_condition, "left_semi").drop(
        fingerprint_col
    )
    return unambiguous_docs.unionByName(resolved_docs).to(docs.schema)
