"""Detect near-duplicate embeddings with one HNSW graph per shard.

Identical vectors are collapsed into one node. Each label's nodes are hash-partitioned into shards
of bounded size, and each shard's graph is built once. A task then processes each pair of shards in
a label, querying both ways and widening the beam until the recall checks pass. Candidates are
verified in double precision. A task returns counts and a spanning forest, never the pairs.

Memory per task is fixed, but the number of shard pairs is quadratic in a label's shard count.
Keeping the cost low relies on labels that separate unrelated vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from kithgraph.llm import batches
from kithgraph.llm.groups import propagate_component_min, merge_components
from kithgraph.llm.hnsw import HnswIndex
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import materialize

BLOCKING_KEYS = ["label", "dimensions"]
DIGEST = ["digest_a", "digest_b"]

# Searches run in single precision, so they also accept candidates this far below the threshold.
ROUNDING_MARGIN = 1e-4

AUDIT_SAMPLE_SIZE = 200
COSINE_BATCH_SIZE = 1 << 21


class SearchConfig(NamedTuple):
    """Parameters for building and searching the HNSW graphs.

    Attributes:
        shard_size: the approximate number of distinct vectors per graph.
        degree: the maximum number of links per node in one layer.
        beam: the beam width for building graphs, and the initial width for searches.
        recall: the minimum fraction of sampled links that a search must find.
    """

    shard_size: int = 20_000
    degree: int = 32
    beam: int = 32
    recall: float = 0.99


class _Shard:
    """The rows of one shard, sorted in graph node order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([(name, "ascending") for name in DIGEST])
        flat_values = self.rows["embedding"].combine_chunks().flatten().to_numpy()
        vectors = flat_values.reshape(len(rows), -1).astype(np.float64)
        # Scaling by a power of two is exact, and keeps the squares of any finite vector in range.
        self.exact = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.exact, axis=1)
        self.units = (self.exact / self.norms[:, None]).astype(np.float32)

    def with_links(self, config: SearchConfig) -> pa.Table:
        """Build the graph and add ``links``: each node's adjacency lists, bottom layer first."""
        layers = HnswIndex.build(self.units, config.degree, config.beam).layers[::-1]
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        stacked = np.vstack(layers)[np.argsort(node_indices, kind="stable")]
        adjacency_lists = batches.lists(
            stacked.ravel(), np.arange(0, stacked.size + 1, config.degree)
        )
        links = batches.lists(
            adjacency_lists, batches.lengths_to_bounds(np.bincount(node_indices))
        )
        return self.rows.append_column("links", links)

    def graph(self) -> HnswIndex:
        """Load the graph stored by :meth:`with_links`."""
        links = self.rows["links"].combine_chunks()
        adjacency_lists = links.flatten()
        bounds = batches.lengths_to_bounds(links.value_lengths().to_numpy())
        stacked = adjacency_lists.flatten().to_numpy().reshape(len(adjacency_lists), -1)
        levels = np.arange(len(adjacency_lists)) - bounds[batches.owners(bounds)]
        return HnswIndex(
            self.units,
            [stacked[levels == level] for level in range(levels.max(), -1, -1)],
        )


def _verify_candidates(
    left: _Shard,
    left_indices: np.ndarray,
    right: _Shard,
    right_indices: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left_indices`` with a mask of verified links to ``right_indices``."""
    vectors = right.exact[right_indices]
    norms = right.norms[right_indices]
    batch_size = max(1, COSINE_BATCH_SIZE // len(right_indices))
    for start in range(0, len(left_indices), batch_size):
        batch = left_indices[start : start + batch_size]
        is_linked = (
            left.exact[batch] @ vectors.T / np.outer(left.norms[batch], norms)
            >= threshold
        )
        yield batch, (
            is_linked & (batch[:, None] != right_indices)
            if left is right
            else is_linked
        )


class _ShardPair:
    """Two shards, or one paired with itself. Indices cover the first shard and then the second."""

    def __init__(self, shards: list[_Shard], threshold: float, config: SearchConfig):
        self._shards = shards
        self._threshold = threshold
        self._search = config
        self._floor = threshold - ROUNDING_MARGIN
        self._starts = batches.lengths_to_bounds([len(shard.rows) for shard in shards])
        self._candidates = np.arange(self._starts[-1])

    def links(self) -> pa.Table:
        """Return ``(node, root, found)`` per linked node; the ``found`` count includes duplicates."""
        for side in range(len(self._shards)):
            self._query(asking=len(self._shards) - 1 - side, asked=side)
        rows = pa.concat_tables(
            shard.rows.select(["node", "copies"]) for shard in self._shards
        )
        node_ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        roots = np.arange(len(node_ids))
        link_counts = np.zeros(len(node_ids), np.int64)
        left = self._shards[0]
        right = self._shards[-1]
        right_offset = self._starts[-2]
        for group in self._candidate_groups():
            left_indices = group[group < self._starts[1]]
            right_indices = group[group >= right_offset]
            if not len(right_indices):
                continue
            for batch, is_linked in _verify_candidates(
                left, left_indices, right, right_indices - right_offset, self._threshold
            ):
                link_counts[batch] += is_linked @ copies[right_indices]
                if left is not right:
                    link_counts[right_indices] += copies[batch] @ is_linked
                row, column = np.nonzero(
                    is_linked & (roots[batch, None] != roots[right_indices])
                )
                merge_components(roots, batch[row], right_indices[column])
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "found": link_counts}
        ).filter(link_counts > 0)

    def _candidate_groups(self) -> list[np.ndarray]:
        members = np.flatnonzero(np.bincount(self._candidates)[self._candidates] > 1)
        members = members[np.argsort(self._candidates[members], kind="stable")]
        return np.split(members, np.flatnonzero(np.diff(self._candidates[members])) + 1)

    def _query(self, asking: int, asked: int) -> None:
        """Query shard ``asked`` with the vectors of shard ``asking`` and merge candidate groups."""
        graph = self._shards[asked].graph()
        queries = self._shards[asking].units
        query_offset = self._starts[asking]
        graph_offset = self._starts[asked]
        merge_components(
            self._candidates,
            *(graph_offset + endpoints for endpoints in graph.close_links(self._floor)),
        )
        beam = self._search.beam
        while True:
            if self._finds_planted(graph, graph_offset, beam):
                for query_indices, neighbours in graph.within(
                    queries, beam, self._floor
                ):
                    merge_components(
                        self._candidates,
                        query_offset + query_indices,
                        graph_offset + neighbours,
                    )
                if self._has_true_links(asking, asked):
                    return
            if beam * self._search.degree >= len(graph.vectors):
                # A wider beam would visit every node anyway, so fall back to brute force.
                self._candidates[:] = 0
                return
            beam *= 2

    def _finds_planted(self, graph: HnswIndex, graph_offset: int, beam: int) -> bool:
        """Check worst-case recall with synthetic queries just within the threshold of sampled nodes.

        Unlike real links, which may be very rare, these can be generated for every shard. Finding
        any near-duplicate of the target counts, so a large cluster does not have to fit in the beam.
        """
        rng = np.random.default_rng(0)
        sample = rng.permutation(len(graph.vectors))[:AUDIT_SAMPLE_SIZE]
        targets = graph.vectors[sample]
        orthogonal = rng.standard_normal(targets.shape, np.float32)
        orthogonal -= targets * (orthogonal * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            ROUNDING_MARGIN
        )
        synthetic_queries = (
            self._threshold * targets + (1 - self._threshold**2) ** 0.5 * orthogonal
        )
        groups = self._candidates[graph_offset:]
        is_found = np.zeros(len(sample), bool)
        for query_indices, neighbours in graph.within(
            synthetic_queries, beam, self._floor
        ):
            is_found[
                query_indices[groups[neighbours] == groups[sample[query_indices]]]
            ] = True
        return is_found.mean() >= self._search.recall

    def _has_true_links(self, asking: int, asked: int) -> bool:
        """Check candidate recall against a brute-force search for a sample of queries."""
        query_shard = self._shards[asking]
        target_shard = self._shards[asked]
        sample = np.random.default_rng(0).permutation(len(query_shard.rows))[
            :AUDIT_SAMPLE_SIZE
        ]
        target_indices = np.arange(len(target_shard.rows))
        groups = self._candidates[self._starts[asked] + target_indices]
        num_expected = num_found = 0
        for batch, is_linked in _verify_candidates(
            query_shard, sample, target_shard, target_indices, self._threshold
        ):
            is_candidate = (
                self._candidates[self._starts[asking] + batch, None] == groups
            )
            num_expected = num_expected + is_linked.sum()
            num_found = num_found + (is_linked & is_candidate).sum()
        return num_found >= self._search.recall * num_expected


def _build_graphs(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Build one graph per shard, adding ``shard``, the shard count ``shards``, and ``links``."""
    shard_counts = nodes.groupBy(BLOCKING_KEYS).agg(
        ceil(count("*") / config.shard_size).alias("shards")
    )
    joined = skew_join(nodes.drop("first_id"), materialize(shard_counts), BLOCKING_KEYS)
    sharded = joined.withColumn("shard", expr("pmod(digest_b, shards)"))
    schema = f"{sharded.schema.toNullable().toDDL()}, links array<array<int>>"
    shards = sharded.groupBy(*BLOCKING_KEYS, "shard")
    return shards.applyInArrow(lambda rows: _Shard(rows).with_links(config), schema)


def _search_graphs(
    graphs: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    """Search every pair of shards within a label, including each shard against itself."""

    def search_shard_pair(rows: pa.Table) -> pa.Table:
        shard_ids = rows["shard"].to_numpy()
        shards = [
            _Shard(rows.filter(shard_ids == shard_id))
            for shard_id in np.unique(shard_ids)
        ]
        return _ShardPair(shards, threshold, config).links()

    pair_keys = {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    return (
        graphs.withColumn("partner", expr("explode(sequence(0, shards - 1))"))
        .withColumns(pair_keys)
        .groupBy(*BLOCKING_KEYS, *pair_keys)
        .applyInArrow(search_shard_pair, "node long, root long, found long")
    )


def group_near_duplicate_vectors(
    vectors: DataFrame, threshold: float, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding, label)`` row.

    Two rows can be linked if their labels and dimensions are equal and their cosine similarity is
    at least ``threshold``. ``n_links`` counts a row's links, ``component_id`` is the smallest id in
    its connected component, and ``kept`` marks the rows with that id. Other columns are ignored.

    A row stays unlinked if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Duplicate rows are linked to each other. A null id counts as the smallest
    only if the component has no other id.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('infinity'))"
    ).eqNullSafe(True)
    digests = {name: xxhash64(lit(name), "label", "embedding") for name in DIGEST}
    nodes = materialize(
        vectors.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(digests)
        .withColumns(
            {"dimensions": size("embedding"), "node": monotonically_increasing_id()}
        )
    )
    matches = materialize(
        _search_graphs(materialize(_build_graphs(nodes, config)), threshold, config)
    )
    forest = matches.filter("node != root").select("node", "root").distinct()
    node_results = (
        propagate_component_min(
            nodes.select("node", "copies", "first_id", *DIGEST), forest, "first_id"
        )
        .join(
            matches.groupBy("node").agg(F.sum("found").alias("found")), "node", "left"
        )
        .selectExpr(*DIGEST, "coalesce(found, 0) + copies - 1 AS n_links", "first_id")
    )
    row_digests = materialize(
        vectors.select(
            "vec_id",
            *(when(is_valid, digest).alias(name) for name, digest in digests.items()),
        )
    )
    valid_rows = skew_join(row_digests.dropna(subset=DIGEST), node_results, DIGEST)
    invalid_rows = row_digests.filter("digest_a IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return (
        valid_rows.selectExpr("vec_id", "n_links", "first_id AS component_id")
        .union(invalid_rows)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
