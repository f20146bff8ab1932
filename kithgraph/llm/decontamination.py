"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z
lower-cased. Every word n-gram of a benchmark item is added to an automaton, which scans each
document in one pass within its partition. Matches are mapped back to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sha2,
    xxhash64,
)

from kithgraph.llm import batches
from kithgraph.llm.batches import unused_column_name, text_of, text_udf, with_fields
from kithgraph.operators.skew import skew_join
from kithgraph.sources.scratch import materialize, materialize_with_stats

WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"

# Translation table mapping word bytes to their lower-case form and all other bytes to 0.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)).lower()

OVERLAP_TYPE = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, "
    "spans: array<struct<start: long, end: long, first_word: long, end_word: long>>>"
)


class _TokenizedTexts:
    """The normalised words of a batch of texts, with their original offsets."""

    def __init__(self, texts: pa.Array):
        self._raw, self._byte_bounds = batches.flat_bytes(texts)
        lowercased = np.frombuffer(self._raw.tobytes().translate(WORD_BYTES), np.uint8)
        in_word = lowercased != 0
        self.starts, self.ends, self.bounds = batches.find_runs(
            in_word, self._byte_bounds
        )
        self.values = batches.binaries(
            lowercased[in_word], batches.lengths_to_bounds(self.ends - self.starts)
        )

    def spans(self, hit_mask: np.ndarray) -> pa.Array:
        """Return each text's runs of matched words as code point and word offsets."""
        first_word, end_word, bounds = batches.find_runs(hit_mask, self.bounds)
        text_indices = batches.owners(bounds)
        continuation_offsets = np.flatnonzero(self._raw >> 6 == 0b10)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(self._byte_bounds[text_indices])
        spans = batches.to_struct_array(
            start=to_char_offsets(self.starts[first_word]) - text_starts,
            end=to_char_offsets(self.ends[end_word - 1]) - text_starts,
            first_word=first_word - self.bounds[text_indices],
            end_word=end_word - self.bounds[text_indices],
        )
        return batches.lists(spans, bounds)


class _OverlapScanner:
    """An Aho-Corasick matcher built from ``(item_id, text)`` rows.

    Each word is encoded as two symbols, the digits of its index in the items' vocabulary. This
    needs far fewer states than matching characters, and a match cannot start or end inside a word.
    """

    def __init__(self, items: pa.Table, window: int):
        words = _TokenizedTexts(items["text"].combine_chunks())
        self._vocabulary = words.values.unique()
        item_ids_by_ngram = defaultdict(set)
        for item_id, symbols in zip(items["item_id"].to_pylist(), self._spelled(words)):
            width = min(2 * window, len(symbols))
            for start in range(0, len(symbols) - width + 1, 2):
                item_ids_by_ngram[symbols[start : start + width]].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for symbols, item_ids in item_ids_by_ngram.items():
            self._automaton.add_word(symbols, (len(symbols) // 2, frozenset(item_ids)))
        self._automaton.make_automaton()

    def _spelled(self, words: _TokenizedTexts) -> list[str]:
        unknown_id = len(self._vocabulary)
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(unknown_id).to_numpy()
        )
        base = math.isqrt(unknown_id) + 1
        digits = np.column_stack([1 + word_ids // base, 1 + base + word_ids % base])
        symbols = digits.astype("<u4").tobytes().decode("utf-32-le")
        return [
            symbols[2 * start : 2 * end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]

    def __call__(
        self, texts: pa.Array, previous_overlaps: pa.Array | None = None
    ) -> pa.Array:
        words = _TokenizedTexts(texts)
        hit_mask = np.zeros(len(words.values), bool)
        previous_rows = (
            [None] * len(texts)
            if previous_overlaps is None
            else previous_overlaps.to_pylist()
        )
        item_ids = [
            self._mark(symbols, hit_mask[start:], previous_overlap)
            for symbols, start, previous_overlap in zip(
                self._spelled(words), words.bounds, previous_rows
            )
        ]
        return batches.to_struct_array(
            n_words=np.diff(words.bounds),
            n_hit=batches.segment_sums(hit_mask, words.bounds).astype(np.int64),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=words.spans(hit_mask),
        )

    def _mark(
        self, symbols: str, hit_mask: np.ndarray, previous_overlap: dict | None
    ) -> list[str]:
        """Flag one text's matched words in ``hit_mask`` and return the matching item ids."""
        item_id_sets = set()
        for end_index, (length, item_ids) in (
            self._automaton.iter(symbols) if self._automaton else ()
        ):
            hit_mask[end_index // 2 + 1 - length : end_index // 2 + 1] = True
            item_id_sets.add(item_ids)
        if previous_overlap:
            item_id_sets.add(frozenset(previous_overlap["item_ids"]))
            for span in previous_overlap["spans"]:
                hit_mask[span["first_word"] : span["end_word"]] = True
        return sorted(set().union(*item_id_sets))


class Benchmark:
    """Test items that must be excluded from training data.

    Args:
        items: rows with an ``item_id`` and the text columns ``fields``. Null texts and texts
            without words match nothing. Rows sharing an id form one item; a null id is treated as
            an empty string.
        fields: text columns, such as the question and the answer. N-grams never span two fields.
        window: the n-gram size in words. A shorter text must match in full.
        automaton_words: the approximate maximum number of words sent to each task, at up to 2 KB
            per word. Larger benchmarks are split into several automata, with one scan each.
    """

    def __init__(
        self,
        items: DataFrame,
        fields: Sequence[str] = ("text",),
        window: int = 13,
        automaton_words: int = 200_000,
    ):
        if window < 1:
            raise ValueError(f"a window needs at least one word, not {window}")
        text = explode(array(*map(text_of, fields))).alias("text")
        texts = items.select(text_of("item_id").alias("item_id"), text).distinct()
        word_count = regexp_count("text", lit(WORD_PATTERN))
        materialized = materialize_with_stats(
            texts.filter(word_count > 0), words=F.sum(word_count)
        )
        self._items = materialized.rows
        self._window = window
        self._scans = max(
            1, math.ceil((materialized.totals["words"] or 0) / automaton_words)
        )

    def overlaps(
        self, docs: DataFrame, words_per_hit: int = 20, text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

        A word is a hit if it is part of any matching n-gram, and a document is contaminated if at
        least one in ``words_per_hit`` words is a hit. ``item_ids`` are sorted strings. Each span
        covers the code point range ``[start, end)`` of the original text. A null or empty text has
        no words and is clean; duplicate rows get the same result.
        """
        overlap_col = unused_column_name(docs, "overlap")
        scanned = self._scanned(docs, text_col, overlap_col)
        flattened = with_fields(
            scanned, col(overlap_col), ["n_words", "n_hit", "item_ids", "spans"]
        )
        return flattened.withColumn(
            "contaminated", _meets_overlap_threshold(col(overlap_col), words_per_hit)
        ).drop(overlap_col)

    def keep_clean(
        self, docs: DataFrame, words_per_hit: int = 20, text_col: str = "text"
    ) -> DataFrame:
        """Drop the rows that :meth:`overlaps` flags as contaminated, keeping the input schema."""
        overlap_col = unused_column_name(docs, "overlap")
        scanned = self._scanned(docs, text_col, overlap_col)
        return scanned.filter(
            ~_meets_overlap_threshold(col(overlap_col), words_per_hit)
        ).drop(overlap_col)

    def _scanned(self, docs: DataFrame, text_col: str, overlap_col: str) -> DataFrame:
        """Run all scans, materializing the few hits by text hash for the next scan to extend."""
        scanned = docs.withColumn(overlap_col, self._scan(0, text_of(text_col)))
        join_key = unused_column_name(docs, "digest")
        digest = sha2(text_of(text_col), 256)
        for scan_index in range(1, self._scans):
            hits = scanned.select(digest.alias(join_key), overlap_col).filter(
                col(overlap_col)["n_hit"] > 0
            )
            distinct_hits = materialize(hits.distinct())
            joined = skew_join(
                docs.withColumn(join_key, digest), distinct_hits, join_key, "left"
            ).drop(join_key)
            scanned = joined.withColumn(
                overlap_col, self._scan(scan_index, text_of(text_col), col(overlap_col))
            )
        return scanned

    def _scan(self, scan_index: int, *udf_args: Column) -> Column:
        in_bucket = pmod(xxhash64("item_id", "text"), lit(self._scans)) == scan_index
        items = self._items.filter(in_bucket).toArrow()
        window = self._window
        return text_udf(lambda: _OverlapScanner(items, window), OVERLAP_TYPE)(*udf_args)


def _meets_overlap_threshold(overlap: Column, words_per_hit: int) -> Column:
    return overlap["n_hit"] * words_per_hit >= greatest(overlap["n_words"], lit(1))
