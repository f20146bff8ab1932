"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: joining the encodings of two byte strings gives the encoding of their
concatenation. Text is therefore encoded by encoding its halves and joining them, and a join only
has to fix the tokens near the boundary. It re-encodes a window around the boundary and widens it
until both edges are stable, meaning the two tokens at an edge are unchanged when encoded alone.

This guarantees that the tokens outside the window are correct. A merge across a boundary can only
come first in the full text if it also comes first in the two tokens at that boundary. A sequence
whose adjacent pairs are all stable is therefore the encoding of its bytes (compare Berglund and
van der Merwe, 2023).

Merges never cross pre-tokens (matches of the split pattern), so higher up the tree a join is plain
concatenation, as it is throughout decoding. Rows are encoded per partition, without a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kithgraph.llm import batches
from kithgraph.llm.batches import text_of, text_udf, with_fields
from kithgraph.llm.word_cache import (
    CHUNK_BYTES,
    SPLIT_PATTERN,
    WordCache,
    concatenate_words,
    unpack_token_ids,
)

# Split longer texts at a multiple of this so runs of one byte stay aligned across boundaries.
ALIGNMENT = 64

# Maximum LRU cache entries for short token windows, which recur often.
WINDOW_CACHE_SIZE = 1 << 17
SHORT_WINDOW_BYTES = 32

# Maximum number of ids looked up per leaf of the decoding tree.
LEAF_IDS = 1 << 16


def _cut(flat: np.ndarray, *offsets: np.ndarray) -> pa.Array:
    """Split each segment of ``flat`` at ``offsets``, whose first array holds the segment starts."""
    return batches.binaries(flat, np.append(np.column_stack(offsets), len(flat)))


class MergeTree:
    """Encodes and decodes within one task, vectorized across many trees one level at a time.

    An *encoding* is a binary value of packed 32-bit ids. Identical subtrees are deduplicated at
    each level.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        token_bytes = map(self._spelling.get, range(max(self._spelling) + 1))
        self._spellings = pa.array(token_bytes, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._merge_short = lru_cache(WINDOW_CACHE_SIZE)(self._merge)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Pre-tokens found in the vocabulary map directly to their ids."""
        matches = [
            match for text in concatenate_words(words) for match in self._matches(text)
        ]
        pretokens = pa.array(matches, pa.string()).cast(pa.binary())
        vocab_ids = (
            pc.index_in(pretokens, self._spellings).view(pa.binary(4)).cast(pa.binary())
        )
        ids, bounds = unpack_token_ids(pc.coalesce(vocab_ids, self.reduce(pretokens)))
        word_bounds = np.searchsorted(
            batches.flat_bytes(pretokens)[1], batches.flat_bytes(words)[1]
        )
        return batches.binaries(ids, bounds[word_bounds])

    def reduce(self, texts: pa.Array) -> pa.Array:
        """Encode each byte string by recursively encoding and joining its halves."""
        distinct = texts.dictionary_encode()
        data, bounds = batches.flat_bytes(distinct.dictionary)
        midpoints = np.diff(bounds) // 2
        if not midpoints.any():
            return batches.binaries(self._byte_ids[data], bounds).take(distinct.indices)
        midpoints -= np.where(midpoints > ALIGNMENT, midpoints % ALIGNMENT, 0)
        halves = self.reduce(_cut(data, bounds[:-1], bounds[:-1] + midpoints))
        return self.join(halves).take(distinct.indices)

    def join(self, encodings: pa.Array) -> pa.Array:
        """Combine each consecutive pair of encodings into the encoding of their joined bytes."""
        ids, bounds = unpack_token_ids(encodings)
        starts = bounds[:-1:2]
        splits = bounds[1::2]
        ends = bounds[2::2]
        low = np.maximum(splits - 1, starts)
        high = np.minimum(splits + 1, ends)
        attempts = []
        latest_indices = np.zeros(len(splits), np.int64)
        pending = np.arange(len(splits))
        while len(pending):
            latest_indices[pending] = sum(map(len, attempts)) + np.arange(len(pending))
            attempts.append(
                self._encode_again(_cut(ids, starts, low, high).take(3 * pending + 1))
            )
            window, offsets = unpack_token_ids(attempts[-1])
            left = low[pending] > starts[pending]
            right = high[pending] < ends[pending]
            left[left] = self._is_unstable(
                ids[low[pending[left]] - 1], window[offsets[:-1][left]]
            )
            right[right] = self._is_unstable(
                window[offsets[1:][right] - 1], ids[high[pending[right]]]
            )
            low[pending[left]] = np.maximum(2 * low - splits, starts)[pending[left]]
            high[pending[right]] = np.minimum(2 * high - splits, ends)[pending[right]]
            pending = pending[left | right]
        parts = _cut(ids, starts, low, high)
        prefix_indices = 3 * np.arange(len(splits))
        reencoded = pa.concat_arrays(attempts).take(latest_indices)
        return pc.binary_join_element_wise(
            parts.take(prefix_indices), reencoded, parts.take(prefix_indices + 2), b""
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes; return null for a null list or one with an unknown id."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        bounds = batches.lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        data, lengths = self._concatenate(flat)
        decoded = batches.binaries(
            data, batches.lengths_to_bounds(batches.segment_sums(lengths, bounds))
        )
        is_invalid = ids.is_null().to_numpy(False) | (
            batches.segment_sums(lengths == 0, bounds) > 0
        )
        return decoded.take(pa.array(np.arange(len(ids)), mask=is_invalid))

    def _concatenate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of ``ids`` and each token's length (0 if unknown)."""
        if len(ids) > LEAF_IDS:
            halves = map(self._concatenate, np.array_split(ids, 2))
            return tuple(map(np.concatenate, zip(*halves)))
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, bounds = batches.flat_bytes(self._spellings.take(masked_ids))
        return data, np.diff(bounds).astype(np.int32)

    def _is_unstable(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each adjacent token pair changes when re-encoded in isolation."""
        pairs = _cut(
            np.column_stack([left_ids, right_ids]).ravel(), 2 * np.arange(len(left_ids))
        )
        return pc.not_equal(self._encode_again(pairs), pairs).to_numpy(
            zero_copy_only=False
        )

    def _encode_again(self, windows: pa.Array) -> pa.Array:
        distinct = windows.dictionary_encode()
        merged = [
            (
                self._merge_short(window)
                if len(window) <= SHORT_WINDOW_BYTES
                else self._merge(window)
            )
            for window in distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ]
        return pa.array(merged, pa.binary()).take(distinct.indices)

    def _merge(self, window: bytes) -> bytes:
        """Run standard BPE on a window's bytes: merge the lowest-rank pair, leftmost first."""
        data = b"".join(map(self._spelling.get, array("i", window)))
        get_rank = self._ranks.get
        size = len(data)
        # ``ends[i]`` is the end of the token starting at offset i, or 0 if i is inside a token.
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted([pair for pair in pairs if pair[0] is not None])
        while heap:
            _, start, split, end = heappop(heap)
            if ends[start] != split or ends[split] != end:
                continue
            ends[start], ends[split], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(data[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        ids = [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        return array("i", ids).tobytes()


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer that uses each token's rank as its id. It has no special tokens.

    Null text is treated as empty and encodes to an empty list. Rows are processed independently,
    so duplicates are preserved.
    """

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a local vocabulary file with one Base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenize ``text_column`` into a ``token_ids`` column."""
        ranks = self.ranks

        def make_processor():
            encode = WordCache(MergeTree(ranks).encode_words)
            return lambda texts: batches.lists(*encode(texts))

        encode_udf = text_udf(make_processor, "array<int>", CHUNK_BYTES)
        return docs.withColumn("token_ids", encode_udf(text_of(text_column)))

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a binary ``decoded`` column; it is null for a null list, or a null or unknown id."""
        ranks = self.ranks

        @arrow_udf("binary")
        def decode_udf(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tree = MergeTree(ranks)
            for ids in id_batches:
                for chunk in batches.iter_chunks(
                    ids.offsets.to_numpy(), batches.CHUNK_BYTES
                ):
                    yield tree.decode(ids[chunk])

        return df.withColumn("decoded", decode_udf(ids_column))

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in one Python UDF instead of two."""
        ranks = self.ranks

        def make_processor():
            tree = MergeTree(ranks)
            encode = WordCache(tree.encode_words)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = batches.lists(*encode(texts))
                return batches.to_struct_array(token_ids=ids, decoded=tree.decode(ids))

            return encode_and_decode

        round_trip_udf = text_udf(
            make_processor,
            "struct<token_ids: array<int>, decoded: binary>",
            CHUNK_BYTES,
        )
        return with_fields(
            docs, round_trip_udf(text_of(text_column)), ["token_ids", "decoded"]
        )
