"""A word-level encoding cache for tokenizers that pre-tokenize text with ``SPLIT_PATTERN``.

With that pattern, a new match always starts after a run of letters and at the last whitespace before
a non-whitespace character. Unless that whitespace is a plain space, it forms its own match. Splitting
the text at these boundaries does not change the matches on either side, so the token ids of a text
are the concatenated token ids of its words.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.batches import binaries, flat_bytes

# The pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes that may start a whitespace character.
SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Larger than the usual chunk size, so that more words are deduplicated within each chunk.
CHUNK_BYTES = 2 << 20

CACHED_WORDS = 400_000
SENTENCE_WORDS = 128


def _precedes_non_whitespace(
    char: str, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of ``char`` followed, in the same text, by a byte that cannot start whitespace."""
    is_match = np.append(data == ord(char), False)
    is_match[offsets - 1] = False
    positions = np.flatnonzero(is_match)
    return positions[~np.isin(data[positions + 1], SPACE_LEADS, kind="table")]


def _find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each word's start offset plus the final end offset. Splits only at ASCII characters."""
    is_start = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_start[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[_precedes_non_whitespace(" ", data, offsets)] = True
    line_ends = _precedes_non_whitespace("\n", data, offsets)
    is_start[line_ends] = is_start[line_ends + 1] = is_start[offsets] = True
    return np.flatnonzero(is_start)


def _iter_word_offset_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield word offsets one chunk at a time, growing the chunk if a single word does not fit."""
    chunk_start, chunk_size = 0, CHUNK_BYTES
    while chunk_start < len(data):
        chunk = data[chunk_start : chunk_start + chunk_size]
        word_offsets = chunk_start + _find_word_offsets(
            chunk, (offsets - chunk_start).clip(0, len(chunk))
        )
        complete_offsets = (
            word_offsets if word_offsets[-1] == len(data) else word_offsets[:-1]
        )
        if len(complete_offsets) > 1:
            yield complete_offsets
            chunk_start = complete_offsets[-1]
            chunk_size = CHUNK_BYTES
        else:
            chunk_size *= 2


def concatenate_words(words: pa.Array) -> list[str]:
    """Concatenate words into a few short texts without changing how each word is pre-tokenized."""
    data, offsets = flat_bytes(words)
    can_merge = np.isin(offsets, _precedes_non_whitespace(" ", data, offsets))
    can_merge[::SENTENCE_WORDS] = False
    return binaries(data, offsets[~can_merge]).cast(pa.string()).to_pylist()


def unpack_token_ids(encodings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values of 32-bit token ids into a flat id array and its offsets."""
    packed, byte_offsets = flat_bytes(encodings)
    return packed.view(np.int32), byte_offsets // 4


class WordCache:
    """A caching text encoder. ``encode_words`` maps words to binary values of 32-bit token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat token id array and its per-text offsets."""
        data, offsets = flat_bytes(texts)
        id_chunks = [np.zeros(0, np.int32)]
        id_offsets = np.zeros(len(offsets), np.int64)
        for word_offsets in _iter_word_offset_chunks(data, offsets):
            words = binaries(data, word_offsets).dictionary_encode()
            token_ids, word_id_offsets = unpack_token_ids(
                self._encodings(words.dictionary).take(words.indices)
            )
            id_chunks.append(token_ids)
            id_offsets += word_id_offsets[
                np.searchsorted(word_offsets, np.minimum(offsets, word_offsets[-1]))
            ]
        return np.concatenate(id_chunks), id_offsets

    def _encodings(self, words: pa.Array) -> pa.Array:
        keys = words.to_numpy(zero_copy_only=False)
        cached_encodings = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_cache_miss = cached_encodings.is_null()
        new_encodings = self._encode_words(words.filter(is_cache_miss))
        self._known.update(
            zip(
                keys[is_cache_miss.to_numpy(False)],
                new_encodings.to_numpy(zero_copy_only=False),
            )
        )
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
        return pc.replace_with_mask(cached_encodings, is_cache_miss, new_encodings)
