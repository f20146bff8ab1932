"""Normalization of text in any script to arrays of lowercase code points."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from kithgraph.llm.batches import lengths_to_bounds

SEPARATOR = ord(" ")


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SEPARATOR
    )


def concat_texts(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Pad each text with a space on both sides, and return the concatenation and its offsets."""
    padded = "".join(part for text in texts for part in (" ", text, " "))
    return padded, lengths_to_bounds([len(text) + 2 for text in texts])


def normalize_code_points(text: str) -> np.ndarray:
    """Return code points, lowercasing letters and marks and replacing the rest with ``SEPARATOR``.

    Each input code point yields exactly one output, so offsets remain valid in the original text.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [
        _normalize_code_point(code_point) for code_point in present.tolist()
    ]
    return lookup[code_points]
