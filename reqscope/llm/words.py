"""Words of many texts at once, as hashes."""

from __future__ import annotations

import numpy as np

from reqscope.llm.bpe import character_classes
from reqscope.llm.spans import SpanHash

_LETTER = 1
_HASH = SpanHash()


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word (a run of letters, lower-cased) and its text's index."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), dtype="<u4")
    letter = character_classes()[points] == _LETTER
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False]))))
    begin, stop = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return _HASH.of(_HASH.sums(points), begin, stop), np.searchsorted(ends, begin, side="right")


def in_parts(texts: list[str], most: int = 500_000) -> list[list[str]]:
    """Cut a list of texts into lists of about ``most`` characters, each text whole."""
    parts, size = [[]], 0
    for text in texts:
        if size > most:
            parts.append([])
            size = 0
        parts[-1].append(text)
        size += len(text)
    return parts
