"""Hashes of all words of many texts at once, with array operations instead of a loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Random weights for the bytes of a word and for their places, from which its hash is summed.
_RANDOM = np.random.default_rng(11)
BYTE_WEIGHTS = _RANDOM.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
PLACE_WEIGHTS = _RANDOM.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed at once.
CHUNK = 1 << 17


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: Iterable[str | bytes], in_word: np.ndarray) -> Iterator[np.ndarray]:
    """The 64-bit hash of every word of each text; ``in_word`` says which bytes belong to words.

    A line feed must not. Upper and lower case differ. Texts may be given as UTF-8 bytes.
    """
    chunk: list[bytes] = []
    held = 0
    for text in texts:
        chunk.append(text if isinstance(text, bytes) else text.encode())
        held += len(chunk[-1]) + 1
        if held >= CHUNK:
            yield from _chunk_hashes(chunk, in_word)
            chunk, held = [], 0
    if chunk:
        yield from _chunk_hashes(chunk, in_word)


def _chunk_hashes(chunk: list[bytes], in_word: np.ndarray) -> list[np.ndarray]:
    raw = np.frombuffer(b"\n" + b"\n".join(chunk) + b"\n", np.uint8)
    inside = in_word[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in chunk]
    first = np.cumsum(lengths) - lengths
    place = (np.arange(int(lengths.sum())) - np.repeat(first, lengths)) % len(PLACE_WEIGHTS)
    words = mixed(np.add.reduceat(BYTE_WEIGHTS[raw[inside]] * PLACE_WEIGHTS[place], first))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(c) + 1 for c in chunk)]))
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
