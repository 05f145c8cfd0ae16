"""Word and shingle hashes of many texts at once, as numpy arrays.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased. A word's hash is a polynomial over its bytes modulo 2**64, so one
running sum over the whole buffer gives the hash of every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in runs of about a megabyte, each with the index of its first text."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace").lower()
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (one more entry than texts)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    white = WHITE[data]
    before = np.concatenate(([True], white[:-1]))
    starts = np.flatnonzero(~white & before)
    ends = np.flatnonzero(white & ~before)
    steps = np.full(len(data), BASE, dtype=np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(BYTE_VALUES[data] * powers)))
    steps[1:] = pow(BASE, -1, 1 << 64)
    inverse = np.multiply.accumulate(steps)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return hashes, np.searchsorted(starts, text_starts)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n-word windows; with fewer words, of the whole sequence; without words, none."""
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k:len(words) - width + 1 + k]
    return mix(total + np.uint64(width))


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-word shingle hashes of each text, in order."""
    for _, run in chunks(texts):
        words, bounds = word_hashes(run)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(ngram_hashes(words[a:b], n))
