"""Word fingerprints of many texts at once, with NumPy.

A word is a run of digits, letters a-z (A-Z are lower-cased first) and characters beyond ASCII.
Texts are joined into one array of code points, so the cost per character is a few vector
operations and no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters of text handled at once; bounds the arrays of a task whatever the batch size.
CHUNK_CHARS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def powers(n: int, base: np.uint64 = _STEP) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold up to ``limit`` characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the word offsets of the texts (one more than texts)."""
    joined = "\n".join(t or "" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter((len(t) + 1 if t else 1 for t in texts), dtype=np.int64, count=len(texts))
    edges = np.concatenate([[0], np.cumsum(lengths)])
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    word = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    change = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = change[::2], change[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    letters = mix(codes[word].astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place]
    hashes = mix(np.add.reduceat(letters, first) + sizes.astype(np.uint64))
    return hashes, np.searchsorted(starts, edges)
