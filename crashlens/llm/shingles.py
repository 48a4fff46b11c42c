"""Hashed word shingles of texts, computed for a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are hashed together; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _POWERS["up"] = np.cumprod(np.full(size, _BASE))
        _POWERS["down"] = np.cumprod(np.full(size, _INVERSE))
    return _POWERS["up"][:n], _POWERS["down"][:n]


def _hashes(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text in order, repeats included."""
    raw = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    up, down = powers(len(raw))
    sums = np.cumsum(_LOWER[raw] * up)
    word = mix((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, offsets)
    run = np.zeros(max(len(word) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        run = run * _BASE + word[k : k + len(run)]
    run = mix(run)
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            yield run[a : b - words + 1]
        elif b > a:  # a short text is one shingle, whose length counts
            whole = np.array([b - a], dtype=np.uint64)
            for h in word[a:b].reshape(-1, 1):
                whole = mix(whole + h)
            yield whole
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    Words stand between ASCII white space and A-Z are lower-cased.  A text
    with fewer words has its whole word sequence as one shingle; a text with
    no words has none.
    """
    block: list[bytes] = []
    size = 0
    for text in texts:
        block.append(text.encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield from map(np.unique, _hashes(block, words))
            block, size = [], 0
    if block:
        yield from map(np.unique, _hashes(block, words))
