"""Vectorised hashes of a text's words: whole words, stems and five-word shingles.

A word is a run of ASCII letters, digits or non-ASCII characters; ASCII letters are folded to
lower case. Everything works on the UTF-8 bytes, so the cost is a few array passes per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
SEGMENT = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

_FOLDED = np.zeros(256, np.uint8)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _FOLDED[_b] = _b
_FOLDED[65:91] = np.arange(97, 123)


def word_table(letters: str) -> bytes:
    """A byte table for ``split_words``: ``letters`` and what is not ASCII are parts of words, A to Z
    become small letters, and the rest is space."""
    return bytes(b if b >= 128 or chr(b) in letters else 32 for b in map(ord, map(str.lower, map(chr, range(128))))
                 ) + bytes(range(128, 256))


def split_words(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists of bounded length; a long text is cut between words only."""
    start = 0
    while start < len(text):
        pieces = [text[start:start + SEGMENT].translate(table)]
        start += SEGMENT
        while start < len(text) and pieces[-1][-1] != 32:
            more = text[start:start + SEGMENT].translate(table)
            end = more.find(b" ") + 1 or len(more)
            pieces.append(more[:end])
            start += end
        yield b"".join(pieces).split()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        z = values + _STEP
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        factors = np.full(SEGMENT + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)


_BASE = 0x100000001B3
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _segments(folded: np.ndarray):
    """Pieces of at most ``SEGMENT`` bytes that end between words (or inside a longer word)."""
    start = 0
    while len(folded) - start > SEGMENT:
        gaps = np.flatnonzero(folded[start:start + SEGMENT] == 0)
        end = start + (int(gaps[-1]) + 1 if len(gaps) else SEGMENT)
        yield folded[start:end]
        start = end
    yield folded[start:]


def _spans(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate(([False], folded != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes."""
    found = []
    for part in _segments(_FOLDED[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]):
        starts, ends = _spans(part)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[:len(part)], out=sums[1:])
            found.append((sums[ends] - sums[starts]) * _DOWN[starts])
    return mix(np.concatenate(found))


def stem_codes(text: str, length: int) -> np.ndarray:
    """The distinct first ``length`` bytes (at most 7) of the words, as integers."""
    found = []
    for part in _segments(_FOLDED[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]):
        starts, ends = _spans(part)
        padded = np.concatenate((part, np.zeros(length, np.uint8)))
        code = np.full(len(starts), length, np.int64)
        for i in range(length):
            code = code << 8 | np.where(starts + i < ends, padded[starts + i], 0)
        found.append(code)
    return np.unique(np.concatenate(found))


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of runs of five words; a shorter text has one shingle of all its words."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    with np.errstate(over="ignore"):
        total = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            total = mix(total ^ words[i:len(words) - size + 1 + i])
    return np.unique(total)
