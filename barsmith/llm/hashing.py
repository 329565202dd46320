"""64-bit hashes of words, word n-grams and byte spans for many texts at once.

Texts are joined into one byte array and handled with numpy, so the cost is a
few passes over the bytes instead of one Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a column of texts; a null has none."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = 2 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` bytes; one longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


class Spans:
    """Hashes of any byte spans of one array, each in constant time."""

    def __init__(self, raw: np.ndarray):
        powers = np.full(len(raw) + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.multiply(BYTE_VALUES[raw], powers[:-1], out=powers[:-1])
        np.cumsum(powers[:-1], out=self.sums[1:])
        powers[:] = UNBASE
        powers[0] = 1
        self.back = np.multiply.accumulate(powers, out=powers)

    def hashes(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


class Words:
    """The words of joined texts: hash, byte span and the text each belongs to.

    ``of_text[i]:of_text[i + 1]`` are the words of text ``i``. A word is a
    longest run of bytes for which ``is_word`` holds after A-Z are lowered.
    """

    def __init__(self, texts: list[bytes], is_word: np.ndarray = ~SPACES, lower: bool = True):
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.raw = LOWER[raw] if lower else raw
        inside = np.zeros(len(raw) + 1, bool)
        inside[1:] = is_word[self.raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.hash = Spans(self.raw).hashes(self.start, self.end)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_start = np.concatenate([[0], np.cumsum(lengths)])
        self.of_text = np.searchsorted(self.start, self.text_start)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text of fewer words has one: all of its words. A text without words has none.
    """
    n = len(words.hash)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    rolled = padded[:n].copy()
    for k in range(1, size):
        rolled = rolled * STEP + padded[k : k + n]
    valid = np.ones(n, bool)
    first, last = words.of_text[:-1], words.of_text[1:]
    for k in range(1, size):
        at = last - k
        valid[at[at >= first]] = False
    for i in np.flatnonzero((last > first) & (last - first < size)):
        whole = np.uint64(last[i] - first[i])
        with np.errstate(over="ignore"):
            for w in words.hash[first[i] : last[i]]:
                whole = whole * STEP + w
        rolled[first[i]], valid[first[i]] = whole, True
    counts = np.concatenate([[0], np.cumsum(valid)])
    return mix(rolled[valid]), counts[words.of_text]
