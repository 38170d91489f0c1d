"""Words and word windows of many texts at once, as 64-bit hashes.

A word is a run of characters other than space, tab and the other ASCII line
breaks.  The texts of an Arrow column lie one behind the other in one buffer,
so a few numpy calls hash all their words: a running sum of byte codes times
powers of a base gives the hash of any stretch as a difference of two sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [9, 10, 11, 12, 13, 32]
WORD_BREAK = r"[\x20\x09-\x0D]+"

_SPACE = np.isin(np.arange(256), SPACES)
_MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair; equal stretches get equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of a column of texts.

    ``hashes``, ``starts`` and ``ends`` (byte offsets in ``data``) have one entry
    per word; words ``first[i]:first[i + 1]`` belong to text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        counts = np.diff(self.first)
        text = np.repeat(np.arange(len(counts)), counts)
        if len(text) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1:])
        return at, stretches(self.hashes, at, at + size)

    def runs(self, start: int, stop: int, size: int) -> np.ndarray:
        """Hashes of the runs of ``size`` words between two words of one text."""
        at = np.arange(max(0, stop - start - size + 1))
        return stretches(self.hashes[start:stop], at, at + size)

    def grams(self, size: int) -> list[np.ndarray]:
        """The set of word runs of ``size`` of each text, sorted; of a shorter text, all its words as one run."""
        at, hashes = self.windows(size)
        cuts = np.searchsorted(at, self.first)
        short = stretches(self.hashes, self.first[:-1], self.first[1:])
        return [np.unique(hashes[a:b]) if b > a else short[i: i + (d > c)]
                for i, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], self.first, self.first[1:]))]


def spaced(text: str) -> str:
    """The text with spaces around each character of a script that has none between words."""
    return text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)


def words_of(texts: pa.Array, fold: bool = False) -> Words:
    """Split a column of texts; NULL has no words.

    ``fold`` makes words equal that differ only in case, in any script, and
    breaks words at every ASCII character that is neither a letter nor a digit.
    Each character of a script without spaces is then a word.
    """
    texts = pc.fill_null(texts, "")
    if fold:
        texts = pa.array([spaced(t.casefold()) for t in texts.to_pylist()], pa.large_string())
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]: offsets[-1]] if held and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~(_MARKS if fold else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, stretches(_CODES[data], starts, ends), np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
