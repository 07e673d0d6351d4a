"""Words of many texts at once, as numpy arrays over an Arrow column's own bytes.

Texts are scanned as UTF-8.  A word is a maximal run of bytes that are not separators; all
separators are ASCII, so a word never splits a character.  Every word gets a 64-bit hash
taken from prefix sums over the bytes, so a whole batch costs a handful of vector passes
and no Python loop over documents or words.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text scanned in one go; longer single texts are scanned whole.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that equal inputs agree and all bits of others look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: tuple[int, ...] | range | list[int], lower: bool = False):
        code = np.arange(256, dtype=np.uint64)
        if lower:
            code[65:91] += np.uint64(32)
        self.values = mix(code + np.uint64(1))
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        if lower:
            self.is_word[65:91] = self.is_word[97:123]


#: Words between white space, as written.
PLAIN = Alphabet(SPACES)
#: Words between white space, with A-Z lowered.
LOWERED = Alphabet(SPACES, lower=True)
#: Runs of letters and digits, with A-Z lowered; every non-ASCII character is a letter.
LETTERS = Alphabet([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)], lower=True)


class Powers:
    """Powers of a factor modulo 2^64, grown on demand."""

    def __init__(self, factor: int):
        self._factor = factor
        self._known = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = np.uint64(pow(self._factor, len(self._known), 2**64))
            self._known = np.concatenate([self._known, self._known * step])
        return self._known[:n]


_UP, _DOWN = Powers(_BASE), Powers(_BASE_INVERSE)


class Words(NamedTuple):
    """The words of some texts: rows first .. first + len(counts) - 1 of the column."""

    first: int
    data: np.ndarray  # UTF-8 bytes of these texts, one after another
    text_at: np.ndarray  # start of each text in data, and the end of the last
    start: np.ndarray  # start of each word in data
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray  # words in each text
    at: np.ndarray  # index of each text's first word, and the number of words


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), at


def scan(column: pa.Array, alphabet: Alphabet, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, in slices of whole texts of about ``slice_bytes``."""
    data, at = text_buffers(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, side="right")) - 1)
        last = min(last, rows)
        yield _words(first, data[at[first] : at[last]], at[first : last + 1] - at[first], alphabet)
        first = last


def _words(first: int, data: np.ndarray, text_at: np.ndarray, alphabet: Alphabet) -> Words:
    inside = alphabet.is_word[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[text_at] = True  # a word ends with its text
    edges = np.flatnonzero(edge)
    is_start = inside[edges[:-1]] if len(data) else np.zeros(0, dtype=bool)
    start, end = edges[:-1][is_start], edges[1:][is_start]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(alphabet.values[data] * _UP.upto(len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _DOWN.upto(len(data) + 1)[start])
    at = np.searchsorted(start, text_at)
    return Words(first, data, text_at, start, end, hashes, np.diff(at), at)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each ``start`` up to its ``end``, as written."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(PLAIN.values[data] * _UP.upto(len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _DOWN.upto(len(data) + 1)[start])


def beginning_hashes(words: Words, alphabet: Alphabet, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of every word; a shorter word counts as a whole."""
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(alphabet.values[words.data] * _UP.upto(len(words.data)), out=sums[1:])
    end = np.minimum(words.start + length, words.end)
    return mix((sums[end] - sums[words.start]) * _DOWN.upto(len(words.data) + 1)[words.start] + np.uint64(length))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; the last ``size - 1`` places have none."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += words[k : k + n]
    return mix(out)
