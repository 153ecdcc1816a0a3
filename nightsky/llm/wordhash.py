"""Words and their 64-bit hashes for whole Arrow text columns, computed with numpy over the raw bytes.

A word is a run of bytes other than space and the five ASCII control blanks (tab to carriage return).
Hashes ignore the case of A-Z only.  No Python object is made per word, so a task's memory is a small
multiple of ``SLICE_BYTES`` or of its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (murmur3's finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: For words made of letters only: ASCII letters and every byte of other characters.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _IS_BLANK) -> Words:
    """Hash the words of texts that lie end to end in ``data``, text ``i`` from ``offsets[i]`` on.

    ``blank`` says for each byte value whether it separates words.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    word = ~blank[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads = offsets[:-1][offsets[:-1] < n]
    begins[heads] = word[heads]
    tails = heads[heads > 0] - 1
    ends[tails] = word[tails]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _power_tables(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=total[1:])
    hashes = mix((total[stops] - total[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by first word; runs may cross into the next text."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for place in range(size):
        total += hashes[place : place + n] * _PLACE[place]
    return mix(total)


def shingle_set(words: Words, all_runs: np.ndarray, text: int, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; fewer words than ``size`` make one shingle, none make none."""
    first, last = words.first[text], words.first[text + 1]
    if last - first >= size:
        found = np.sort(all_runs[first : last - size + 1])
        return found[np.append(True, found[1:] != found[:-1])]
    if last == first:
        return np.zeros(0, dtype=np.uint64)
    own = words.hashes[first:last]
    return mix((own * _PLACE[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8), offsets


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``: first row, end row, bytes, offsets."""
    data, offsets = text_buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
