"""Hashes of words and of runs of words, computed for many texts at once with numpy.

A run's hash is a polynomial over its words' hashes, so running sums give the
hash of every run of any length in the same few passes over the data.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomials over bytes and, twice, over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
# Bytes hashed at once; bounds the memory that a long text takes.
BLOCK_BYTES = 1 << 21


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _power(base: int, count: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64; lengths are rounded up so that few tables are kept."""
    return _powers(base, 1 << max(10, int(count).bit_length()))[:count]


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    """Running sums of value * base**position, with a leading 0."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    return sums


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the bounds of each text's words.

    Words stand between ASCII white space. Text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        while stop < len(data) and not _is_space(data[stop - 1 : stop])[0]:
            # The block ends after a space; a word longer than a block is read whole.
            spaces = np.flatnonzero(_is_space(data[at:stop]))
            stop = at + int(spaces[-1]) + 1 if len(spaces) else min(stop + BLOCK_BYTES, len(data))
        block = data[at:stop]
        word = np.concatenate([[False], ~_is_space(block), [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        first, last = edges[::2], edges[1::2]
        sums = _sums(block.astype(np.uint64) + np.uint64(1), BYTE_BASE)
        inverse = _power(pow(BYTE_BASE, -1, 2**64), len(block) + 1)
        hashes.append(_mixed((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def run_hashes(words: np.ndarray, length: int, base: int = WORD_BASES[0]) -> np.ndarray:
    """The hash of every run of ``length`` words, by first word; runs may cross texts."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    sums = _sums(words, base)
    return _mixed((sums[length:] - sums[:-length]) * _power(pow(base, -1, 2**64), len(words) - length + 1))


def text_bytes(column: pa.Array) -> list[bytes]:
    """A column of texts as UTF-8; NULL is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
