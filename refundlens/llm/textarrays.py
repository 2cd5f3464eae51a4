"""Vectorised splitting and hashing of text columns inside Arrow batches.

Text is handled as arrays of codes (UTF-8 bytes or code points).  A word is a
run of codes that a 0/1 table marks as word codes; its 64-bit hash comes from
prefix sums of one polynomial over the whole block, so no Python loop runs
over words.  Hashes depend on the word alone: they agree between tasks,
machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15
BLOCK_CODES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that near values get unrelated hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_CODES + 1)
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()
_CODE_HASH = mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_ODD))

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32

#: Bytes of words made of letters, digits and everything outside ASCII, in lower-cased UTF-8 text.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True
#: Bytes of words that white space separates.
VISIBLE = np.ones(256, bool)
VISIBLE[[32, 9, 10, 11, 12, 13]] = False


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    return _ASCII_LOWER[codes]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole rows: (first row, UTF-8 bytes, row offsets into them).

    A block holds about half a million bytes, or one longer text.  Nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_CODES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of word codes, and the index of each row's first word (one more entry at the end).

    A run never crosses a row boundary.
    """
    n = len(inside)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(rows), np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the codes in each span, the same wherever the span stands."""
    up, down = _POWERS.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_CODE_HASH[codes] * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial whose coefficients are ``values``, for ``window_hashes``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.get(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp fingerprints of every run of ``n`` values, wherever it stands."""
    size = max(0, len(sums) - n)
    return (sums[n:] - sums[:size]) * _POWERS.get(len(sums))[1][:size]


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of runs of ``n`` words, sorted; a shorter text, if not empty, is one run."""
    if len(words) == 0:
        return words
    size = max(1, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(min(n, len(words))):
        out = out * np.uint64(_ODD) + words[k : k + size]
    return np.unique(mix(out))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + length]`` of many pieces."""
    total = int(lengths.sum())
    if total == 0:
        return values[:0]
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(total)]
