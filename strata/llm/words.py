"""Hashes of the words and word windows of many texts at once.

A word is a run of bytes other than U+0020 and U+0009 to U+000D.  The hashes
depend on nothing but the word, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together.
TOGETHER = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(punctuation.encode())] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``TOGETHER`` bytes in one of their columns."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch[text]).to_pylist(), 1):
        size += length or 0
        if size >= TOGETHER or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def _without_spaces(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte, and the byte after, of each character of a script that puts no spaces between words.

    These are Chinese, Japanese, Thai, Lao, Tibetan, Burmese and Khmer, with full-width marks.
    """
    at = np.flatnonzero(raw >= 0xE0)
    a, b = raw[at], np.append(raw, np.uint8(0))[at + 1]
    alone = (a == 0xE0) & (b >= 0xB8) | (a == 0xE1) & ((b <= 0x82) | (b == 0x9E) | (b == 0x9F)) | (a >= 0xE3) & (a <= 0xE9)
    at = at[alone | (a == 0xEF) & (b >= 0xBC) & (b <= 0xBE) | (a == 0xF0) & (b >= 0xA0)]
    return at, at + np.where(raw[at] == 0xF0, 4, 3)


def hash_words(texts: pa.Array, characters: int = 0, marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash the words of all texts; a null text has none.

    With ``characters``, each character of a script without spaces starts a word
    of one character or, if it is 2, of two.  With ``marks``, each ASCII
    punctuation mark is a word.

    Returns the hashes, the first word of each text with the total at the end,
    and for each word its first byte and the byte after it, counted over all
    texts together.
    """
    global _powers, _inverses
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(raw)
    if len(_powers) <= n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        _powers = np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE).cumprod()])
        _inverses = np.concatenate([np.ones(1, np.uint64), np.full(n, inverse).cumprod()])
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_WHITE[raw]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    if characters:
        border, (single, after) = edge.copy(), _without_spaces(raw)
        edge[single] = edge[after] = True
    if marks:
        mark = np.flatnonzero(_MARKS[raw])
        edge[mark] = edge[mark + 1] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * _powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverses[starts])
    if characters == 2 and len(single):
        alone = np.zeros(n + 1, bool)
        alone[single] = True
        pair = np.flatnonzero(alone[starts[:-1]] & alone[starts[1:]] & (ends[:-1] == starts[1:]) & ~border[starts[1:]])
        hashes[pair] = mix(hashes[pair] * _BASE + hashes[pair + 1])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` words; a shorter text with words is one window.

    Returns the windows' hashes and the first window of each text with the total at the end.
    """
    length = np.diff(first)
    windows = np.where(length > 0, np.maximum(length - width + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], windows)
    last = np.repeat(first[1:], windows)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(begin[-1], np.uint64)
    for k in range(width):
        out = out * _BASE + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), begin
