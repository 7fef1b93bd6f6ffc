"""Words and word n-grams of Arrow text columns, computed on whole columns at once.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Those separators are single bytes in UTF-8
that never occur inside other characters, so words are found on the column's
bytes. Texts are taken in blocks of a few megabytes, which bounds memory
whatever the batch size; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
HASHED_BYTES = 1 << 20
SHINGLE_WORDS = 5
#: Bits of an n-gram's hash. The bits above hold a text's number in its block, so one sort orders all sets of a block.
HASH_BITS = 52
BLOCK_TEXTS = 1 << (64 - HASH_BITS)

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]
_STEP = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All of ASCII but letters, digits and the apostrophe: for words without the punctuation around them.
PUNCTUATION = np.array([b < 128 and b != 39 and not chr(b).isalnum() for b in range(256)])
_powers = np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit numbers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64, kept for the longest word so far."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64, 2 * len(_powers)), np.uint64(0x9E3779B97F4A7C15))
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Block:
    """The words of a few texts: ``data[start[i]:end[i]]`` is word i, in text ``text[i]`` of the block."""

    first: int
    rows: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    #: counts[t] words in text t; words of text t begin at offsets[t].
    counts: np.ndarray
    offsets: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        table, out = _BYTE_LOWER if lower else _BYTE, np.zeros(len(self.start), np.uint64)
        length = self.end - self.start
        reached = np.cumsum(length)
        done = 0
        while done < len(out):
            # A few megabytes at once, whatever the block's size.
            stop = max(done + 1, int(np.searchsorted(reached, reached[done] - length[done] + HASHED_BYTES, "right")))
            own = length[done:stop]
            first = np.cumsum(own) - own
            within = np.arange(int(own.sum())) - np.repeat(first, own)
            value = table[self.data[within + np.repeat(self.start[done:stop], own)]] * _powers_to(int(own.max()))[within]
            out[done:stop] = mix(np.add.reduceat(value, first) + own.astype(np.uint64))
            done = stop
        return out


def text_blocks(column: pa.Array, most_bytes: int = BLOCK_BYTES, separators: np.ndarray = _SPACE) -> Iterator[Block]:
    """Split a string column into blocks of whole texts and find their words. A null text has no words.

    ``separators`` marks the bytes that end words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(column))
        own = bounds[first : last + 1] - bounds[first]
        yield _block(data[bounds[first] : bounds[last]], own, first, separators)
        first = last


def _block(data: np.ndarray, bounds: np.ndarray, first: int, separators: np.ndarray) -> Block:
    word = ~separators[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    offsets = np.searchsorted(start, bounds)
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    return Block(first, len(counts), data, start, end, text, counts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, for every start that leaves room; runs may cross texts."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _STEP[0]
    for i in range(1, size):
        total = total + words[i : i + n] * _STEP[i]
    return mix(total)


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of lower-cased word shingles, as ``(hashes, bounds)``.

    ``hashes[bounds[t]:bounds[t + 1]]`` is text t's set in ascending order. A text
    with fewer than ``size`` words has its whole word sequence as one shingle; a
    text without words has the empty set.
    """
    words = block.hashes(lower=True)
    runs = window_hashes(words, size)
    inside = block.text[: len(runs)] == block.text[size - 1 :][: len(runs)]
    runs, text = runs[inside], block.text[: len(inside)][inside]
    short = np.flatnonzero((block.counts > 0) & (block.counts < size))
    if len(short):
        whole = [window_hashes(words[block.offsets[t] : block.offsets[t + 1]], int(block.counts[t]))[0] + np.uint64(block.counts[t]) for t in short]
        runs, text = np.append(runs, mix(np.array(whole, np.uint64))), np.append(text, short)
    low = np.uint64((1 << HASH_BITS) - 1)
    keys = np.sort((text.astype(np.uint64) << np.uint64(HASH_BITS)) | (runs & low))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(block.rows + 1))
    return keys & low, bounds
